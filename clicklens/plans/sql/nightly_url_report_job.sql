-- uses: clicks
, reads AS (
  SELECT "partition", "offset", epoch_us(min(arrived_at)) AS read_at FROM click_arrivals GROUP BY ALL
)
SELECT make_date((epoch_us(event_time) // 86400000000)::INT) AS day, url, count(*) AS count,
       count(*) FILTER (WHERE read_at >= (epoch_us(event_time) // 86400000000 + 1) * 86400000000) AS late
FROM clicks JOIN reads USING ("partition", "offset")
GROUP BY day, url
