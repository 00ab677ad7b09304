-- uses: clicks
, arrivals AS (
  SELECT "partition", "offset", max(arrived_at) AS proc_time FROM click_arrivals GROUP BY ALL
), buckets AS (
  SELECT c.url, floor((epoch_us(a.proc_time) // 1000) / 5000) * 5000 AS s
  FROM clicks c JOIN arrivals a USING ("partition", "offset")
)
SELECT url, make_timestamptz(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamptz(CAST(s + 5000 AS BIGINT) * 1000) AS window_end, count(*) AS "count"
FROM buckets GROUP BY url, s
