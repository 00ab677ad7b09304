-- uses: clicks
SELECT hour, rank() OVER (PARTITION BY hour ORDER BY "count" DESC) AS rank, url, "count"
FROM (
  SELECT make_timestamptz((epoch_us(event_time) // 3600000000) * 3600000000) AS hour, url, count(*) AS "count"
  FROM clicks GROUP BY ALL
)
QUALIFY rank <= 10
