-- uses: clicks
, hops AS (
  SELECT floor((epoch_us(event_time) // 1000) / 5000) * 5000 - i * 5000 AS s
  FROM clicks, (VALUES (0), (1)) hop(i)
)
SELECT make_timestamptz(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamptz(CAST(s + 10000 AS BIGINT) * 1000) AS window_end, count(*) AS total
FROM hops GROUP BY s
