-- uses: clicks
, mark AS (
  SELECT (epoch_us(max(event_time)) // 1000) - 20000 AS m FROM clicks
), arrivals AS (
  SELECT "partition", "offset", max(arrived_at) AS proc_time FROM click_arrivals GROUP BY ALL
), count_buckets AS (
  SELECT c.url, floor((epoch_us(a.proc_time) // 1000) / 5000) * 5000 AS s
  FROM clicks c JOIN arrivals a USING ("partition", "offset")
), hops AS (
  SELECT floor((epoch_us(event_time) // 1000) / 5000) * 5000 - i * 5000 AS s
  FROM clicks, (VALUES (0), (1)) hop(i)
), minutes AS (
  SELECT c.url, floor((epoch_us(c.event_time) // 1000) / 60000) * 60000 AS s
  FROM clicks c JOIN url_lookup l ON c.url = l.url
)
SELECT 'counts' AS output, url, make_timestamptz(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamptz(CAST(s + 5000 AS BIGINT) * 1000) AS window_end,
       CAST(NULL AS TIMESTAMPTZ) AS rowtime, count(*) AS "count"
FROM count_buckets GROUP BY url, s
UNION ALL
SELECT 'total', NULL, make_timestamptz(CAST(s AS BIGINT) * 1000),
       make_timestamptz(CAST(s + 10000 AS BIGINT) * 1000), CAST(NULL AS TIMESTAMPTZ), count(*)
FROM hops, mark WHERE s + 10000 <= m GROUP BY s
UNION ALL
SELECT 'console', url, make_timestamptz(CAST(s AS BIGINT) * 1000),
       make_timestamptz(CAST(s + 60000 AS BIGINT) * 1000),
       make_timestamptz(CAST(s + 59999 AS BIGINT) * 1000), count(*)
FROM minutes, mark WHERE s + 60000 <= m GROUP BY url, s
