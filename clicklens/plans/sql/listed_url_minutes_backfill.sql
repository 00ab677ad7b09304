-- uses: clicks
, buckets AS (
  SELECT c.url, floor((epoch_us(c.event_time) // 1000) / 60000) * 60000 AS s
  FROM clicks c JOIN url_lookup l ON c.url = l.url
)
SELECT url, make_timestamptz(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamptz(CAST(s + 60000 AS BIGINT) * 1000) AS window_end,
       make_timestamptz(CAST(s + 59999 AS BIGINT) * 1000) AS rowtime, count(*) AS "count"
FROM buckets GROUP BY url, s
