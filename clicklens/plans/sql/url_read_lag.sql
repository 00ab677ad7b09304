-- uses: clicks
, arrivals AS (
  SELECT "partition", "offset", max(arrived_at) AS proc_time FROM click_arrivals GROUP BY ALL
), lags AS (
  SELECT c.url, (epoch_us(a.proc_time) // 5000000) * 5000 AS s,
         (epoch_us(a.proc_time) // 1000) - (epoch_us(c.event_time) // 1000) AS lag_ms
  FROM clicks c JOIN arrivals a USING ("partition", "offset")
)
SELECT url, make_timestamptz(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamptz(CAST(s + 5000 AS BIGINT) * 1000) AS window_end,
       count(*) AS clicks, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       CAST(sum(lag_ms) AS BIGINT) AS total_lag_ms
FROM lags GROUP BY url, s
