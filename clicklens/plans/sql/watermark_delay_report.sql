-- uses: clicks
, lags AS (
  SELECT topic, "partition",
         greatest(0, coalesce(max(epoch_us(event_time)) OVER (
           PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) - epoch_us(event_time), 0)) AS lag
  FROM clicks
)
SELECT topic, "partition", count(*) AS clicks, count(*) FILTER (lag > 0) AS out_of_order,
       count(*) FILTER (lag > 20000000) AS late, max(lag) // 1000 AS max_lag_ms,
       list_sort(list(lag))[CAST((count(*) * 99 + 99) // 100 AS BIGINT)] // 1000 AS p99_lag_ms
FROM lags GROUP BY ALL
