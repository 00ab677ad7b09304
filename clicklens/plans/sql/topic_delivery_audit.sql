WITH records AS (
  SELECT "partition", "offset", count(*) AS n FROM click_records WHERE topic = 'clicks' GROUP BY ALL
), reads AS (
  SELECT "partition", "offset", count(DISTINCT arrived_at) AS times FROM click_arrivals GROUP BY ALL
)
SELECT "partition", count(n) AS records,
       min("offset") FILTER (n IS NOT NULL) AS first_offset, max("offset") FILTER (n IS NOT NULL) AS last_offset,
       CAST(coalesce(sum(n), 0) - count(n) AS BIGINT) AS copies,
       coalesce(max("offset") FILTER (n IS NOT NULL) - min("offset") FILTER (n IS NOT NULL) + 1 - count(n), 0) AS missing,
       count(*) FILTER (times IS NULL) AS unread,
       count(*) FILTER (n IS NOT NULL AND times > 1) AS reread,
       count(*) FILTER (n IS NULL) AS unstored
FROM records FULL JOIN reads USING ("partition", "offset")
GROUP BY "partition"
