-- Records that stay in the topic: all from the first one of each partition that is young enough.
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS sent FROM click_records
), fronts AS (
  SELECT topic, "partition", min("offset") FILTER (WHERE sent >= (SELECT max(sent) FROM records) - INTERVAL 1 HOUR) AS front
  FROM records GROUP BY ALL
)
SELECT topic, "partition", count(*) FILTER (WHERE "offset" >= front) AS kept,
       count(*) FILTER (WHERE front IS NULL OR "offset" < front) AS removed,
       min("offset") FILTER (WHERE "offset" >= front) AS first_offset, max("offset") FILTER (WHERE "offset" >= front) AS last_offset
FROM records JOIN fronts USING (topic, "partition")
GROUP BY topic, "partition"
