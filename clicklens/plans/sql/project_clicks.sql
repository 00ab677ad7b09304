-- uses: clicks
SELECT topic, "partition", "offset", valid,
       CASE WHEN valid THEN url_any END AS url,
       CASE WHEN valid THEN time_any END AS "time",
       "timestamp" AS event_time
FROM projected
