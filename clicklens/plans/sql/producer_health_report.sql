-- uses: clicks
, named AS (
  SELECT r.*, list_filter(headers, lambda h: h.key = 'producer')[1].value AS name, c."offset" IS NOT NULL AS valid
  FROM records r LEFT JOIN clicks c USING (topic, "partition", "offset")
)
SELECT try(decode(a.name)) AS producer, count(*) AS records, count(*) FILTER (WHERE NOT a.valid) AS invalid,
       count(*) FILTER (WHERE b."offset" IS NOT NULL AND a.key IS NOT DISTINCT FROM b.key AND a.value IS NOT DISTINCT FROM b.value
                          AND a."timestamp" = b."timestamp" AND a.headers IS NOT DISTINCT FROM b.headers) AS repeats
FROM named a LEFT JOIN named b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset" + 1
GROUP BY ALL
