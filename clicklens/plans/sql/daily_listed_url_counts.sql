-- uses: clicks
SELECT c.url, DATE '1970-01-01' + CAST(floor((epoch_us(c.event_time) // 1000) / 86400000) AS INTEGER) AS day,
       count(*) AS "count"
FROM clicks c JOIN url_lookup l ON c.url = l.url GROUP BY ALL
