-- uses: clicks
SELECT url, DATE '1970-01-01' + CAST(floor((epoch_us(event_time) // 1000) / 86400000) AS INTEGER) AS day,
       count(*) AS "count"
FROM clicks GROUP BY ALL
