SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day, topic, "partition",
       count(DISTINCT "offset") AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM click_records GROUP BY ALL
