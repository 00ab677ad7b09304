SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", "timestamp", "timestampType", headers
FROM click_records
