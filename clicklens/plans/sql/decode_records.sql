-- uses: clicks
SELECT topic, "partition", "offset", key_valid, value_valid, value_type, has_url, has_time
FROM projected
