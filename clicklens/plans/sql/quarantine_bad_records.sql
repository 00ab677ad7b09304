-- uses: clicks
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN vtext IS NULL THEN 'not_utf8'
            WHEN NOT value_valid THEN 'bad_json'
            WHEN value_type <> 'object' THEN 'not_object'
            WHEN NOT has_url THEN 'missing_url'
            WHEN NOT has_time THEN 'missing_time'
            ELSE 'bad_key' END AS reason,
       key, value, "timestamp"
FROM projected WHERE NOT valid
