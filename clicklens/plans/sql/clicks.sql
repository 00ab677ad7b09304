-- Decoded click records: one row per (topic, partition, offset), with the
-- validity flags, JSON type, url and payload time of each record.
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_records
), texts AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
         try(decode(value)) AS vtext, try(decode(key)) AS ktext
  FROM records
), docs AS (
  SELECT *,
         coalesce(vtext IS NOT NULL AND json_valid(vtext), false) AS value_valid,
         key IS NULL OR coalesce(ktext IS NOT NULL AND json_valid(ktext), false) AS key_valid
  FROM texts
), typed AS (
  SELECT *,
         CASE WHEN value_valid THEN
           CASE json_type(vtext)
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
         END AS value_type
  FROM docs
), fields AS (
  SELECT t.topic, t."partition", t."offset", e.key AS name, e.value AS j, e.type AS jt, e.id AS pos
  FROM typed t, json_each(CASE WHEN t.value_type = 'object' THEN t.vtext ELSE '{}' END) e
), url_field AS (
  SELECT topic, "partition", "offset", arg_max(j, pos) AS j, arg_max(jt, pos) AS jt
  FROM fields WHERE name = 'url' GROUP BY ALL
), time_field AS (
  SELECT topic, "partition", "offset", arg_max(j, pos) AS j, arg_max(jt, pos) AS jt
  FROM fields WHERE name = 'time' GROUP BY ALL
), decoded AS (
  SELECT t.*,
         coalesce(t.value_type = 'object' AND u.j IS NOT NULL, false) AS has_url,
         coalesce(t.value_type = 'object' AND m.j IS NOT NULL, false) AS has_time,
         u.j AS url_json, u.jt AS url_type, m.j AS time_json, m.jt AS time_type
  FROM typed t
  LEFT JOIN url_field u USING (topic, "partition", "offset")
  LEFT JOIN time_field m USING (topic, "partition", "offset")
), projected AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", value_valid, key_valid, value_type,
         has_url, has_time, vtext,
         value_valid AND value_type = 'object' AND has_url AND has_time AND key_valid AS valid,
         CASE url_type
           WHEN 'VARCHAR' THEN json_extract_string(url_json, '$')
           WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
           ELSE CAST(url_json AS VARCHAR) END AS url_any,
         coalesce(CASE
           WHEN time_type IN ('BIGINT', 'UBIGINT') THEN try_cast(time_json AS BIGINT)
           WHEN time_type = 'DOUBLE' THEN try_cast(trunc(CAST(time_json AS DOUBLE)) AS BIGINT)
           WHEN time_type = 'BOOLEAN' THEN CASE WHEN time_json = 'true' THEN 1 ELSE 0 END
           WHEN time_type = 'VARCHAR'
                AND regexp_matches(json_extract_string(time_json, '$'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
           THEN CASE WHEN regexp_extract(json_extract_string(time_json, '$'), '^\s*[+-]?([0-9]*)', 1) = '' THEN 0
                     ELSE try_cast(regexp_extract(json_extract_string(time_json, '$'), '^\s*[+-]?([0-9]*)', 1) AS BIGINT)
                          * CASE WHEN regexp_extract(json_extract_string(time_json, '$'), '^\s*([+-]?)', 1) = '-' THEN -1 ELSE 1 END
                END
         END, 0) AS time_any
  FROM decoded
), clicks AS (
  SELECT topic, "partition", "offset", url_any AS url, time_any AS "time", "timestamp" AS event_time
  FROM projected WHERE valid
)
