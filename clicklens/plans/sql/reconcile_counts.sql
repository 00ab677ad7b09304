-- uses: clicks
, messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", try(decode(value)) AS text
  FROM count_messages
), message_fields AS (
  SELECT m.topic, m."partition", m."offset", e.key AS name, arg_max(e.value, e.id) AS j, arg_max(e.type, e.id) AS jt
  FROM messages m, json_each(CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text ELSE '{}' END) e
  GROUP BY ALL
), published AS (
  SELECT json_extract_string(k.j, '$') AS url, sum(CAST(c.j AS BIGINT)) AS n
  FROM message_fields k JOIN message_fields c USING (topic, "partition", "offset")
  WHERE k.name = ':key' AND k.jt = 'VARCHAR' AND c.name = ':count' AND c.jt IN ('BIGINT', 'UBIGINT')
  GROUP BY ALL
), recomputed AS (
  SELECT url, count(*) AS n FROM clicks GROUP BY url
)
SELECT url, CAST(coalesce(p.n, 0) AS BIGINT) AS published, coalesce(r.n, 0) AS recomputed,
       CAST(coalesce(p.n, 0) - coalesce(r.n, 0) AS BIGINT) AS difference
FROM published p FULL JOIN recomputed r USING (url)
WHERE coalesce(p.n, 0) <> coalesce(r.n, 0)
