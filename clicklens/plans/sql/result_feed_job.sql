WITH messages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM (SELECT * FROM count_messages UNION ALL BY NAME SELECT * FROM total_messages)
)
SELECT topic, "partition", "offset", coalesce(try(decode(value)), '') AS payload FROM messages
