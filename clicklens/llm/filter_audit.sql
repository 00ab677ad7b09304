-- What five filters remove at every step, for each source and order of the filters.
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), fails AS (
  SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         [len(words) < 200,
          100 * len(list_distinct(words)) < 50 * len(words),
          100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text),
          regexp_matches(text, '[#$%&*|]'),
          t.doc_id > min(t.doc_id) OVER (PARTITION BY text)] AS failed
  FROM texts t LEFT JOIN labels l USING (doc_id)
), filters AS (
  SELECT unnest(range(1, 6)) AS f
), orders AS (
  SELECT [a.f, b.f, c.f, d.f, e.f] AS filter_order
  FROM filters a, filters b, filters c, filters d, filters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
  SELECT filter_order, f AS step, filter_order[f] AS filter, filter_order[1:f - 1] AS earlier FROM orders, filters
), counts AS (
  SELECT part, filter_order, step, filter,
         count(*) FILTER (WHERE NOT gone AND NOT failed[filter]) AS kept,
         count(*) FILTER (WHERE NOT gone AND failed[filter]) AS removed,
         count(*) FILTER (WHERE gone AND failed[filter]) AS redundant,
         count(*) FILTER (WHERE failed[filter] AND len(list_filter(failed, lambda x: x)) = 1) AS unique_fails,
         count(*) FILTER (WHERE NOT gone AND failed[filter] AND good) AS good_lost,
         count(*) FILTER (WHERE NOT gone AND failed[filter] AND toxic) AS toxic_lost
  FROM (SELECT *, len(list_filter(earlier, lambda e: failed[e])) > 0 AS gone FROM fails, steps)
  GROUP BY ALL
)
SELECT part, list_aggregate(list_transform(filter_order, lambda f: chr(64 + f::INT)), 'string_agg', '') AS filter_order,
       step::INT AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley
FROM counts
