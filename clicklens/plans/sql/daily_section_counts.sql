-- uses: clicks
, pages AS (
  SELECT make_date((epoch_us(event_time) // 86400000000)::INT) AS day, regexp_extract(url, '^[^?#]*') AS page FROM clicks
), sections AS (
  SELECT day, page, unnest(list_distinct(list_append(
           list_filter(list_transform(range(1, length(page) + 1), lambda n: page[1:n]), lambda x: suffix(x, '/')), page))) AS section
  FROM pages
)
SELECT day, section, count(*) AS clicks, count(DISTINCT page) AS pages FROM sections GROUP BY day, section
