-- uses: clicks
, timed AS (
  SELECT row_number() OVER () AS id, c."partition" AS p, epoch_us(event_time) AS made_at, a.read_at
  FROM clicks c JOIN (SELECT "partition", "offset", epoch_us(max(arrived_at)) AS read_at FROM click_arrivals GROUP BY ALL) a
    ON c."partition" = a."partition" AND c."offset" = a."offset"
), latest AS (
  SELECT p, read_at, max(max(made_at)) OVER (PARTITION BY p ORDER BY read_at) AS top FROM timed GROUP BY p, read_at
), marks AS (
  SELECT t.id, l.top
  FROM (SELECT id, read_at, q.p FROM timed, (SELECT DISTINCT p FROM timed) q) t
  ASOF LEFT JOIN latest l ON l.p = t.p AND t.read_at > l.read_at
), clocks AS (
  SELECT id, CASE WHEN count(top) = count(*) THEN min(top) - 20000000 END AS clock FROM marks GROUP BY id
), hops AS (
  SELECT floor(made_at / 5000000.0)::BIGINT * 5000000 - i * 5000000 AS s, clock FROM timed JOIN clocks USING (id), (VALUES (0), (1)) hop(i)
)
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end, count(*) AS clicks,
       count(*) FILTER (WHERE s + 10000000 <= clock) AS late, clicks - late AS total
FROM hops GROUP BY s
