-- What every run of the click job read, read again and found piled up.
WITH reads AS (
  SELECT DISTINCT "partition", "offset", arrived_at FROM click_arrivals
), runs AS (
  SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS run FROM job_runs
), placed AS (
  SELECT r.*, (SELECT max(run) FROM runs WHERE started_at <= arrived_at) AS run FROM reads r
), sent AS (
  SELECT "partition", "offset", min("timestamp") AS sent FROM click_records WHERE topic = 'clicks' GROUP BY ALL
), per_record AS (
  SELECT DISTINCT "partition", "offset", run, min(run) OVER (PARTITION BY "partition", "offset") AS first_run
  FROM placed WHERE run IS NOT NULL
), records AS (
  SELECT run, count(*) AS records, count(*) FILTER (WHERE run > first_run) AS reread,
         count(*) FILTER (WHERE run = first_run AND sent < started_at) AS backlog
  FROM per_record JOIN runs USING (run) LEFT JOIN sent USING ("partition", "offset") GROUP BY run
), busy AS (
  SELECT run, min(first) AS first_read, max(last) AS last_read, sum(n)::BIGINT AS reads, max(n) AS peak_reads
  FROM (SELECT run, min(arrived_at) AS first, max(arrived_at) AS last, count(*) AS n
        FROM placed WHERE run IS NOT NULL GROUP BY run, epoch_us(arrived_at) // 1000000)
  GROUP BY run
)
SELECT run_id, started_at, first_read, last_read, coalesce(reads, 0) AS reads, coalesce(records, 0) AS records,
       coalesce(reread, 0) AS reread, coalesce(backlog, 0) AS backlog, coalesce(peak_reads, 0) AS peak_reads
FROM runs LEFT JOIN busy USING (run) LEFT JOIN records USING (run)
