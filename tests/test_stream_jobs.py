"""Streaming jobs replayed over the stored topics.

Jobs with a fixed result are compared with their DuckDB statement. The
others are checked against what a run over the same micro-batches must
give: late-data bounds, an unbroken run, or counting laws.
"""

import json

import pytest
from pyspark.sql import functions as F

from clicklens.plans import batch, duckdb_sql, streams
from tests.helpers import assert_same, click_records, duck, duck_rows, spark_rows

FIXED = [
    "read_click_stream",
    "listed_url_minutes_job",
    "clickstream_job",
    "result_feed_job",
    "url_counts_idle_flush",
]


@pytest.fixture(scope="module")
def data_dir():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.001"


def test_url_counts_job_publishes_every_window_once(spark, data_dir):
    df = streams.url_counts_job(spark, data_dir)
    want = batch.url_counts_backfill(spark, data_dir)
    assert_same(spark_rows(df, want.columns), spark_rows(want), "url_counts_job")
    for row in df.collect():
        assert row["key"] == row["url"]
        assert json.loads(row["value"]) == {":key": row["url"], ":count": row["count"]}


def _closed(df, data_dir, spark):
    clicks = batch.clicks(spark, data_dir)
    mark = clicks.agg(F.max("event_time")).first()[0]
    return df.where(F.col("window_end") <= F.lit(mark) - F.expr("INTERVAL 20 SECONDS"))


def test_sliding_totals_job_emits_closed_windows(spark, data_dir):
    df = streams.sliding_totals_job(spark, data_dir)
    want = _closed(batch.sliding_totals_backfill(spark, data_dir), data_dir, spark)
    assert_same(spark_rows(df, want.columns), spark_rows(want), "sliding_totals_job")
    rows = df.collect()
    assert len({r["key"] for r in rows}) == len(rows)
    for row in rows:
        assert len(row["key"]) == 36
        assert row["value"] == '{":total":%d}' % row["total"]




def test_sliding_totals_late_drop_within_bounds(spark, data_dir):
    df = streams.sliding_totals_late_drop(spark, data_dir)
    full = {r["window_start"]: r["total"] for r in _closed(batch.sliding_totals_backfill(spark, data_dir), data_dir, spark).collect()}
    got = {r["window_start"]: r["total"] for r in df.collect()}
    assert len(got) == df.count()
    for start, total in got.items():
        assert 0 < total <= full[start]
    for row in df.collect():
        assert row["value"] == '{":total":%d}' % row["total"]


def test_listed_minutes_late_drop_within_bounds(spark, data_dir):
    df = streams.listed_url_minutes_late_drop(spark, data_dir)
    full = {(r["url"], r["window_start"]): r["count"] for r in streams.listed_url_minutes_job(spark, data_dir).collect()}
    for row in df.collect():
        assert 0 < row["count"] <= full[(row["url"], row["window_start"])]


def test_stop_and_resume_loses_and_repeats_nothing(spark, data_dir):
    df = streams.stop_and_resume(spark, data_dir)
    unbroken = streams.sliding_totals_late_drop(spark, data_dir)
    cols = ["window_start", "window_end", "total", "value"]
    assert_same(spark_rows(df, cols), spark_rows(unbroken, cols), "stop_and_resume")


def test_checkpoint_restart_equals_unbroken_run(spark, data_dir):
    df = streams.checkpoint_restart(spark, data_dir)
    keys = df.groupBy("output", "url", "window_start").count().where("count > 1").count()
    assert keys == 0
    want = duck_rows(duck(data_dir), duckdb_sql("clickstream_job"), df.columns)
    got = spark_rows(df)
    counts_got = {k: v for k, v in got.items() if k[0][1] == "counts"}
    counts_want = {k: v for k, v in want.items() if k[0][1] == "counts"}
    assert counts_got == counts_want


def test_checkpoint_restart_counts_every_click_of_disordered_tables(spark, odd):
    counts = streams.checkpoint_restart(spark, odd).where("output = 'counts'")
    assert counts.agg(F.sum("count")).head()[0] == batch.count_total(spark, odd).head()[0]


def test_url_counts_live_counts_every_click_once(spark, data_dir):
    df = streams.url_counts_live(spark, data_dir)
    clicks = batch.count_by_key(spark, data_dir)
    per_url = {r["url"]: r["s"] for r in df.groupBy("url").agg(F.sum("count").alias("s")).collect()}
    assert per_url == {r["url"]: r["count"] for r in clicks.collect()}
    assert df.groupBy("url", "window_start").count().where("count > 1").count() == 0


LOWER_BOUNDS = """
, pos AS (
  SELECT topic, "partition", "offset", min(file_row_number) AS rn
  FROM read_parquet('{path}', file_row_number = true) GROUP BY ALL
), ordered AS (
  SELECT c.*, p.rn,
         max(epoch_us(c.event_time)) OVER (ORDER BY p.rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_us
  FROM clicks c JOIN pos p USING (topic, "partition", "offset")
), mark AS (SELECT max(epoch_us(event_time)) - 20000000 AS m FROM clicks)
"""

SLIDING_BOUNDS = LOWER_BOUNDS + """
, hops AS (
  SELECT (epoch_us(event_time) // 5000000) * 5000000 - i * 5000000 AS s, prior_us
  FROM ordered, (VALUES (0), (1)) hop(i)
)
SELECT s, count(*) AS upper,
       count(*) FILTER (WHERE prior_us IS NULL OR s + 10000000 > prior_us - 20000000) AS lower
FROM hops, mark WHERE s + 10000000 <= m GROUP BY s
"""

MINUTE_BOUNDS = LOWER_BOUNDS + """
, buckets AS (
  SELECT o.url, (epoch_us(o.event_time) // 60000000) * 60000000 AS s, o.prior_us
  FROM ordered o JOIN url_lookup l ON o.url = l.url
)
SELECT url, s, count(*) AS upper,
       count(*) FILTER (WHERE prior_us IS NULL OR s + 60000000 > prior_us - 20000000) AS lower
FROM buckets, mark WHERE s + 60000000 <= m GROUP BY url, s
"""


def _micros(ts):
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - epoch) // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def busier_dir():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.01"


def _bounds(folder, template):
    sql = duckdb_sql("count_total").split("-- uses: clicks")[0]
    body = template.format(path=f"{folder}/click_records.parquet")
    return duck(folder).sql(sql + body).fetchall()


def test_sliding_totals_late_drop_meets_both_bounds(spark, busier_dir):
    df = streams.sliding_totals_late_drop(spark, busier_dir)
    got = {_micros(r["window_start"]): r["total"] for r in df.collect()}
    assert len(got) == df.count()
    bounds = {s: (lower, upper) for s, upper, lower in _bounds(busier_dir, SLIDING_BOUNDS)}
    assert set(got) <= set(bounds)
    for start, (lower, upper) in bounds.items():
        if lower:
            assert start in got, start
        if start in got:
            assert lower <= got[start] <= upper


def test_listed_minutes_late_drop_meets_both_bounds(spark, busier_dir):
    df = streams.listed_url_minutes_late_drop(spark, busier_dir)
    got = {(r["url"], _micros(r["window_start"])): r["count"] for r in df.collect()}
    assert len(got) == df.count()
    bounds = {(u, s): (lower, upper) for u, s, upper, lower in _bounds(busier_dir, MINUTE_BOUNDS)}
    assert set(got) <= set(bounds)
    for key, (lower, upper) in bounds.items():
        if lower:
            assert key in got, key
        if key in got:
            assert lower <= got[key] <= upper


def test_decoder_stage_quarantines_what_batch_quarantines(spark, data_dir):
    from clicklens.settings import run_dir
    from clicklens.sources import tables
    from clicklens.sources.replay import TopicReplay
    from clicklens.streaming import jobs
    from clicklens.streaming.runner import StreamRun

    folder = run_dir(spark, "decoder-quarantine")
    replay = TopicReplay(spark, tables.read_records(spark, data_dir), f"{folder}/source", 2).stage()
    run = StreamRun(spark, folder)
    run.start([jobs.decoder_output(replay.stream())])
    run.start([jobs.quarantine_output(run.table_stream("decoded", jobs.DECODED_SCHEMA))])
    run.feed(replay, [0, 1])
    run.stop()
    got = run.read("quarantine")
    want = batch.quarantine_bad_records(spark, data_dir)
    assert_same(spark_rows(got), spark_rows(want, got.columns), "quarantine")
    decoded = run.read("decoded")
    valid = decoded.where("valid").select("topic", "partition", "offset", "url", "time", "event_time")
    want_clicks = batch.project_clicks(spark, data_dir).where("valid").drop("valid")
    assert_same(spark_rows(valid), spark_rows(want_clicks, valid.columns), "decoded clicks")


def test_idle_windows_are_kept_by_the_built_in_aggregate(spark):
    from clicklens import schemas
    from clicklens.settings import run_dir
    from clicklens.streaming import jobs
    from clicklens.streaming.idle import idle_flush_counts
    from clicklens.streaming.runner import StreamRun

    folder = run_dir(spark, "many-idle-windows")
    click_records(spark, 20_000).write.parquet(f"{folder}/topic")
    run = StreamRun(spark, folder, trigger="1 second")
    with run:
        clicks = jobs.clicks_of(jobs.live_clock(spark.readStream.schema(schemas.RECORD).parquet(f"{folder}/topic")), "proc_time")
        # A clock 10 minutes ahead closes the windows with the second micro-batch.
        counts = idle_flush_counts(clicks, jobs.heartbeat(spark, ahead=600_000_000))
        run.start([jobs.Output("counts", counts, counts.schema, timers=True)])
        run.drain()
        run.drain()
        assert [op["operatorName"] for op in run.queries["counts"].lastProgress["stateOperators"]] == ["stateStoreSave"]
    rows = run.read("counts")
    assert rows.agg(F.count("*"), F.count_distinct("url"), F.sum("count")).head() == (20_000, 20_000, 20_000)
