"""A hand-made click stream with known results per micro-batch.

Times are seconds after 2024-01-01 00:00:00 UTC; the rows are made up for
the test. Batch 0 sits on window boundaries, batch 1 moves the watermark to
exactly 10 s, batch 3 holds clicks that are late for some windows, batch 4
crosses a minute and batch 5 is a far-future click on an unlisted URL that
closes everything before it.
"""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from clicklens.operators import joins, windows
from clicklens.schemas import RECORD
from clicklens.settings import run_dir
from clicklens.sources import fs
from clicklens.sources.replay import TopicReplay
from clicklens.streaming import jobs
from clicklens.streaming.runner import StreamRun

ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

BATCHES = [
    [("/url/4", 1), ("/url/4", 4.999), ("/url/6", 5), ("/url/1", 9.999), ("/url/4", 10)],
    [("/url/6", 30)],
    [("/url/1", 31)],
    [("/url/4", 7), ("/url/6", 2)],
    [("/url/4", 59.999), ("/url/4", 60)],
    [("/url/0", 200)],
]


def _records(spark):
    rows, offset = [], 0
    for batch, clicks in enumerate(BATCHES):
        for url, seconds in clicks:
            ts = ORIGIN + dt.timedelta(seconds=seconds)
            value = json.dumps({"url": url, "time": int(ts.timestamp())}).encode()
            rows.append((json.dumps(url).encode(), value, "clicks", 0, offset, ts, 0, [], batch))
            offset += 1
    schema = StructType(list(RECORD.fields) + [StructField("batch", IntegerType())])
    return spark.createDataFrame(rows, schema)


def _run(spark, name, batches=len(BATCHES)):
    folder = run_dir(spark, name)
    replay = TopicReplay(spark, _records(spark), f"{folder}/source", batches, batch_of="batch").stage()
    return StreamRun(spark, folder, trigger="1 second", state_partitions=2), replay


def _seconds(ts):
    return round((ts - ORIGIN.replace(tzinfo=None)).total_seconds()) if ts.tzinfo is None else round((ts - ORIGIN).total_seconds())


STREAMING_TOTALS = {-5: 2, 0: 4, 5: 4, 10: 1, 25: 2, 30: 2, 50: 1, 55: 2, 60: 1}


def test_sliding_totals_streaming(spark):
    run, replay = _run(spark, "golden-totals")
    run.start([jobs.totals_output(jobs.clicks_of(replay.stream()))])
    run.feed(replay, list(range(replay.batches)))
    run.stop()
    got = {_seconds(r["window_start"]): r["total"] for r in run.read("total").collect()}
    assert got == STREAMING_TOTALS


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_listed_minutes_streaming_with_duplicate_lookup(spark, max_broadcast_rows):
    for listed, expected in [
        (["/url/4", "/url/6"], {("/url/4", 0): 5, ("/url/4", 60): 1, ("/url/6", 0): 3}),
        (["/url/4", "/url/4", "/url/6"], {("/url/4", 0): 10, ("/url/4", 60): 2, ("/url/6", 0): 3}),
    ]:
        lookup = spark.createDataFrame([(u,) for u in listed], "url string")
        multiplicity = joins.hold_fixed(joins.lookup_multiplicity(lookup))
        run, replay = _run(spark, "golden-minutes")
        clicks = jobs.clicks_of(replay.stream())
        run.start([jobs.console_output(clicks, multiplicity, max_broadcast_rows=max_broadcast_rows)])
        run.feed(replay, list(range(replay.batches)))
        run.stop()
        rows = run.read("console").collect()
        assert {(r["url"], _seconds(r["window_start"])): r["count"] for r in rows} == expected
        for r in rows:
            assert _seconds(r["rowtime"]) == _seconds(r["window_end"])
            assert (r["window_end"] - r["rowtime"]) == dt.timedelta(milliseconds=1)


def test_processing_time_counts_with_injected_clock(spark):
    clicks = _records(spark).select(
        F.get_json_object(F.col("value").cast("string"), "$.url").alias("url"), F.col("timestamp").alias("clock")
    )
    counts = windows.tumbling_counts(clicks, "clock", "5 seconds").collect()
    got = sorted(((r["url"], _seconds(r["window_start"])), r["count"]) for r in counts)
    assert (("/url/4", 0), 2) in got
    assert len(got) == 11
    assert sorted(c for _, c in got) == [1] * 10 + [2]


def test_stop_copy_and_resume_emits_each_window_once(spark):
    run, replay = _run(spark, "golden-resume")
    run.start([jobs.totals_output(jobs.clicks_of(replay.stream()))], attempt="first")
    run.feed(replay, [0, 1, 2])
    run.stop()
    first = {_seconds(r["window_start"]): r["total"] for r in run.read("total", "first").collect()}
    assert first == {-5: 2, 0: 4}
    copy = f"{run.folder}/copy"
    fs.copy_tree(spark, run.checkpoint("total"), copy)
    run.start([jobs.totals_output(jobs.clicks_of(replay.stream()))], checkpoints={"total": copy}, attempt="second")
    run.feed(replay, [3, 4, 5])
    run.stop()
    second = [(_seconds(r["window_start"]), r["total"]) for r in run.read("total", "second").collect()]
    assert len(second) == 7
    assert dict(second) == {k: v for k, v in STREAMING_TOTALS.items() if k not in first}


def test_empty_input_total_is_zero_and_windows_are_empty(spark):
    empty = spark.createDataFrame([], "event_time timestamp")
    assert [r["total"] for r in windows.count_total(empty).collect()] == [0]
    assert windows.sliding_totals(empty).count() == 0


def test_sql_over_registered_clicks_uses_record_time(spark):
    from clicklens.operators import records

    # Payload times are made up to sit an hour off the record timestamps.
    rows = []
    for i, (url, seconds) in enumerate([("/a", 1), ("/a", 61), ("/b", 62)]):
        ts = ORIGIN + dt.timedelta(seconds=seconds)
        value = json.dumps({"url": url, "time": int(ts.timestamp()) - 3600}).encode()
        rows.append((None, value, "clicks", 0, i, ts, 0, []))
    clicks = records.valid_clicks(spark.createDataFrame(rows, RECORD))
    records.register_clicks(clicks, "golden_clicks")
    got = spark.sql(
        "SELECT url, window.start AS s, count(url) AS n FROM golden_clicks "
        "GROUP BY url, window(event_time, '60 seconds')"
    ).collect()
    assert sorted((r["url"], _seconds(r["s"]), r["n"]) for r in got) == [("/a", 0, 1), ("/a", 60, 1), ("/b", 60, 1)]


def _await_clicks(run, clicks):
    deadline = time.monotonic() + 90
    while time.monotonic() < deadline:
        if run.read("counts").groupBy().sum("count").first()[0] == clicks:
            return
        time.sleep(1)


def test_live_click_job_flushes_counts_on_idle_input(spark):
    from clicklens.streaming.runner import start_click_job

    lookup = spark.createDataFrame([("/url/4",), ("/url/6",)], "url string")
    multiplicity = joins.hold_fixed(joins.lookup_multiplicity(lookup))
    run, replay = _run(spark, "golden-live")
    with run:
        start_click_job(run, replay.stream(), multiplicity, flush_on_idle=True)
        run.feed(replay, list(range(replay.batches)))
        counts_query = run.queries["counts"]
        _await_clicks(run, sum(len(b) for b in BATCHES))
        assert counts_query.isActive
    rows = run.read("counts").collect()
    assert sum(r["count"] for r in rows) == sum(len(b) for b in BATCHES)
    for r in rows:
        assert json.loads(r["value"]) == {":key": r["url"], ":count": r["count"]}


def test_clicks_handed_on_late_do_not_reopen_a_sent_window(spark):
    run, replay = _run(spark, "golden-slow-decoder")
    with run:
        # All clicks were decoded at one time, but the last ones arrive after the first were sent.
        stream = replay.stream().withColumn("proc_time", F.lit(ORIGIN))
        run.start([jobs.counts_output(jobs.clicks_of(stream, "proc_time"), flush_on_idle=True)])
        run.feed(replay, [0])
        _await_clicks(run, len(BATCHES[0]))
        run.feed(replay, list(range(1, replay.batches)))
        _await_clicks(run, sum(len(b) for b in BATCHES))
    rows = run.read("counts").collect()
    assert len({(r["url"], r["window_start"]) for r in rows}) == len(rows)
    assert sum(r["count"] for r in rows) == sum(len(b) for b in BATCHES)


def test_partial_counts_of_a_batch():
    import pyarrow as pa

    from clicklens.streaming.idle import batch_counts

    rows = [("/a", 0, 5000, 10), ("/a", 0, 5000, 30), ("/a", 5000, 10000, 5000), ("/b", 0, 5000, 20)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("url", "start_ms", "end_ms", "clock_ms"), r, strict=True)) for r in rows])
    got = {tuple(row.values()) for row in batch_counts(batch).to_pylist()}
    assert got == {("/a", 0, 5000, 30, 2), ("/a", 5000, 10000, 5000, 1), ("/b", 0, 5000, 20, 1)}
    assert batch_counts(batch.slice(0, 0)).num_rows == 0
