"""Jobs that keep stored topics: appended results, retention, rescaling and the log of late clicks."""

import json

import pytest
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.plans import batch, duckdb_sql, streams
from clicklens.settings import run_dir
from clicklens.sources import fs, tables
from clicklens.sources.replay import StoredTopic, TopicReplay
from clicklens.sources.topics import TopicLog
from clicklens.streaming.retention import RetainedTopic, merged_records
from tests.helpers import assert_same, click_records, duck, duck_rows, spark_rows


def test_results_are_appended_once_over_a_kill(spark, odd):
    got = streams.append_results_job(spark, odd).collect()
    counts = [r for r in got if r.topic == "counts"]
    want = batch.url_counts_backfill(spark, odd)
    assert sorted((r.url, r["count"]) for r in counts) == sorted((r.url, r["count"]) for r in want.collect())
    assert {r.url for r in got if r.topic == "total"} == {None}
    for r in got:
        assert r["count"] == json.loads(r.payload)[":count" if r.topic == "counts" else ":total"]
    places = {}
    for r in counts:
        places.setdefault(r.url, set()).add(r.partition)
    assert all(len(found) == 1 for found in places.values())
    for topic, table in (("counts", "count_messages"), ("total", "total_messages")):
        stored = tables.read_records(spark, odd, table).groupBy("partition").agg(F.max("offset").alias("last"))
        last = {r["partition"]: r["last"] for r in stored.collect()}
        for partition in range(4):
            offsets = sorted(r.offset for r in got if (r.topic, r.partition) == (topic, partition))
            first = last.get(partition, -1) + 1
            assert offsets == list(range(first, first + len(offsets)))


def test_a_repeated_batch_keeps_its_offsets(spark):
    root = run_dir(spark, "topic-log")
    rows = spark.createDataFrame([(f"/{i}", None, f"k{i}", f"v{i}") for i in range(50)], "url string, window_start timestamp, key string, value string")
    log = TopicLog(spark, root, "counts", "first")

    def places():
        return {bytes(r.value): (r.partition, r.offset) for r in log.read().collect()}

    log.append(rows, 0, ("url",))
    log.append(rows.where("url like '%1'"), 1, ("url",))
    before = places()
    assert log.read().count() == 55
    log.append(rows, 1, ("url",))  # finished, so it's left as it is
    assert places() == before
    # The batch was cut short before its entry was written.
    fs.delete_tree(spark, f"{log.ledger}/batch_id=1")
    log.append(rows.where("url like '%1'"), 1, ("url",))
    assert places() == before
    TopicLog(spark, root, "counts", "second").append(rows, 0, ("url",))
    assert log.read().count() == 105
    for partition in range(4):
        offsets = sorted(r.offset for r in log.read().where(F.col("partition") == partition).collect())
        assert offsets == list(range(len(offsets)))


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_retention_matches_duckdb_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = streams.topic_retention_job(spark, data_dir)
    assert_same(spark_rows(got), duck_rows(duck(data_dir), duckdb_sql("topic_retention_job"), got.columns))


def test_cleaning_again_changes_nothing_and_files_stay_few(spark, odd):
    path = run_dir(spark, "retained")
    topic = RetainedTopic(spark, path)
    records = tables.read_records(spark, odd)
    topic.add(records.where("offset % 2 = 0").repartition(6), 0)
    topic.add(records.where("offset % 2 = 0").repartition(6), 0)
    topic.clean("10 days")
    files = topic.read().inputFiles()
    assert len(files) == 1
    topic.clean("10 days")
    assert topic.read().inputFiles() == files
    topic.add(records.repartition(6), 1)
    topic.clean("10 days")
    assert len(topic.read().inputFiles()) == 1
    assert_same(spark_rows(topic.read()), spark_rows(records.dropDuplicates(schemas.RECORD_KEY)))
    counted = []
    query = topic.stream().writeStream.foreachBatch(lambda rows, _: counted.append(rows.count())).trigger(availableNow=True)
    query.option("checkpointLocation", f"{path}-reader").start().awaitTermination()
    assert sum(counted) == topic.read().count()


def test_rescaled_run_repeats_and_loses_no_window(spark, odd):
    got = streams.rescale_and_resume(spark, odd)
    assert_same(spark_rows(got), spark_rows(batch.url_counts_backfill(spark, odd).select(got.columns)))


def test_log_of_late_clicks_explains_what_the_totals_lack(spark, sf001):
    log = streams.late_drop_log(spark, sf001).orderBy("batch").collect()
    assert sum(r.clicks for r in log) == batch.count_total(spark, sf001).head()[0]
    assert [r.watermark for r in log] == sorted(r.watermark for r in log) and len(log) >= 3
    emitted = streams.sliding_totals_late_drop(spark, sf001)
    closed = batch.sliding_totals_backfill(spark, sf001).join(emitted.agg(F.max("window_end").alias("last")), F.col("window_end") <= F.col("last"))
    missing = closed.agg(F.sum("total")).head()[0] - emitted.agg(F.sum("total")).head()[0]
    assert 0 < sum(r.dropped for r in log) == missing


def test_positions_follow_files_and_rows(spark, odd, tmp_path):
    """Two files are cut in their order, copies count where they stand first, and nothing is lost."""
    records = tables.read_records(spark, odd)
    source = f"{tmp_path}/click_records.parquet"
    rows = records.limit(400).collect()
    for part in (rows[:100], rows[100:] + rows[:50]):
        spark.createDataFrame(part, schemas.RECORD).coalesce(1).write.mode("append").parquet(source)
    files = sorted(spark.read.parquet(source).inputFiles())
    order = [tuple(r) for f in files for r in spark.read.parquet(f).select(schemas.RECORD_KEY).collect()]
    first = list(dict.fromkeys(order))
    replay = TopicReplay(spark, tables.read_records(spark, str(tmp_path)), f"{tmp_path}/replay", 3).stage()
    slices = []
    for i in range(3):
        replay.release(i)
        slices.append({tuple(r) for r in replay.released(i).select(schemas.RECORD_KEY).collect()})
    size = len(order)
    for i, found in enumerate(slices):
        assert found == {key for key in first if order.index(key) * 3 // size == i}
    stored = StoredTopic(spark, tables.table_pattern(str(tmp_path), "click_records"), f"{tmp_path}/stored").stage()
    seen = []
    query = stored.stream().writeStream.foreachBatch(lambda rows, _: seen.extend(tuple(r) for r in rows.select(schemas.RECORD_KEY).collect()))
    query.option("checkpointLocation", f"{tmp_path}/reader").trigger(availableNow=True).start().awaitTermination()
    assert sorted(seen) == sorted(first)


def test_replayed_records_carry_their_read_time(spark, tmp_path):
    click_records(spark, 90).write.parquet(f"{tmp_path}/topic")
    records = spark.read.schema(schemas.RECORD).parquet(f"{tmp_path}/topic")
    log = records.where("offset < 80").select("partition", "offset", F.expr("timestamp + INTERVAL 7 SECONDS").alias("proc_time"))
    replay = TopicReplay(spark, records, f"{tmp_path}/replay", 3, log).stage()
    assert all(replay.release(i) for i in range(3))
    rows = [row for i in range(3) for row in replay.released(i).collect()]
    assert len(rows) == 90
    assert all((row.proc_time is None) if row.offset >= 80 else (row.proc_time - row.timestamp).seconds == 7 for row in rows)
    assert "proc_time" in replay.stream().columns


def test_merging_shuffles_records_once(spark):
    records = click_records(spark, 3000)
    merged = merged_records(records.union(records), 4)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    files = merged.select(F.spark_partition_id().alias("part"), *schemas.RECORD_KEY)
    assert files.distinct().count() == 3000 and files.select("part").distinct().count() == 4
