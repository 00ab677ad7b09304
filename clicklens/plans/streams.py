"""Streaming jobs run over the stored topics, each as a function of (spark, data folder).

Every job replays the stored records through real Structured Streaming
queries (see :mod:`clicklens.sources.replay`): a single pass puts the whole
table in one micro-batch, the late-data and recovery jobs cut it into
several. Queries trigger every 2 seconds, so progress is saved every 2
seconds, and each output writes to its own table through
:class:`~clicklens.streaming.sinks.BatchTableSink`. The functions return
what the outputs stored, as batch DataFrames.

Run folders are created under the session's checkpoint directory
(``spark.checkpoint.dir``) and left in place for inspection.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import joins, messages
from clicklens.operators.windows import sliding_totals
from clicklens.settings import COUNTS_TOPIC, DEFAULTS, TOTAL_TOPIC, prepare, run_dir
from clicklens.sources import fs, tables, topics
from clicklens.sources.replay import StoredTopic, TopicReplay
from clicklens.streaming import archive, jobs
from clicklens.streaming.idle import idle_flush_counts
from clicklens.streaming.retention import RetainedTopic
from clicklens.streaming.runner import StreamRun, folder_and_file, start_click_job

# Micro-batches for jobs that must see data arrive in several pieces.
SEVERAL_BATCHES = 4


def _in_place(spark: SparkSession, data_dir: str, name: str, *record_tables: str) -> tuple[StreamRun, StoredTopic]:
    """A run over the whole stored topic, read where it lies."""
    prepare(spark)
    folder = run_dir(spark, name)
    path = tables.table_pattern(data_dir, *(record_tables or ("click_records",)))
    return StreamRun(spark, folder, trigger=DEFAULTS.trigger_interval), StoredTopic(spark, path, f"{folder}/source").stage()


def _replay(
    spark: SparkSession, data_dir: str, name: str, batches: int = SEVERAL_BATCHES, read_log: DataFrame | None = None
) -> tuple[StreamRun, TopicReplay]:
    """A run over the stored topic cut into micro-batches, by read time if a read log is given."""
    prepare(spark)
    folder = run_dir(spark, name)
    replay = TopicReplay(spark, tables.read_records(spark, data_dir), f"{folder}/source", batches, read_log).stage()
    return StreamRun(spark, folder, trigger=DEFAULTS.trigger_interval), replay


def _latest_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the job read each record last."""
    return joins.latest_arrivals(tables.read_arrivals(spark, data_dir))


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`_latest_reads`, fixed for a run that joins it with its stream."""
    return joins.hold_fixed(_latest_reads(spark, data_dir))


def _fixed_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = tables.read_lookup(spark, tables.table_path(data_dir, "url_lookup"))
    return joins.hold_fixed(joins.lookup_multiplicity(lookup))


def _all_slices(replay: TopicReplay | StoredTopic) -> list[int]:
    return list(range(replay.batches))


def read_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of topic clicks, read as a stream from the earliest offset, once each."""
    run, replay = _in_place(spark, data_dir, "read_click_stream")
    with run:
        stream = replay.stream()
        run.start([jobs.Output("records", stream, schemas.RECORD)])
        run.feed(replay, _all_slices(replay))
        run.stop()
    return run.read("records")


def _start_decoded(run: StreamRun, replay: TopicReplay | StoredTopic, outputs, read_log: DataFrame | None = None) -> None:
    """Start the decoder stage on the replayed topic, then the outputs on its table.

    ``outputs`` builds the output list from the decoded stream. The decoder
    is started first, so draining the queries in start order lets every
    released slice pass through the decoder before the outputs read it.
    """
    run.start([jobs.decoder_output(replay.stream(), read_log=read_log)])
    run.start(outputs(run.table_stream("decoded", jobs.DECODED_SCHEMA)))


def url_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-URL 5-second processing-time counts published to topic counts.

    The processing clock is each record's latest read time in the read log.
    Windows close as the clock passes them; once the replayed input has
    ended, the windows still open are final and are flushed too.
    """
    run, replay = _in_place(spark, data_dir, "url_counts_job")
    with run:

        def outputs(decoded):
            return [jobs.counts_output(jobs.clicks_from_decoded(decoded)), jobs.quarantine_output(decoded)]

        _start_decoded(run, replay, outputs, _read_log(spark, data_dir))
        run.feed(replay, _all_slices(replay))
        run.stop()
        run.flush_open_counts()
    return run.read("counts")


def sliding_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10-second totals published to topic total under random keys."""
    run, replay = _in_place(spark, data_dir, "sliding_totals_job")
    with run:

        def outputs(decoded):
            return [jobs.totals_output(jobs.clicks_from_decoded(decoded)), jobs.quarantine_output(decoded)]

        _start_decoded(run, replay, outputs)
        run.feed(replay, _all_slices(replay))
        run.stop()
    return run.read("total")


def listed_url_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts of the listed URLs, printed to the console as minutes close."""
    multiplicity = _fixed_multiplicity(spark, data_dir)
    run, replay = _in_place(spark, data_dir, "listed_url_minutes_job")
    with run:

        def outputs(decoded):
            return [jobs.console_output(jobs.clicks_from_decoded(decoded), multiplicity), jobs.quarantine_output(decoded)]

        _start_decoded(run, replay, outputs)
        run.feed(replay, _all_slices(replay))
        run.stop()
    return run.read("console")


def write_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each per-minute listed-URL row as it is appended; returns the printed rows."""
    return listed_url_minutes_job(spark, data_dir)


def clickstream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three outputs of the click job from one read of topic clicks, tagged by output."""
    multiplicity = _fixed_multiplicity(spark, data_dir)
    run, replay = _in_place(spark, data_dir, "clickstream_job")
    with run:
        start_click_job(run, replay.stream(), multiplicity, read_log=_read_log(spark, data_dir))
        run.feed(replay, _all_slices(replay))
        run.stop()
        run.flush_open_counts()
    return jobs.tagged({name: run.read(name) for name in ("counts", "total", "console")})


def checkpoint_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click job killed mid-input and restarted from its last saved progress.

    Returns the distinct union of everything emitted before and after the
    restart, tagged by output.
    """
    multiplicity = _fixed_multiplicity(spark, data_dir)
    run, replay = _replay(spark, data_dir, "checkpoint_restart", read_log=_latest_reads(spark, data_dir))
    with run:
        start_click_job(run, replay.stream(), multiplicity, attempt="before")
        run.feed(replay, [0, 1])
        if replay.release(2):
            run.kill_midway("decoded")
        start_click_job(run, replay.stream(), multiplicity, attempt="after")
        run.drain()
        run.feed(replay, list(range(3, replay.batches)))
        run.stop()
        run.flush_open_counts(attempt="after")
        parts = [
            jobs.tagged({name: run.read(name, attempt) for name in ("counts", "total", "console")})
            for attempt in ("before", "after")
        ]
    return parts[0].unionByName(parts[1]).distinct()


def stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the sliding-totals job midway, copy its progress, resume from the copy.

    The first run is stopped on request once it has emitted a window; the
    resumed run starts from a copy of its checkpoint and writes to a fresh
    output folder. Returns the rows of both runs.
    """
    run, replay = _replay(spark, data_dir, "stop_and_resume")
    with run:
        stream = replay.stream()
        clicks = jobs.clicks_of(stream)
        run.start([jobs.totals_output(clicks)], attempt="first")
        released = 0
        while released < replay.batches - 1:
            run.feed(replay, [released])
            released += 1
            if not run.read("total", "first").isEmpty():
                break
        run.stop()
        copy = f"{run.folder}/checkpoints-copy/total"
        fs.copy_tree(spark, run.checkpoint("total"), copy)
        run.start([jobs.totals_output(jobs.clicks_of(replay.stream()))], checkpoints={"total": copy}, attempt="resumed")
        run.drain()
        run.feed(replay, list(range(released, replay.batches)))
        run.stop()
    return run.read("total", "first").unionByName(run.read("total", "resumed"))


def sliding_totals_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding totals over several micro-batches; clicks late for a window are dropped from it."""
    run, replay = _replay(spark, data_dir, "sliding_totals_late_drop")
    with run:
        stream = replay.stream()
        run.start([jobs.totals_output(jobs.clicks_of(stream))])
        run.feed(replay, _all_slices(replay))
        run.stop()
    return run.read("total").select("window_start", "window_end", "total", "value")


def listed_url_minutes_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute listed-URL counts over several micro-batches, late clicks dropped."""
    multiplicity = _fixed_multiplicity(spark, data_dir)
    run, replay = _replay(spark, data_dir, "listed_url_minutes_late_drop")
    with run:
        stream = replay.stream()
        run.start([jobs.console_output(jobs.clicks_of(stream), multiplicity)])
        run.feed(replay, _all_slices(replay))
        run.stop()
    return run.read("console")


def result_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads of topics counts and total as text, read as one stream."""
    run, replay = _in_place(spark, data_dir, "result_feed_job", "count_messages", "total_messages")
    with run:
        stream = replay.stream()
        payloads = messages.message_payloads(stream)
        schema = payloads.schema
        run.start([jobs.Output("payloads", payloads, schema, echo=True)])
        run.feed(replay, _all_slices(replay))
        run.stop()
    return run.read("payloads")


def result_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-URL counts and sliding totals to their topics and read both back as one stream.

    Returns one row per message read, with the URL and number it carries.
    """
    run = StreamRun(spark, run_dir(spark, "result_topics_job"), trigger=DEFAULTS.trigger_interval)
    root = f"{run.folder}/topics"
    for topic, job in ((COUNTS_TOPIC, url_counts_job), (TOTAL_TOPIC, sliding_totals_job)):
        topics.write_topic(topics.topic_records(job(spark, data_dir), topic), root, topic)
    with run:
        payloads = messages.message_payloads(topics.stream_topics(spark, root, [COUNTS_TOPIC, TOTAL_TOPIC]))
        run.start([jobs.Output("payloads", payloads, payloads.schema, echo=True)])
        run.drain()
        run.stop()
    return messages.read_results(run.read("payloads"))


def append_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append counts and totals to topics that hold messages already, each when its window closes.

    The run is killed midway and restarted from its saved progress. Returns
    the appended messages, read from the topics.
    """
    run, timed = _replay(spark, data_dir, "append_results_job", read_log=_latest_reads(spark, data_dir))
    ordered = TopicReplay(spark, tables.read_records(spark, data_dir), f"{run.folder}/ordered", timed.batches).stage()
    run.topics_root = f"{run.folder}/topics"
    stored = {COUNTS_TOPIC: "count_messages", TOTAL_TOPIC: "total_messages"}
    logs = [topics.TopicLog(spark, run.topics_root, topic, run.writer) for topic in stored]
    for log, table in zip(logs, stored.values(), strict=True):
        log.create(tables.read_records(spark, data_dir, table))

    def start() -> None:
        clicks = jobs.clicks_of(timed.stream(), "proc_time")
        run.start([jobs.counts_output(clicks), jobs.totals_output(jobs.clicks_of(ordered.stream()))])

    with run:
        start()
        for i in _all_slices(timed):
            released = [timed.release(i), ordered.release(i)]
            if i == timed.batches // 2 and any(released):
                run.kill_midway("counts" if released[0] else "total")
                start()
            run.drain()
        run.stop()
        run.flush_open_counts()
    appended = [log.read().where(F.col("writer") == run.writer) for log in logs]
    return messages.read_results(messages.message_payloads(appended[0].unionByName(appended[1])))


def topic_retention_job(spark: SparkSession, data_dir: str, retention: str = "1 hour") -> DataFrame:
    """Store topic clicks as a stream delivers it, then drop its expired records and merge its files.

    Returns what each topic partition keeps, read from the stored topic, and
    how many records it lost.
    """
    run, replay = _replay(spark, data_dir, "topic_retention_job")
    topic = RetainedTopic(spark, f"{run.folder}/clicks")
    query = replay.stream().writeStream.foreachBatch(topic.add).option("checkpointLocation", run.checkpoint("clicks"))
    for i in _all_slices(replay):
        # Each slice is a micro-batch, whose files are stored side by side.
        if replay.release(i):
            query.trigger(availableNow=True).start().awaitTermination()
    if not topic.segments:
        return spark.createDataFrame([], "topic string, partition int, kept long, removed long, first_offset long, last_offset long")
    removed = topic.clean(retention)
    kept = topic.read().groupBy("topic", "partition").agg(
        F.count("*").alias("kept"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return removed.join(kept, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("kept", F.lit(0)).alias("kept"), "removed", "first_offset", "last_offset"
    )


def rescale_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-URL counts, stopped midway with 4 state partitions and resumed with 8.

    The number of state partitions is fixed for a saved progress. The second
    run therefore has one of its own: it reads the open windows of the first
    run as its first input, and of the topic only what that run had not read.
    """
    first, replay = _replay(spark, data_dir, "rescale_and_resume", 2 * SEVERAL_BATCHES, _latest_reads(spark, data_dir))
    first.state_partitions = 4
    released = 0
    with first:
        first.start([jobs.counts_output(jobs.clicks_of(replay.stream(), "proc_time"))])
        while released < replay.batches // 2:
            first.feed(replay, [released])
            released += 1
    second = StreamRun(spark, f"{first.folder}/rescaled", trigger=DEFAULTS.trigger_interval, state_partitions=8)
    carried, done = f"{second.folder}/carried", f"{second.folder}/read-files"
    first.open_counts().write.parquet(carried)
    first.read_files("counts").write.parquet(done)
    windows = spark.readStream.schema("url string, window_start timestamp, window_end timestamp, count long").parquet(carried)
    placed = replay.stream().select("*", folder_and_file("_metadata.file_path").alias("file"))
    unread = placed.join(spark.read.parquet(done), "file", "left_anti").drop("file")
    clicks = jobs.clicks_of(unread, "proc_time")
    with second:
        counts = jobs.rescaled_counts(clicks, windows)
        second.start([jobs.Output("counts", counts, jobs.COUNTS_SCHEMA)])
        second.drain()
        second.feed(replay, list(range(released, replay.batches)))
        second.stop()
        second.flush_open_counts()
    return first.read("counts").unionByName(second.read("counts")).select("url", "window_start", "window_end", "count")


def late_drop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored log of the sliding totals: per micro-batch its clicks, its watermark and what it dropped as late.

    Spark's own count of dropped rows is taken after clicks were added up, so
    late clicks are counted from the records of the micro-batch, by the
    watermark that the query reports for it.
    """
    run, replay = _replay(spark, data_dir, "late_drop_log")
    path = f"{run.folder}/log"

    def log(i: int) -> None:
        read = [progress for progress in run.queries["total"].recentProgress if progress["numInputRows"] > 0]
        if replay.released(i) is None or not read:
            return
        clicks = jobs.clicks_of(replay.released(i)).select("event_time")
        watermark = F.lit(read[-1]["eventTime"].get("watermark")).cast("timestamp")
        totals = sliding_totals(clicks).withColumn("late", F.col("window_end") <= watermark)
        row = totals.agg(F.sum(F.when(F.col("late"), F.col("total")).otherwise(0)).alias("dropped"), F.sum("total").alias("pairs"))
        # Every click is in two windows.
        row = row.where("pairs > 0").select(F.expr("pairs div 2").alias("clicks"), watermark.alias("watermark"), "dropped")
        row.write.mode("overwrite").parquet(f"{path}/batch={i}")

    with run:
        run.start([jobs.totals_output(jobs.clicks_of(replay.stream()))])
        run.feed(replay, _all_slices(replay), after_each=log)
        run.stop()
    schema = "batch long, clicks long, watermark timestamp, dropped long"
    return (spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)).select("batch", "clicks", "watermark", "dropped")


def archive_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every record of topic clicks by day; returns what the archive holds per day and partition."""
    folder = run_dir(spark, "archive_clicks_job")
    path = f"{folder}/archive"
    archive.archive_records(tables.stream_records(spark, data_dir), path, f"{folder}/checkpoint")
    return archive.archive_contents(archive.read_archive(spark, path))


def _idle_counts(spark: SparkSession, data_dir: str, name: str, live: bool) -> DataFrame:
    run, replay = (_replay if live else _in_place)(spark, data_dir, name)
    with run:
        if live:
            clicks = jobs.clicks_of(jobs.live_clock(replay.stream()), "proc_time")
            beats = jobs.heartbeat(spark)
        else:
            read_log = _read_log(spark, data_dir)
            clicks = jobs.with_read_times(jobs.clicks_of(replay.stream()), read_log)
            # The log's clock goes on from its last entry.
            last = read_log.agg(F.unix_micros(F.max("proc_time"))).head()[0]
            beats = jobs.heartbeat(spark, ahead=last - time.time_ns() // 1000 if last is not None else 0)
        counts = idle_flush_counts(clicks, beats)
        run.start([jobs.Output("counts", counts, counts.schema, timers=True)])
        run.feed(replay, _all_slices(replay))
        _wait_for_windows(run, "counts")
        run.stop()
    return run.read("counts")


def _wait_for_windows(run: StreamRun, name: str, size: timedelta = timedelta(seconds=5)) -> None:
    """Wait until the clock of ``name`` has passed the end of every window that holds a click read so far."""
    query = run.queries[name]
    latest = max((p["eventTime"]["max"] for p in query.recentProgress if "max" in p["eventTime"]), default=None)
    while latest and query.isActive:
        watermark = query.lastProgress["eventTime"].get("watermark")
        if watermark and datetime.fromisoformat(watermark) >= datetime.fromisoformat(latest) + size:
            return
        time.sleep(0.2)
    if latest:
        raise query.exception() or RuntimeError(f"{name} was stopped before it had sent its windows")


def url_counts_idle_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-URL 5-second counts on the read-log clock, all emitted once input goes idle."""
    return _idle_counts(spark, data_dir, "url_counts_idle_flush", live=False)


def url_counts_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-URL 5-second counts on the live wall clock of the running job.

    Records are replayed in several micro-batches and stamped with the clock
    of the batch that reads them; idle windows are flushed on time.
    """
    return _idle_counts(spark, data_dir, "url_counts_live", live=True)
