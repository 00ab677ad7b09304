"""The click job's streaming outputs, built on a stream of message records.

Each builder takes streaming DataFrames and returns the streaming result of
one output; :class:`Output` bundles it with its output mode and stored
schema, and :mod:`clicklens.streaming.runner` starts the queries with their
own checkpoints.

* ``counts``: clicks per URL in 5-second windows of processing time. The
  clock is a column: ``current_timestamp()`` on a live stream, or the read
  time of each record when a stored read log is replayed. A zero-delay
  watermark on the clock closes a window as soon as the clock has passed
  its end, so each window is sent once, in append mode.
* ``total``: all clicks in 10-second event-time windows sliding by 5
  seconds, with a 20-second watermark; late clicks are dropped per window.
* ``console``: per-minute matches of the lookup list. The watermark is set
  on all clicks *before* the join, so clicks on unlisted URLs still move
  event time forward; filtering the URLs first would stall it.
* ``quarantine``: records that cannot be decoded, with the reason.

A job reads its topic once: the decoder stage (:func:`decoder_output`)
decodes every record a single time into an exactly-once parquet table, and
each output is a query streaming from that table with its own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clicklens.operators import joins, messages, records, windows
from clicklens.settings import BROADCAST_LOOKUP_MAX_ROWS, COUNTS_TOPIC, DEFAULTS, TOTAL_TOPIC, JobParams

COUNTS_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("count", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
TOTALS_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("total", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
MINUTES_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("rowtime", TimestampType()),
        StructField("count", LongType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("reason", StringType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("timestamp", TimestampType()),
    ]
)
# Records decoded once by the decoder stage; read by every output.
DECODED_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("valid", BooleanType()),
        StructField("url", StringType()),
        StructField("time", LongType()),
        StructField("event_time", TimestampType()),
        StructField("proc_time", TimestampType()),
        StructField("reason", StringType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


@dataclass
class Output:
    """One streaming output: its rows, output mode, stored schema and topic.

    ``kind`` is ``"batches"`` for outputs stored batch by batch through
    :class:`~clicklens.streaming.sinks.BatchTableSink`, or ``"table"`` for
    an exactly-once parquet file sink that later queries stream from.
    ``timers`` marks queries that run a micro-batch at every trigger, also
    without input, and so are never idle. ``spread`` names the columns that
    pick a message's topic partition.
    """

    name: str
    frame: DataFrame
    schema: StructType
    mode: str = "append"
    topic: str | None = None
    echo: bool = False
    kind: str = "batches"
    timers: bool = False
    spread: tuple[str, ...] = ("url",)


def clicks_of(stream: DataFrame, clock: str | None = None) -> DataFrame:
    """Valid clicks of a record stream, carrying the processing clock if any."""
    keep = (clock,) if clock and clock in stream.columns else ()
    return records.valid_clicks(stream, keep=keep)


def live_clock(stream: DataFrame, name: str = "proc_time") -> DataFrame:
    """Stamp each record with the wall clock of the micro-batch that reads it."""
    return stream.withColumn(name, F.current_timestamp())


def url_counts(
    clicks: DataFrame, clock: str = "proc_time", params: JobParams = DEFAULTS, heartbeat: DataFrame | None = None
) -> DataFrame:
    """Per-URL counts per processing-time window, as ``counts`` messages.

    ``heartbeat`` has the columns ``url``, always null, and ``clock``. Its rows
    are never counted, but they close windows while no clicks arrive.
    """
    timed = clicks.where(F.col(clock).isNotNull()).select("url", clock)
    if heartbeat is None:
        return messages.encode_counts(windows.tumbling_counts(timed.withWatermark(clock, "0 seconds"), clock, params.count_window))
    rows = timed.unionByName(heartbeat).withWatermark(clock, "0 seconds")
    counts = rows.groupBy("url", F.window(clock, params.count_window).alias("window")).agg(F.count("url").alias("count"))
    # A filter on url would be pushed below the watermark and stop the heartbeat.
    return messages.encode_counts(counts.where("count > 0").select("url", *windows.window_bounds(), "count"))


def heartbeat(spark: SparkSession, clock: str = "proc_time", ahead: int = 0) -> DataFrame:
    """One row a second that holds no click, only the time of its micro-batch.

    A replayed clock is ``ahead`` microseconds before the wall clock, or behind
    it if that is negative.
    """
    beats = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    now = F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.lit(ahead)) if ahead else F.current_timestamp()
    return beats.select(F.lit(None).cast("string").alias("url"), now.alias(clock))


def rescaled_counts(clicks: DataFrame, carried: DataFrame, clock: str = "proc_time", params: JobParams = DEFAULTS) -> DataFrame:
    """:func:`url_counts` that goes on with the open windows of an earlier run.

    ``carried`` streams those windows as (url, window_start, count); they have
    to be read before the first click.
    """
    one = F.lit(1).cast("long").alias("clicks")
    before = carried.select("url", F.col("window_start").alias(clock), F.col("count").alias("clicks"))
    rows = clicks.where(F.col(clock).isNotNull()).select("url", clock, one).unionByName(before)
    window = F.window(clock, params.count_window).alias("window")
    counts = rows.withWatermark(clock, "0 seconds").groupBy("url", window).agg(F.sum("clicks").alias("count"))
    return messages.encode_counts(counts.select("url", *windows.window_bounds(), "count"))


def sliding_totals(clicks: DataFrame, params: JobParams = DEFAULTS) -> DataFrame:
    """Sliding event-time totals, as ``total`` messages under random keys."""
    marked = clicks.select("event_time").withWatermark("event_time", params.watermark_delay)
    totals = windows.sliding_totals(marked, "event_time", params.total_window, params.total_slide)
    return messages.encode_totals(totals)


def listed_minutes(
    clicks: DataFrame,
    multiplicity: DataFrame,
    params: JobParams = DEFAULTS,
    max_broadcast_rows: int = BROADCAST_LOOKUP_MAX_ROWS,
) -> DataFrame:
    """Per-minute matches of the listed URLs, with window bounds and rowtime.

    ``multiplicity`` is the lookup list reduced to (url, listed), read once
    and held fixed for the run (:func:`clicklens.operators.joins.hold_fixed`).
    A list of checked size is broadcast and joined right after the watermark,
    so only listed clicks reach the window state. A larger list would need a
    shuffle join on URL per micro-batch, where a hot URL lands in one task;
    instead all clicks are counted per URL and minute first (with map-side
    partial counts) and the closed minutes are joined with the list.
    """
    marked = clicks.select("url", "event_time").withWatermark("event_time", params.watermark_delay)
    if joins.small_enough(multiplicity, max_broadcast_rows):
        matched = marked.join(F.broadcast(multiplicity), "url", "inner")
        return windows.weighted_window_counts(matched, "event_time", params.minute_window)
    per_url = windows.tumbling_counts(marked, "event_time", params.minute_window)
    return per_url.join(multiplicity, "url", "inner").select(
        "url",
        "window_start",
        "window_end",
        (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("rowtime"),
        (F.col("count") * F.col("listed")).cast("bigint").alias("count"),
    )


def with_read_times(decoded_records: DataFrame, read_log: DataFrame) -> DataFrame:
    """Decoded records with the time ``read_log`` (partition, offset, proc_time) has for them, null if none."""
    return decoded_records.join(read_log, ["partition", "offset"], "left")


def decoded(stream: DataFrame, clock: str = "proc_time", read_log: DataFrame | None = None) -> DataFrame:
    """The decoder stage: every record decoded once, stamped with its processing time.

    The processing time comes from ``read_log`` when an earlier run's is
    replayed, or is the ``clock`` column if the stream carries one; otherwise
    it is the wall clock of the micro-batch that reads the record.
    """
    if read_log is not None:
        return with_read_times(records.decoded_records(stream), read_log).select(*DECODED_SCHEMA.names)
    if clock not in stream.columns:
        stream = live_clock(stream, clock)
    out = records.decoded_records(stream, keep=(clock,))
    return out.withColumnRenamed(clock, "proc_time") if clock != "proc_time" else out


def decoder_output(stream: DataFrame, clock: str = "proc_time", read_log: DataFrame | None = None) -> Output:
    return Output("decoded", decoded(stream, clock, read_log), DECODED_SCHEMA, kind="table")


def clicks_from_decoded(decoded_stream: DataFrame) -> DataFrame:
    """Valid clicks of the decoder stage's table."""
    return decoded_stream.where("valid").select("topic", "partition", "offset", "url", "time", "event_time", "proc_time")


def quarantine_from_decoded(decoded_stream: DataFrame) -> DataFrame:
    """Set-aside records of the decoder stage's table."""
    return decoded_stream.where(~F.col("valid")).select(
        "topic", "partition", "offset", "reason", "key", "value", F.col("event_time").alias("timestamp")
    )


def counts_output(
    clicks: DataFrame, clock: str = "proc_time", params: JobParams = DEFAULTS, flush_on_idle: bool = False
) -> Output:
    """The ``counts`` output.

    By default a built-in window aggregate (partial counts before the
    shuffle) that closes a window when a later micro-batch moves the clock
    past it. With ``flush_on_idle`` a heartbeat moves the clock too, so the
    last windows are sent even when no more input arrives. The clock is then
    the time of the micro-batch that counts a click, not ``clock``: a click
    that an earlier stage hands on late would otherwise belong to a window
    already sent, and be dropped.
    """
    if flush_on_idle:
        frame = url_counts(live_clock(clicks, clock), clock, params, heartbeat(clicks.sparkSession, clock))
    else:
        frame = url_counts(clicks, clock, params)
    return Output("counts", frame, COUNTS_SCHEMA, topic=COUNTS_TOPIC, timers=flush_on_idle)


def totals_output(clicks: DataFrame, params: JobParams = DEFAULTS) -> Output:
    return Output("total", sliding_totals(clicks, params), TOTALS_SCHEMA, topic=TOTAL_TOPIC, spread=("window_start",))


def console_output(
    clicks: DataFrame,
    multiplicity: DataFrame,
    params: JobParams = DEFAULTS,
    max_broadcast_rows: int = BROADCAST_LOOKUP_MAX_ROWS,
) -> Output:
    frame = listed_minutes(clicks, multiplicity, params, max_broadcast_rows)
    return Output("console", frame, MINUTES_SCHEMA, echo=True)


def quarantine_output(decoded_stream: DataFrame) -> Output:
    return Output("quarantine", quarantine_from_decoded(decoded_stream), QUARANTINE_SCHEMA)


def click_job_outputs(
    decoded_stream: DataFrame,
    multiplicity: DataFrame,
    params: JobParams = DEFAULTS,
    flush_on_idle: bool = False,
) -> list[Output]:
    """The three outputs of the click job, plus the quarantine, over the decoded records."""
    clicks = clicks_from_decoded(decoded_stream)
    return [
        counts_output(clicks, "proc_time", params, flush_on_idle),
        totals_output(clicks, params),
        console_output(clicks, multiplicity, params),
        quarantine_output(decoded_stream),
    ]


def tagged(outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows of the counts, total and console outputs in one tagged table."""
    parts = []
    if "counts" in outputs:
        c = outputs["counts"]
        parts.append(
            c.select(
                F.lit("counts").alias("output"), "url", "window_start", "window_end",
                F.lit(None).cast("timestamp").alias("rowtime"), "count",
            )
        )
    if "total" in outputs:
        t = outputs["total"]
        parts.append(
            t.select(
                F.lit("total").alias("output"), F.lit(None).cast("string").alias("url"), "window_start",
                "window_end", F.lit(None).cast("timestamp").alias("rowtime"), F.col("total").alias("count"),
            )
        )
    if "console" in outputs:
        m = outputs["console"]
        parts.append(m.select(F.lit("console").alias("output"), "url", "window_start", "window_end", "rowtime", "count"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
