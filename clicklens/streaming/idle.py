"""Processing-time window counts that are emitted even when input goes idle.

Spark closes an append-mode window only when a later micro-batch moves the
watermark past it, which needs new input. Here a heartbeat, a stream of rows
that hold no click but only the time, moves the watermark at every trigger. So
each window is sent once, as soon as the clock has passed its end, with or
without new clicks. All windows are kept and sent by Spark's own aggregate, so
many windows cost no more than those of a job whose input never ends.

Clicks are counted per URL and window before the shuffle, one Arrow batch at
a time, so the task that keeps the state of a hot URL gets a few partial
counts instead of all its clicks. The state is one number per URL and window.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.windows import window_bounds
from clicklens.settings import DEFAULTS

# Functions of this module run in Python workers. Ship them by value, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = batch_counts(batch)
        yield from counted.to_batches()


def batch_counts(batch: pa.RecordBatch) -> pa.Table:
    """Clicks and latest clock value of each URL and window of a batch."""
    groups = pa.Table.from_batches([batch]).group_by(["url", "start_ms", "end_ms"])
    counted = groups.aggregate([("clock_ms", "max"), ("clock_ms", "count")])
    names = ["url", "start_ms", "end_ms", "clock_ms", "clicks"]
    return counted.select(["url", "start_ms", "end_ms", "clock_ms_max", "clock_ms_count"]).rename_columns(names)


def idle_flush_counts(clicks: DataFrame, beats: DataFrame, clock: str = "proc_time", size: str = DEFAULTS.count_window) -> DataFrame:
    """Per-URL processing-time window counts, each emitted once its end has passed.

    ``beats`` streams the time in a column ``clock``, on the same clock as the
    clicks (:func:`clicklens.streaming.jobs.heartbeat`). Clicks without a clock
    value are in no window. A window sent is forgotten, so all its clicks must
    be read before a micro-batch whose heartbeat is past its end. That always
    holds when ``clock`` is the time of the micro-batch that counts the click
    (``current_timestamp()`` in this query).
    """
    window = F.window(clock, size)
    keyed = clicks.where(F.col(clock).isNotNull()).select(
        "url",
        F.unix_millis(window.start).alias("start_ms"),
        F.unix_millis(window.end).alias("end_ms"),
        F.unix_millis(F.col(clock)).alias("clock_ms"),
    )
    partial = keyed.mapInArrow(_count_batches, "url string, start_ms long, end_ms long, clock_ms long, clicks long")
    counted = partial.select("url", F.timestamp_millis("clock_ms").alias(clock), "clicks")
    nothing = beats.select(F.lit(None).cast("string").alias("url"), clock, F.lit(0).cast("long").alias("clicks"))
    rows = counted.unionByName(nothing).withWatermark(clock, "0 seconds")
    counts = rows.groupBy("url", F.window(clock, size).alias("window")).agg(F.sum("clicks").alias("count"))
    return counts.where("count > 0").select("url", *window_bounds(), "count")
