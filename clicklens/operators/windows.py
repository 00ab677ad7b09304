"""Counts over keys and time windows.

Windows are Spark's ``window()`` buckets: half-open ``[start, end)`` and
aligned to the epoch. Every count here is a plain ``count`` aggregate, so
Spark plans a partial (map-side) count per task before the shuffle and a
single counter per group after it; a hot URL costs one partial row per task,
not one shuffled row per click.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.settings import DEFAULTS


def window_bounds(window: str = "window", rowtime: bool = False) -> list[Column]:
    """``window_start``, ``window_end`` and, optionally, ``rowtime``.

    ``rowtime`` is the last instant of the window at millisecond precision:
    its end minus one millisecond.
    """
    cols = [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]
    if rowtime:
        cols.append((F.col(f"{window}.end") - F.expr("INTERVAL 1 MILLISECOND")).alias("rowtime"))
    return cols


def count_by_key(clicks: DataFrame, key: str = "url") -> DataFrame:
    """Clicks per key over the whole input, without windows."""
    return clicks.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def count_total(clicks: DataFrame) -> DataFrame:
    """All clicks in one row; an empty input still gives a row with 0."""
    return clicks.agg(F.count(F.lit(1)).alias("total"))


def tumbling_counts(
    clicks: DataFrame,
    time_col: str,
    size: str = DEFAULTS.count_window,
    key: str = "url",
) -> DataFrame:
    """Clicks per key in tumbling windows of ``time_col``."""
    return (
        clicks.groupBy(F.col(key), F.window(time_col, size).alias("window"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, *window_bounds(), "count")
    )


def sliding_totals(
    clicks: DataFrame,
    time_col: str = "event_time",
    size: str = DEFAULTS.total_window,
    slide: str = DEFAULTS.total_slide,
) -> DataFrame:
    """All clicks per sliding window; each click counts in size/slide windows.

    Windows that hold no click give no row.
    """
    return (
        clicks.groupBy(F.window(time_col, size, slide).alias("window"))
        .agg(F.count(F.lit(1)).alias("total"))
        .select(*window_bounds(), "total")
    )


def weighted_window_counts(
    matches: DataFrame,
    time_col: str = "event_time",
    size: str = DEFAULTS.minute_window,
    weight: str = "listed",
) -> DataFrame:
    """Per-URL window counts where each click counts ``weight`` times.

    Used after a join with the lookup multiplicities: a click on a URL listed
    twice is two matches.
    """
    return (
        matches.groupBy(F.col("url"), F.window(time_col, size).alias("window"))
        .agg(F.sum(weight).cast("bigint").alias("count"))
        .select("url", *window_bounds(rowtime=True), "count")
    )


def utc_day(time_col: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time_col)) / F.lit(86400)).cast("int"))


def daily_counts(clicks: DataFrame, time_col: str = "event_time", weight: str | None = None) -> DataFrame:
    """Clicks per URL per UTC day; optionally each click counts ``weight`` times."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("bigint")
    return clicks.groupBy(F.col("url"), utc_day(time_col).alias("day")).agg(agg.alias("count"))
