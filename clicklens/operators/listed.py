"""Counts of clicks on the URLs of the lookup list.

Two exact plans, chosen by the checked size of the list:

* small list (the usual case): clicks are joined with the broadcast
  multiplicities right after the scan, so only clicks on listed URLs are
  de-duplicated and shuffled, and each counts ``listed`` times;
* large list: all clicks are de-duplicated and counted per URL and bucket
  first (partial aggregation absorbs hot URLs), and only those counts are
  joined with the multiplicities and multiplied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.joins import lookup_multiplicity, small_enough
from clicklens.operators.records import distinct_records
from clicklens.operators.windows import utc_day, window_bounds
from clicklens.settings import BROADCAST_LOOKUP_MAX_ROWS, DEFAULTS


def _listed_counts(
    clicks: DataFrame,
    lookup: DataFrame,
    bucket: Callable[[], Column],
    finish: Callable[[DataFrame], DataFrame],
    max_broadcast_rows: int,
) -> DataFrame:
    multiplicity = lookup_multiplicity(lookup)
    narrow = clicks.select("topic", "partition", "offset", "url", "event_time")
    if small_enough(multiplicity, max_broadcast_rows):
        matched = distinct_records(narrow.join(F.broadcast(multiplicity), "url", "inner"))
        counts = matched.groupBy(F.col("url"), bucket().alias("bucket")).agg(F.sum("listed").cast("bigint").alias("count"))
    else:
        per_url = distinct_records(narrow).groupBy(F.col("url"), bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        counts = per_url.join(multiplicity, "url", "inner").select(
            "url", "bucket", (F.col("n") * F.col("listed")).cast("bigint").alias("count")
        )
    return finish(counts)


def listed_window_counts(
    clicks: DataFrame,
    lookup: DataFrame,
    size: str = DEFAULTS.minute_window,
    max_broadcast_rows: int = BROADCAST_LOOKUP_MAX_ROWS,
) -> DataFrame:
    """Matches per listed URL and event-time window, with window bounds and rowtime.

    ``clicks`` needs topic, partition, offset, url and event_time; copies of
    a record are counted once.
    """

    def finish(counts: DataFrame) -> DataFrame:
        return counts.select("url", *window_bounds("bucket", rowtime=True), "count")

    return _listed_counts(clicks, lookup, lambda: F.window("event_time", size), finish, max_broadcast_rows)


def listed_daily_counts(
    clicks: DataFrame, lookup: DataFrame, max_broadcast_rows: int = BROADCAST_LOOKUP_MAX_ROWS
) -> DataFrame:
    """Matches per listed URL and UTC day of event time."""

    def finish(counts: DataFrame) -> DataFrame:
        return counts.select("url", F.col("bucket").alias("day"), "count")

    return _listed_counts(clicks, lookup, lambda: utc_day("event_time"), finish, max_broadcast_rows)
