"""Joins of clicks with the URL lookup list and the read log.

The lookup list is matched byte for byte: case, spaces and Unicode form
matter, and a null URL on either side matches nothing. A URL listed twice
matches each of its clicks twice; this is an inner join, not a filter.

Only a lookup list of checked size is broadcast. Counting jobs never need
the pairs themselves: they join clicks with the *multiplicity* of each
listed URL (one row per distinct URL) and sum it, which is exact and keeps
the join free of row fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.settings import BROADCAST_LOOKUP_MAX_BYTES, BROADCAST_LOOKUP_MAX_ROWS, checkpoint_root

# Records that one task sorts and aggregates, however large the topic.
PART_RECORDS = 250_000


def fits(df: DataFrame, max_rows: int, max_bytes: int | None = None, text: str = "url") -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (and ``max_bytes`` of ``text``).

    The check reads at most ``max_rows + 1`` rows, so it costs little even
    when the answer is no.
    """
    head = df.limit(max_rows + 1)
    if max_bytes is None:
        return head.count() <= max_rows
    stats = head.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(text)).alias("b")).first()
    return stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes


def hold_fixed(df: DataFrame) -> DataFrame:
    """Materialise a static table once, so every use in a run sees the same rows.

    The rows are written to the session's checkpoint folder, which also cuts
    the lineage back to the source files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def lookup_multiplicity(lookup: DataFrame) -> DataFrame:
    """(url, listed): how many lookup rows name each non-null URL."""
    return lookup.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("listed"))


def small_enough(lookup_side: DataFrame, max_rows: int) -> bool:
    """Whether a lookup-derived table may be broadcast: bounded rows and URL bytes."""
    return fits(lookup_side, max_rows, BROADCAST_LOOKUP_MAX_BYTES)


def _maybe_broadcast(side: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(side) if small_enough(side, max_rows) else side


def join_lookup(clicks: DataFrame, lookup: DataFrame, max_broadcast_rows: int = BROADCAST_LOOKUP_MAX_ROWS) -> DataFrame:
    """Each click paired with every lookup row naming exactly its URL.

    The lookup list is broadcast when it has at most ``max_broadcast_rows``
    rows; a larger list falls back to a shuffle join, where adaptive
    execution splits the partitions of hot URLs.
    """
    listed = lookup.where(F.col("url").isNotNull()).select("url")
    return clicks.join(_maybe_broadcast(listed, max_broadcast_rows), "url", "inner")


def join_multiplicity(
    clicks: DataFrame, multiplicity: DataFrame, max_broadcast_rows: int = BROADCAST_LOOKUP_MAX_ROWS
) -> DataFrame:
    """Clicks on listed URLs, each carrying its URL's ``listed`` count."""
    return clicks.join(_maybe_broadcast(multiplicity, max_broadcast_rows), "url", "inner")


def parts_for(records: DataFrame) -> int:
    """Number of parts in which to shuffle a stored table, from its row count, which reads no column."""
    return max(records.count() // PART_RECORDS + 1, records.sparkSession.sparkContext.defaultParallelism)


def latest_arrivals(arrivals: DataFrame, parts: int | None = None) -> DataFrame:
    """Latest read time per (partition, offset), in ``parts`` parts by these two.

    A record read again after a restart counts at its last read, so each
    click is placed in exactly one processing-time window. Few records are
    read twice, so the log is shuffled before it is aggregated: a task that
    scans it would otherwise hold all records of its piece of the file.
    """
    placed = arrivals.repartition(parts or parts_for(arrivals), "partition", "offset")
    return placed.groupBy("partition", "offset").agg(F.max("arrived_at").alias("proc_time"))


def with_arrival_clock(clicks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Clicks with their processing time from the read log.

    Clicks that were never read have no processing time and drop out. The
    join is on (partition, offset), so the read log's aggregation and the
    clicks' shuffle share one partitioning, and a later de-duplication on
    (topic, partition, offset) needs no further exchange.
    """
    parts = parts_for(arrivals)
    placed = clicks.repartition(parts, "partition", "offset")
    return placed.join(latest_arrivals(arrivals, parts), ["partition", "offset"], "inner")
