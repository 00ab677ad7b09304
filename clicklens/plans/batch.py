"""Batch jobs over the stored tables: backfills, next-day reports and record jobs.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected. Records are decoded right after
the scan and narrowed to the columns a job needs before any shuffle, and
exact copies of a record are collapsed on (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import joins, listed, messages, records, windows
from clicklens.settings import BROADCAST_LOOKUP_MAX_ROWS, CLICKS_TOPIC, DEFAULTS, prepare, run_dir
from clicklens.sources import tables, topics


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_records(spark, data_dir)


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_lookup(spark, tables.table_path(data_dir, "url_lookup"))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks (topic, partition, offset, url, time, event_time), copies included."""
    return records.valid_clicks(_records(spark, data_dir))


def read_url_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL lookup list exactly as stored: repeats, nulls and text kept."""
    return _lookup(spark, data_dir)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON validity and shape of every distinct click record."""
    return records.distinct_records(records.decode_records(_records(spark, data_dir)))


def project_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record decoded into url, payload time and event time."""
    return records.distinct_records(records.project_clicks(_records(spark, data_dir)))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the distinct records that are not valid clicks, with the reason.

    The records are written to their own quarantine table (a run folder
    under the session's checkpoint directory) and returned from it; the
    counting jobs only ever see valid clicks.
    """
    bad = records.distinct_records(records.quarantine_bad_records(_records(spark, data_dir)))
    path = f"{run_dir(spark, 'quarantine')}/click_records"
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per URL over the whole topic."""
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset", "url")
    return windows.count_by_key(records.distinct_records(narrow))


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clicks in the whole topic; 0 when there are none."""
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset")
    return windows.count_total(records.distinct_records(narrow))


def join_lookup(
    spark: SparkSession, data_dir: str, max_broadcast_rows: int = BROADCAST_LOOKUP_MAX_ROWS
) -> DataFrame:
    """Each click paired with every lookup row naming exactly its URL.

    Clicks are joined with the multiplicities of the listed URLs (no fan-out)
    and then repeated once per lookup row that names them. With a list small
    enough to broadcast, only clicks on listed URLs are de-duplicated. For a
    larger list the copies go first: with no aggregate after the shuffle
    join, adaptive execution can split the clicks of a hot URL over tasks.
    """
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset", "url", "event_time")
    multiplicity = joins.lookup_multiplicity(_lookup(spark, data_dir))
    if joins.small_enough(multiplicity, max_broadcast_rows):
        matched = records.distinct_records(narrow.join(F.broadcast(multiplicity), "url"))
    else:
        matched = records.distinct_records(narrow).join(multiplicity, "url")
    return matched.select(
        "topic", "partition", "offset", "url", "event_time", F.explode(F.array_repeat(F.lit(0), F.col("listed").cast("int"))).alias("_copy")
    ).drop("_copy")


def daily_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day report: clicks per URL per UTC day of event time."""
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset", "url", "event_time")
    return windows.daily_counts(records.distinct_records(narrow))


def daily_listed_url_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day report: clicks per UTC day on each URL of the lookup list."""
    return listed.listed_daily_counts(clicks(spark, data_dir), _lookup(spark, data_dir))


def url_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-URL 5-second processing-time counts, recomputed from the read log.

    A click's processing time is its latest read in ``click_arrivals``; a
    click that was never read is in no window.
    """
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset", "url")
    timed = joins.with_arrival_clock(narrow, tables.read_arrivals(spark, data_dir))
    return windows.tumbling_counts(records.distinct_records(timed), "proc_time", DEFAULTS.count_window)


def sliding_totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click totals of every 10-second event-time window sliding by 5 seconds."""
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset", "event_time")
    return windows.sliding_totals(records.distinct_records(narrow))


def listed_url_minutes_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute click counts of every URL in the lookup list, no watermark."""
    return listed.listed_window_counts(clicks(spark, data_dir), _lookup(spark, data_dir))


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the click log to topic ``clicks``; returns the records as written.

    Records go to a topic table under the session's checkpoint folder (a run
    folder of its own), from where they are read back.
    """
    records_out = messages.publish_clicks(tables.read_web_clicks(spark, data_dir))
    path = topics.write_topic(records_out, run_dir(spark, "publish_clicks"), CLICKS_TOPIC)
    return spark.read.schema(records_out.schema).parquet(path)
