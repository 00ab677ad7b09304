"""Operational reports on the click topic, beyond the three standing outputs.

* ``quarantine_summary``: how many records were set aside per reason and
  hour, to watch decoding failures over a run.
* ``url_read_lag``: per URL and 5-second processing-time window, how long
  after their event time the job read the clicks (consumer lag).
* ``payload_time_skew``: per URL and hour, clicks whose payload time is far
  off the record timestamp, to find producers with wrong clocks.
* ``top_urls_hourly``: the most clicked URLs of every hour.
* ``reconcile_counts``: URLs whose published counts differ from the clicks.
* ``topic_delivery_audit``: gaps, copies and unread records per partition.
* ``watermark_delay_report``: how far clicks lie out of event-time order.
* ``daily_section_counts``: clicks and pages per day and section of the site.
* ``nightly_url_report_job``: clicks per URL and day, kept in a stored report
  that every night adds to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.operators import joins, messages, records, windows
from clicklens.plans.batch import _records, clicks
from clicklens.operators.nightly import add_to_report, midnights, read_report
from clicklens.settings import CLICKS_TOPIC, DEFAULTS, run_dir
from clicklens.sources import tables


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct set-aside records per reason and UTC hour of their record timestamp."""
    bad = records.quarantine_bad_records(_records(spark, data_dir)).select(
        "topic", "partition", "offset", "reason", F.window("timestamp", "1 hour").start.alias("hour")
    )
    return records.distinct_records(bad).groupBy("reason", "hour").agg(F.count(F.lit(1)).alias("records"))


def url_read_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lag of clicks per URL and processing-time window.

    The lag of a click is its latest read time minus its event time, in
    milliseconds (negative when the record timestamp lies in the future of
    the reader's clock). Windows are those of the per-URL counts.
    """
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset", "url", "event_time")
    timed = records.distinct_records(joins.with_arrival_clock(narrow, tables.read_arrivals(spark, data_dir)))
    lag = F.unix_millis("proc_time") - F.unix_millis("event_time")
    return (
        timed.groupBy(F.col("url"), F.window("proc_time", DEFAULTS.count_window).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min(lag).alias("min_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
            F.sum(lag).alias("total_lag_ms"),
        )
        .select("url", *windows.window_bounds(), "clicks", "min_lag_ms", "max_lag_ms", "total_lag_ms")
    )


def payload_time_skew(spark: SparkSession, data_dir: str, seconds: int = 20) -> DataFrame:
    """Clicks whose payload time is more than ``seconds`` off the record timestamp, per URL and UTC hour."""
    narrow = records.distinct_records(clicks(spark, data_dir))
    # Payload times can be any 64-bit number, so their difference needs more room.
    skew = F.col("time").cast("decimal(20,0)") - F.unix_seconds("event_time").cast("decimal(20,0)")
    behind, ahead = F.col("skew") < -seconds, F.col("skew") > seconds
    hour = F.window("event_time", "1 hour").start.alias("hour")
    return (
        narrow.select("url", hour, skew.alias("skew"))
        .where(behind | ahead)
        .groupBy("url", "hour")
        .agg(F.count("*").alias("records"), F.count_if(behind).alias("behind"), F.count_if(ahead).alias("ahead"))
    )


def top_urls_hourly(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The ``places`` most clicked URLs of every UTC hour, ties included, from the clicks as view ``Urls``."""
    records.register_clicks(records.distinct_records(clicks(spark, data_dir)), "Urls")
    return spark.sql(
        """
        SELECT hour, rank, url, count FROM (
          SELECT hour, url, count, rank() OVER (PARTITION BY hour ORDER BY count DESC) AS rank
          FROM (
            SELECT window(event_time, '1 hour').start AS hour, url, count(*) AS count
            FROM Urls GROUP BY window(event_time, '1 hour'), url
          )
        ) WHERE rank <= :places
        """,
        args={"places": places},
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose counts published to topic ``counts`` do not add up to their stored clicks.

    Published and recomputed counts are summed side by side, so no join is
    needed and a hot URL is summed in parts first. Unreadable messages come
    with a null URL and a count of 0, which never differs.
    """
    stored = tables.read_records(spark, data_dir, "count_messages")
    published = records.distinct_records(messages.published_counts(stored))
    clicked = records.distinct_records(clicks(spark, data_dir).select("topic", "partition", "offset", "url"))
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    sides = published.select("url", F.col("count").alias("published"), none.alias("recomputed")).unionByName(
        clicked.select("url", none.alias("published"), one.alias("recomputed"))
    )
    return (
        sides.groupBy("url")
        .agg(F.sum("published").alias("published"), F.sum("recomputed").alias("recomputed"))
        .withColumn("difference", F.col("published") - F.col("recomputed"))
        .where("difference != 0")
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of topic ``clicks``: missing offsets, stored copies and records not read, or read again."""
    stored = tables.read_records(spark, data_dir).where(F.col("topic") == CLICKS_TOPIC)
    rows = stored.select("partition", "offset", F.lit(1).alias("stored"), F.lit(None).cast("timestamp").alias("read_at"))
    reads = tables.read_arrivals(spark, data_dir).select(
        "partition", "offset", F.lit(0).alias("stored"), F.col("arrived_at").alias("read_at")
    )
    offsets = rows.unionByName(reads).groupBy("partition", "offset").agg(
        F.sum("stored").alias("rows"), F.min("read_at").alias("first_read"), F.max("read_at").alias("last_read")
    )
    record, read = F.col("rows") > 0, F.col("first_read").isNotNull()
    at = F.when(record, F.col("offset"))
    return (
        offsets.groupBy("partition")
        .agg(
            F.count_if(record).alias("records"),
            F.min(at).alias("first_offset"),
            F.max(at).alias("last_offset"),
            (F.sum("rows") - F.count_if(record)).alias("copies"),
            F.count_if(record & ~read).alias("unread"),
            F.count_if(record & (F.col("first_read") < F.col("last_read"))).alias("reread"),
            F.count_if(~record).alias("unstored"),
        )
        .withColumn("missing", F.coalesce(F.expr("last_offset - first_offset + 1 - records"), F.lit(0)))
        .select(
            "partition", "records", "first_offset", "last_offset", "copies", "missing", "unread", "reread", "unstored"
        )
    )


def watermark_delay_report(spark: SparkSession, data_dir: str, block: int = 1 << 20) -> DataFrame:
    """How far clicks lag the latest event time before them, per topic partition.

    A topic partition may hold a large share of all clicks, so it is read in
    blocks of ``block`` offsets: the latest event time before a block comes
    from the maxima of the earlier blocks, the rest from the block itself.
    The 99th percentile is read from counts per millisecond of lag, whose
    number depends on how large the lags are, not on the number of clicks.
    """
    place = ["topic", "partition"]
    narrow = clicks(spark, data_dir).select(
        *place, "offset", F.unix_micros("event_time").alias("at"), F.expr(f"offset div {block}").alias("block")
    )
    # Stored once, as the maxima and the lags both read the decoded clicks.
    rows = joins.hold_fixed(records.distinct_records(narrow.repartition(*place, "block")))
    before = Window.partitionBy(*place).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*place, "block").agg(F.max("at").alias("top")).select(
        *place, "block", F.max("top").over(before).alias("earlier")
    )
    within = Window.partitionBy(*place, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("earlier", F.max("at").over(within))
    lags = rows.join(blocks, [*place, "block"]).select(
        *place, F.greatest(F.coalesce(latest - F.col("at"), F.lit(0)), F.lit(0)).alias("lag")
    )
    limit = F.expr(f"INTERVAL {DEFAULTS.watermark_delay}")
    per_ms = lags.groupBy(*place, F.expr("lag div 1000").alias("ms")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("lag") > 0).alias("behind"),
        F.count_if(F.timestamp_micros("lag") > F.timestamp_micros(F.lit(0)) + limit).alias("late"),
    )
    up_to = Window.partitionBy(*place).orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    shares = per_ms.select(
        "*", F.sum("n").over(up_to).alias("so_far"), F.sum("n").over(Window.partitionBy(*place)).alias("clicks")
    )
    return shares.groupBy(*place).agg(
        F.sum("n").alias("clicks"),
        F.sum("behind").alias("out_of_order"),
        F.sum("late").alias("late"),
        F.max("ms").alias("max_lag_ms"),
        F.min(F.when(F.col("so_far") * 100 >= F.col("clicks") * 99, F.col("ms"))).alias("p99_lag_ms"),
    )


def daily_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct pages per UTC day and section of the site.

    A page is a URL without query and fragment; its sections are the page and
    each of its beginnings that ends in a slash. Clicks are counted per page
    first, so a section adds up pages, not clicks.
    """
    page = F.regexp_extract("url", r"^[^?#]*", 0).alias("page")
    narrow = clicks(spark, data_dir).select("topic", "partition", "offset", page, windows.utc_day("event_time").alias("day"))
    pages = records.distinct_records(narrow).groupBy("day", "page").agg(F.count("*").alias("clicks"))
    names = F.split("page", "/")
    folders = F.transform(
        F.sequence(F.lit(1), F.size(names) - 1), lambda depth: F.concat(F.array_join(F.slice(names, F.lit(1), depth), "/"), F.lit("/"))
    )
    sections = F.array_distinct(F.when(F.size(names) > 1, F.array_append(folders, F.col("page"))).otherwise(F.array("page")))
    return (
        pages.select("day", "clicks", F.explode(sections).alias("section"))
        .groupBy("day", "section")
        .agg(F.sum("clicks").alias("clicks"), F.count("*").alias("pages"))
    )


def nightly_url_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of clicks per URL and day after a run at every midnight of the read log, and one at its end."""
    path = run_dir(spark, "nightly_url_report_job")
    log = tables.read_arrivals(spark, data_dir)
    previous = None
    for until in [*midnights(log), None]:
        add_to_report(clicks(spark, data_dir), log, path, previous, until)
        previous = until
    return read_report(spark, path)
