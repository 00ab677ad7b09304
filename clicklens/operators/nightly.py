"""A stored report of clicks per URL and day that each night's run adds to.

Every run stores the clicks read since the run before, under the day on which
they were made. Late clicks so correct the days reported earlier, without
reading or rewriting what is stored. A run that is repeated replaces its own part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.records import distinct_records
from clicklens.operators.windows import utc_day

REPORT = "day date, url string, count long, late long, run string"
DAY = 86_400


def midnights(read_log: DataFrame) -> list[int]:
    """UTC midnights after the first and up to the last read, in epoch seconds."""
    first, last = read_log.agg(F.min(F.unix_seconds("arrived_at")), F.max(F.unix_seconds("arrived_at"))).head()
    return [] if first is None else list(range(first // DAY * DAY + DAY, last + 1, DAY))


def add_to_report(clicks: DataFrame, read_log: DataFrame, path: str, since: int | None, until: int | None) -> None:
    """Add the clicks read first from ``since`` up to, but without, ``until`` (epoch seconds; None: no limit).

    Reads before ``since`` still matter: a click read again was added then.
    """
    at = F.unix_seconds("read_at")
    log = read_log.where(F.unix_seconds("arrived_at") < until) if until is not None else read_log
    new = log.groupBy("partition", "offset").agg(F.min("arrived_at").alias("read_at"))
    new = new.where(at >= since) if since is not None else new
    narrow = clicks.select("topic", "partition", "offset", "url", utc_day("event_time").alias("day"))
    rows = distinct_records(narrow.join(new, ["partition", "offset"]))
    late = at >= (F.unix_date("day").cast("long") + 1) * DAY
    name = "end" if until is None else dt.datetime.fromtimestamp(until, dt.timezone.utc).strftime("%Y-%m-%d")
    counts = rows.groupBy("day", "url").agg(F.count("*").alias("count"), F.count_if(late).alias("late"))
    counts.write.mode("overwrite").parquet(f"{path}/run={name}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """(day, url, count, late) as of the last run."""
    parts = spark.read.schema(REPORT).parquet(path)
    return parts.groupBy("day", "url").agg(F.sum("count").alias("count"), F.sum("late").alias("late"))
