"""A stored topic of steady size: expired records go, small files are merged.

A stream adds a segment, a folder of files, in every micro-batch. Cleaning
writes what is left of all segments as one new segment of full-sized files and
removes those that it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.sources import fs

# Records in a file of a merged segment.
FILE_RECORDS = 2_000_000


def merged_records(records: DataFrame, files: int) -> DataFrame:
    """``records``, each once, in ``files`` parts in offset order, which keeps a file's range of offsets narrow.

    Copies of a record come to the same part, so whole records are shuffled only once.
    """
    parts = records.repartitionByRange(files, *schemas.RECORD_KEY)
    return parts.dropDuplicates(schemas.RECORD_KEY).sortWithinPartitions(*schemas.RECORD_KEY)


class RetainedTopic:
    """The stored topic of one run.

    Only segments that this object wrote are ever replaced or removed. Readers
    that start after a cleaning see every kept record once; a stream that is
    under way should have read all segments before, as merged records lie in
    new files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.segments: list[str] = []
        self.cleaned: str | None = None

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; to be used with ``foreachBatch``. A repeated batch replaces its earlier attempt."""
        segment = f"{self.path}/segment=batch-{batch_id}"
        batch.select(*schemas.RECORD.names).write.mode("overwrite").parquet(segment)
        if segment not in self.segments:
            self.segments.append(segment)

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.RECORD).parquet(f"{self.path}/segment=*")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(schemas.RECORD).parquet(f"{self.path}/segment=*")

    def clean(self, retention: str) -> DataFrame:
        """Drop records older than ``retention`` before the newest one, and merge the rest.

        Records leave only from the front of a topic partition, up to the
        first one that is young enough. Copies of a record are merged too.
        Returns (topic, partition, removed). Without new segments since the
        last cleaning, no file changes.
        """
        records = self.read()
        newest = records.agg(F.max("timestamp")).head()[0]
        young = F.col("timestamp") >= F.lit(newest) - F.expr(f"INTERVAL {retention}")
        place = ["topic", "partition"]
        # One row per topic partition.
        fronts = records.groupBy(*place).agg(F.min(F.when(young, F.col("offset"))).alias("front"))
        kept = records.join(F.broadcast(fronts), place).where(F.col("offset") >= F.col("front")).drop("front")
        removed = records.join(F.broadcast(fronts), place).where("front is null or offset < front").select(*schemas.RECORD_KEY)
        counts = fronts.select(*place).join(removed.distinct().groupBy(*place).agg(F.count("*").alias("removed")), place, "left")
        summary = f"{self.path}-removed/{len(self.segments)}-{fs.new_name()}"
        counts.fillna(0, ["removed"]).coalesce(1).write.parquet(summary)
        if self.segments and self.segments != [self.cleaned]:
            self._replace(kept)
        return self.spark.read.schema("topic string, partition int, removed long").parquet(summary)

    def _replace(self, records: DataFrame) -> None:
        # Written beside the topic first, so that readers never find half of a segment.
        name = fs.new_name()
        merged, segment = f"{self.path}-merged/{name}", f"{self.path}/segment=merged-{name}"
        merged_records(records, records.count() // FILE_RECORDS + 1).write.parquet(merged)
        for old in self.segments:
            fs.delete_tree(self.spark, old)
        fs.rename(self.spark, merged, segment)
        self.segments, self.cleaned = [segment], segment
