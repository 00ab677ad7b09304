"""Streams over stored topics, read where they lie or cut into micro-batches.

A dump of a topic (for example the records a consumer wrote to a table) can
be fed through the streaming jobs exactly as the topic itself would be.
:class:`StoredTopic` streams the files in place, as one micro-batch.
:class:`TopicReplay` cuts the rows, in table order, into consecutive slices
and publishes them one at a time, so each becomes its own micro-batch.

A row's place in the table is its file's place and its position in that file,
which Spark knows for every row it scans. So neither class shuffles raw rows,
and no row counts go to the driver. A topic holds each offset once: a dump may
hold copies of a record, and the ones after the first are left out.

With Kafka as the source none of this is needed: ``clicklens.sources.kafka``
reads the topic directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens import schemas
from clicklens.sources import fs

_POS = "_replay_pos"
_SLICE = "replay_slice"


def file_starts(records: DataFrame) -> DataFrame:
    """(file, start): rows in the files before each file, by path. Reads no column of the table."""
    sizes = records.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(W.orderBy("_file").rowsBetween(W.unboundedPreceding, -1))
    return sizes.select("_file", F.coalesce(before, F.lit(0)).alias("_start"))


def with_positions(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Batch or streaming rows of a stored table with their place in table order.

    ``starts`` has one row per file, no more than the list of files that every
    scan holds, so it is broadcast.
    """
    placed = records.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    placed = placed.join(F.broadcast(starts), "_file")
    return placed.select(*records.columns, (F.col("_start") + F.col("_row")).alias(_POS))


def later_copies(positioned: DataFrame) -> DataFrame:
    """Places of the rows whose record stands earlier in the table too."""
    nth = F.row_number().over(W.partitionBy(*schemas.RECORD_KEY).orderBy(_POS))
    return positioned.select(*schemas.RECORD_KEY, _POS).withColumn("nth", nth).where("nth > 1").select(_POS)


class StoredTopic:
    """The files of a stored topic as a stream that reads them in place."""

    batches = 1

    def __init__(self, spark: SparkSession, path: str, root: str):
        """``path`` is a pattern over the files or folders of the table; ``root`` is for the list of copies."""
        self.spark = spark
        self.path = path
        self.root = root.rstrip("/")

    def stage(self) -> StoredTopic:
        """List the later copies of repeated records; the records themselves stay where they are."""
        stored = self.spark.read.schema(schemas.RECORD).parquet(self.path)
        starts = file_starts(stored)
        starts.write.parquet(f"{self.root}/files")
        later_copies(with_positions(stored, starts)).write.parquet(f"{self.root}/copies")
        return self

    def stream(self) -> DataFrame:
        stored = self.spark.readStream.schema(schemas.RECORD).parquet(self.path)
        placed = with_positions(stored, self.spark.read.parquet(f"{self.root}/files"))
        return placed.join(self.spark.read.parquet(f"{self.root}/copies"), _POS, "left_anti").drop(_POS)

    def release(self, i: int) -> bool:
        """All records can be read from the start."""
        return True


class TopicReplay:
    """A topic dump replayed in ``batches`` micro-batches."""

    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        root: str,
        batches: int = 1,
        read_log: DataFrame | None = None,
        batch_of: str | None = None,
    ):
        """The dump is cut into ``batches`` about equal slices, in table order.

        With ``read_log``, (partition, offset, proc_time), slices follow the
        times at which an earlier run read the records, and every record keeps
        its time in a column ``proc_time``, null if it was never read. So the
        log is joined once, not with every micro-batch. ``batch_of`` names a
        column of ``records`` that already says which micro-batch (0, 1, ...)
        each record belongs to; ``batches`` must then cover its largest value.
        """
        if batches < 1:
            raise ValueError("batches must be at least 1")
        self.spark = spark
        self.batch_of = batch_of
        self.records = records
        self.root = root.rstrip("/")
        self.batches = batches
        self.read_log = read_log
        self.schema: StructType = (records.drop(batch_of) if batch_of else records).schema
        if read_log is not None:
            self.schema = StructType([*self.schema.fields, read_log.schema["proc_time"]])

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def stage(self) -> TopicReplay:
        """Write the slices next to each other, every record once."""
        if self.batch_of:
            sliced = self.records.groupBy(*self.schema.names).agg(F.min(self.batch_of).cast("int").alias(_SLICE))
        else:
            placed = with_positions(self.records, file_starts(self.records))
            once = placed.join(later_copies(placed), _POS, "left_anti")
            if self.read_log is None:
                number = F.floor(F.col(_POS) * self.batches / max(self.records.count(), 1)).cast("int")
            else:
                # The only replay that shuffles raw rows, as its order isn't the table's.
                once = once.join(self.read_log, ["partition", "offset"], "left")
                number = self._read_order()
            sliced = once.select(*self.schema.names, number.alias(_SLICE))
        sliced.write.mode("errorifexists").partitionBy(_SLICE).parquet(self.staging)
        fs.mkdirs(self.spark, self.landing)
        return self

    def _read_order(self) -> Column:
        """Slice of a record by its read time, so that a later slice holds only later read times."""
        shares = F.array(*[F.lit(i / self.batches) for i in range(1, self.batches)])
        cuts = self.read_log.agg(F.percentile_approx(F.unix_micros("proc_time"), shares)).head()[0] if self.batches > 1 else []
        later = [(F.unix_micros("proc_time") > cut).cast("int") for cut in cuts or []]
        return F.coalesce(sum(later, F.lit(0)), F.lit(0))

    def stream(self) -> DataFrame:
        """A file stream over the released slices, with the dump's schema and the read times if there are any."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.landing}/batch-*")

    def released(self, i: int) -> DataFrame | None:
        """The records of slice ``i`` once it is published, None if it holds none."""
        path = f"{self.landing}/batch-{i:06d}"
        return self.spark.read.schema(self.schema).parquet(path) if fs.exists(self.spark, path) else None

    def release(self, i: int) -> bool:
        """Publish slice ``i`` in one step; returns False when the slice holds no rows."""
        source = f"{self.staging}/{_SLICE}={i}"
        if not fs.exists(self.spark, source):
            return False
        return fs.rename(self.spark, source, f"{self.landing}/batch-{i:06d}")
