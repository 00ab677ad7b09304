"""Micro-batch sinks for the click job's outputs.

Each sink is a ``foreachBatch`` writer that stores batch ``n`` in its own
folder ``<path>/batch_id=<n>``, overwriting it. A batch that is run again
after a failure or restart (Spark re-runs the last uncommitted batch with
the same offsets and state) therefore replaces its earlier attempt instead
of adding to it, and a resumed query may write to a fresh folder. The
stored rows are what a topic or the console received; optionally each batch
is also sent to a Kafka topic (at least once), appended to a stored topic
(once) or printed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicklens.sources import fs
from clicklens.sources.topics import TopicLog

# Functions of this module run in Python workers. Ship them by value, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BatchTableSink:
    """Store every micro-batch of a streaming result under ``path``."""

    def __init__(
        self,
        path: str,
        topic: str | None = None,
        kafka_servers: str | None = None,
        echo: bool = False,
        echo_columns: list[str] | None = None,
        log: TopicLog | None = None,
        spread: tuple[str, ...] = ("url",),
    ):
        self.path = path.rstrip("/")
        self.topic = topic
        self.kafka_servers = kafka_servers
        self.echo = echo
        self.echo_columns = echo_columns
        self.log = log
        self.spread = spread

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        stored = batch.sparkSession.read.parquet(target)
        if self.kafka_servers and self.topic:
            from clicklens.sources.kafka import write_topic

            write_topic(stored, self.kafka_servers, self.topic)
        if self.log:
            self.log.append(stored, batch_id, self.spread)
        if self.echo:
            print_rows(stored, self.echo_columns)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All stored rows, with the batch id they were written in."""
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        if not fs.list_names(spark, self.path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)


class PassingTable:
    """A table between two queries that holds only what is still to be read.

    Every micro-batch becomes a segment, a folder that appears in one step. A
    batch that is run again finds its segment and leaves it, so readers get
    every row once. Each ``every`` batches, segments that ``finished`` names
    are removed. Only segments written through this object are: those that
    were left when an earlier session ended stay.
    """

    def __init__(self, spark: SparkSession, path: str, every: int, finished: Callable[[list[str]], list[str]]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.every = every
        self.finished = finished
        self.segments: list[str] = []
        fs.mkdirs(spark, self.path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Before this batch is stored: all segments so far are of batches that will not run again.
        if batch_id % self.every == 0 and self.segments:
            self.forget()
        name = f"segment-{batch_id}"
        if fs.exists(self.spark, f"{self.path}/{name}"):
            return
        staged = f"{self.path}-staged/{fs.new_name()}"
        batch.write.parquet(staged)
        if not fs.rename(self.spark, staged, f"{self.path}/{name}"):
            raise OSError(f"could not publish {name} in {self.path}")
        self.segments.append(name)

    def forget(self) -> None:
        """Remove the segments that nobody needs any more."""
        for name in self.finished(self.segments):
            fs.delete_tree(self.spark, f"{self.path}/{name}")
            self.segments.remove(name)


def _print_lines(batches):
    import pyarrow as pa

    for batch in batches:
        for line in batch.column(0).to_pylist():
            print(line)
        sys.stdout.flush()
        yield pa.record_batch([pa.array([batch.num_rows], pa.int64())], names=["printed"])


def print_rows(df: DataFrame, columns: list[str] | None = None) -> None:
    """Print one line per row on the stdout of the tasks that hold the rows.

    As with a console sink on a cluster, each executor prints its own rows
    (in local mode they all reach the terminal); nothing is gathered on the
    driver. Lines are formatted in the JVM and handed to Python in Arrow
    batches only to be written out.
    """
    cols = columns or df.columns
    lines = df.select(
        F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]).alias("line")
    )
    lines.mapInArrow(_print_lines, "printed long").write.format("noop").mode("overwrite").save()
