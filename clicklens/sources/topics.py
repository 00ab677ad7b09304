"""Writing records to a topic: a Kafka topic, or a topic table on shared storage.

Offline, a topic is a parquet folder per topic name under a root folder;
each write appends one set of files, as producing to a topic appends
records. With ``kafka_servers`` the records go to the Kafka topic instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clicklens import schemas
from clicklens.sources import fs

# Topic partitions of the result topics.
PARTITIONS = 4
# Groups in which the messages of a topic partition are numbered.
NUMBERED = 256


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topic={topic}"


def write_topic(df: DataFrame, root: str, topic: str, kafka_servers: str | None = None) -> str | None:
    """Append ``df``'s records to ``topic``; returns the topic table's folder when offline."""
    if kafka_servers:
        from clicklens.sources.kafka import write_topic as write_kafka

        write_kafka(df, kafka_servers, topic)
        return None
    path = topic_path(root, topic)
    df.write.mode("append").parquet(path)
    return path


def topic_records(messages: DataFrame, topic: str, partitions: int = PARTITIONS) -> DataFrame:
    """Messages (key, value) as the records of a new, empty topic.

    The key's hash picks the partition, so messages of one key stay together.
    Offsets rise within a partition and never repeat, but leave gaps.
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.array().cast(schemas.RECORD["headers"].dataType).alias("headers"),
    )


def stream_topics(spark: SparkSession, root: str, topics: list[str]) -> DataFrame:
    """Stream the records of several topic tables under ``root`` as one."""
    names = ",".join(topics)
    return spark.readStream.schema(schemas.RECORD).parquet(topic_path(root, f"{{{names}}}"))


class TopicLog:
    """A stored topic to which a streaming query appends its messages, each once.

    Every micro-batch has a folder of its own, and an entry in a ledger that
    says where each topic partition goes on after it. The entry is written
    last: a batch that runs again after a failure is skipped if it has one,
    and otherwise gets the same offsets as before. ``writer`` names the query's
    saved progress, whose batch numbers start at 0; one query at a time may
    append to a topic.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, writer: str):
        self.spark = spark
        self.topic = topic
        self.path = topic_path(root, topic)
        self.writer = writer
        self.ledger = f"{root.rstrip('/')}/offsets/{topic}/{writer}"

    def create(self, records: DataFrame) -> TopicLog:
        """Start the topic with the records that it already holds."""
        records.select(*schemas.RECORD.names).write.parquet(f"{self.path}/writer=stored/batch_id=0")
        return self

    def read(self) -> DataFrame:
        """All messages, with the writer and micro-batch that appended them."""
        places = [StructField("writer", StringType()), StructField("batch_id", LongType())]
        return self.spark.read.schema(StructType([*schemas.RECORD.fields, *places])).parquet(self.path)

    def next_offsets(self, batch_id: int) -> DataFrame:
        """(partition, next) before a micro-batch: from the ledger, or for a new writer from the messages stored."""
        before = f"{self.ledger}/batch_id={batch_id - 1}"
        if fs.exists(self.spark, f"{before}/_SUCCESS"):
            return self.spark.read.schema("partition int, next long").parquet(before)
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], "partition int, next long")
        # An attempt at this batch that was cut short doesn't count.
        stored = self.read().where((F.col("writer") != self.writer) | (F.col("batch_id") < batch_id))
        return stored.groupBy("partition").agg((F.max("offset") + 1).alias("next"))

    def append(self, messages: DataFrame, batch_id: int, spread: tuple[str, ...]) -> None:
        """Append the messages (key, value and what they were made of) of one micro-batch.

        ``messages`` has to be stored, as it is read several times. The columns
        ``spread`` pick the topic partition; messages are numbered by them and
        by their window.
        """
        entry = f"{self.ledger}/batch_id={batch_id}"
        if fs.exists(self.spark, f"{entry}/_SUCCESS"):
            return
        order = [*dict.fromkeys([*spread, "window_start"])]
        placed = messages.select(
            *order,
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.pmod(F.xxhash64(*spread), F.lit(PARTITIONS)).cast("int").alias("partition"),
            F.pmod(F.xxhash64(*order, F.lit(1)), F.lit(NUMBERED)).alias("group"),
        )
        starts = self.next_offsets(batch_id)
        # A topic partition may get a large share of all messages, so it is numbered group by group.
        earlier = W.partitionBy("partition").orderBy("group").rowsBetween(W.unboundedPreceding, -1)
        groups = placed.groupBy("partition", "group").agg(F.count("*").alias("n")).join(starts, "partition", "left")
        first = F.coalesce("next", F.lit(0)) + F.coalesce(F.sum("n").over(earlier), F.lit(0))
        within = F.row_number().over(W.partitionBy("partition", "group").orderBy(*order)) - 1
        numbered = placed.withColumn("nth", within).join(groups.select("partition", "group", first.alias("first")), ["partition", "group"])
        numbered.select(
            "key",
            "value",
            F.lit(self.topic).alias("topic"),
            "partition",
            (F.col("first") + F.col("nth")).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
            F.array().cast(schemas.RECORD["headers"].dataType).alias("headers"),
        ).write.mode("overwrite").parquet(f"{self.path}/writer={self.writer}/batch_id={batch_id}")
        added = placed.groupBy("partition").agg(F.count("*").alias("next")).union(starts.select("partition", "next"))
        added.groupBy("partition").agg(F.sum("next").alias("next")).coalesce(1).write.mode("overwrite").parquet(entry)
