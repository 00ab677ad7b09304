"""Kafka transport for the click job.

Reading needs Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``); the file transport in
:mod:`clicklens.sources.replay` has the same record schema and is what the
test suite drives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators.messages import as_topic_records


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Every partition of ``topics`` as a stream, from the earliest offset by default.

    The result has the message-record schema (key, value, topic, partition,
    offset, timestamp, timestampType, headers).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .option("failOnDataLoss", "true")
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load()


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value[, headers]) rows of a batch to ``topic``; at least once."""
    (
        as_topic_records(df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
