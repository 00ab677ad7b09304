"""An archive of topic records that outlives the topic, split by day.

Each micro-batch is stored under its own ``batch_id`` within the days it
touches. A batch that runs again after a failure replaces its earlier
attempt, and records that an earlier batch already stored are left out.
Copies of a record share its timestamp, so only the batch's own days have to
be searched for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from clicklens import schemas
from clicklens.sources import fs

ARCHIVE = StructType([*schemas.RECORD.fields, StructField("day", DateType()), StructField("batch_id", LongType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records, with their ``day`` and the ``batch_id`` that stored them."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], ARCHIVE)
    return spark.read.schema(ARCHIVE).parquet(path)


def utc_day(timestamp: str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.expr(f"unix_seconds({timestamp}) div 86400").cast("int"))


def archive_records(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Store what a record stream holds since the last run, each (topic, partition, offset) once.

    Progress is kept in ``checkpoint``, which belongs to ``path``: a later
    run, or one after a killed run, reads on from there.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("day", utc_day("timestamp"))
        first, last = rows.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        earlier = read_archive(spark, path).where(F.col("day").between(first, last) & (F.col("batch_id") < batch_id))
        new = rows.dropDuplicates(schemas.RECORD_KEY).join(
            earlier.select("day", *schemas.RECORD_KEY), ["day", *schemas.RECORD_KEY], "left_anti"
        )
        (
            new.select(*schemas.RECORD.names, "day", F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(path)
        )

    query = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()


def archive_contents(archive: DataFrame) -> DataFrame:
    """Records and offset range per day, topic and partition of an archive."""
    return archive.groupBy("day", "topic", "partition").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
