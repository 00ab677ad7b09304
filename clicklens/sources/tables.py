"""Batch readers for the stored tables of the click job.

A data folder holds one parquet table per name (``click_records``,
``click_arrivals``, ``count_messages``, ``total_messages``, ``url_lookup``,
``web_clicks``). Every reader declares its schema and selects the declared
columns, so scans prune to what a query uses and filters reach parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicklens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, *names: str) -> str:
    """Path of one or more stored tables, as a pattern.

    A file stream takes a single file only that way; a folder of files
    matches it too.
    """
    return table_path(data_dir, f"{{{','.join(names)}}}")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_records(spark: SparkSession, data_dir: str, name: str = "click_records") -> DataFrame:
    """Stored message records of a topic, with the message-record schema."""
    return _read(spark, table_path(data_dir, name), schemas.RECORD)


def stream_records(spark: SparkSession, data_dir: str, name: str = "click_records") -> DataFrame:
    """The files of a stored topic as a stream, with the message-record schema."""
    return spark.readStream.schema(schemas.RECORD).parquet(table_pattern(data_dir, name))


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click job's read log: (partition, offset, arrived_at)."""
    return _read(spark, table_path(data_dir, "click_arrivals"), schemas.ARRIVALS)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start of the click job: (run_id, started_at)."""
    return _read(spark, table_path(data_dir, "job_runs"), schemas.RUNS)


def read_web_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log that the publisher turns into topic records."""
    return _read(spark, table_path(data_dir, "web_clicks"), schemas.WEB_CLICKS)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The URL lookup list, exactly as stored.

    Parquet tables and headerless one-column CSV files are both accepted. In
    a CSV file a URL with a comma has to be quoted; a line of several fields
    is an error when the list is read.
    Rows, repeats and nulls are kept; text is not trimmed, case-folded,
    normalised or cut to any length.
    """
    if path.endswith(".csv"):
        return (
            spark.read.schema(schemas.LOOKUP)
            .options(header="false", mode="FAILFAST", columnPruning="false")
            .csv(path)
        )
    return _read(spark, path, schemas.LOOKUP)
