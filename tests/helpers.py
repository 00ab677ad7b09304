"""Comparison helpers: Spark results against DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens import schemas

TABLES = ["click_records", "click_arrivals", "count_messages", "total_messages", "url_lookup", "web_clicks", "job_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return ("struct", tuple(_norm(x) for x in v.values()))
    if isinstance(v, tuple):
        return ("struct", tuple(_norm(x) for x in v))
    if isinstance(v, list):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, float):
        return ("num", v if not v.is_integer() else int(v))
    return (type(v).__name__, v)


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(left: Counter, right: Counter, label: str = "") -> None:
    if left != right:
        only_l = list((left - right).items())[:5]
        only_r = list((right - left).items())[:5]
        raise AssertionError(
            f"{label}: {sum(left.values())} vs {sum(right.values())} rows; "
            f"only left: {only_l}; only right: {only_r}"
        )


def click_records(spark: SparkSession, n: int) -> DataFrame:
    """``n`` records of valid clicks, made up for the tests: one URL and one second each."""
    value = F.format_string('{"url": "/%d", "time": 1}', "id")
    columns = {"value": value.cast("binary"), "topic": F.lit("clicks"), "partition": (F.col("id") % 3).cast("int"), "offset": F.col("id")}
    timestamp = F.timestamp_seconds(F.col("id") + 1_700_000_000)
    rows = spark.range(n).withColumns(columns | {"timestamp": timestamp, "timestampType": F.lit(0)})
    rows = rows.withColumns({"key": F.lit(None).cast("binary"), "headers": F.array().cast(schemas.RECORD["headers"].dataType)})
    return rows.select(*schemas.RECORD.names)
