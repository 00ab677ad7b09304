"""Record-level jobs: de-duplicate, decode, project and quarantine clicks.

All of them are narrow (per-row) projections over the message-record schema
and work on batch and streaming DataFrames alike, except the de-duplication,
which is a shuffle on the record key.

A stored topic dump may hold exact copies of a record (same topic,
partition and offset; a re-delivery). Copies are identical in every column,
so collapsing them only needs the key. Records sent twice by the producer
sit at different offsets and stay separate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.functions import json as J
from clicklens.settings import prepare

# Reasons a record is set aside, in the order they are tested.
QUARANTINE_REASONS = [
    "null_value",
    "not_utf8",
    "bad_json",
    "not_object",
    "missing_url",
    "missing_time",
    "bad_key",
]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    ``df`` must carry the record key and only columns derived from the
    record, so copies of a record stay equal in every column. Collapsing
    whole rows then equals keeping one row per key, and it plans as a hash
    aggregate on the row (a keyed ``dropDuplicates`` keeps its other columns
    with ``first()``, which forces a sort-based aggregate). Apply it after
    narrowing the rows to the columns a job needs, so the shuffle carries as
    little as possible.
    """
    missing = [c for c in schemas.RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.distinct()


def _with_parts(df: DataFrame) -> DataFrame:
    """Add the decoding steps as columns, one projection per step.

    Each expensive step (UTF-8 check, JSON parse) is selected into its own
    column and later steps refer to that column, so Spark evaluates it once
    per row and keeps every projection small enough for code generation.
    Keys that are plain JSON strings (the usual case) are accepted without
    parsing.
    """
    prepare(df.sparkSession)
    texts = df.select(
        "*",
        J.utf8_text(F.col("value")).alias("_value_text"),
        J.utf8_text(F.col("key")).alias("_key_text"),
    ).select("*", J.plain_json_string(F.col("_key_text")).alias("_key_plain"))
    value_first, value_second = J.wrapped_parses(F.col("_value_text"))
    key_first, key_second = J.wrapped_parses(F.col("_key_text"))
    unparsed_key = F.col("_key_text").isNotNull() & ~F.col("_key_plain")
    parsed = texts.select(
        "*",
        value_first.alias("_v1"),
        value_second.alias("_v2"),
        F.when(unparsed_key, key_first).alias("_k1"),
        F.when(unparsed_key, key_second).alias("_k2"),
    )
    docs = parsed.select(
        *df.columns,
        "_value_text",
        "_v1",
        J.document_ok(F.col("_value_text"), F.col("_v1"), F.col("_v2")).alias("_value_ok"),
        (
            F.col("key").isNull()
            | F.coalesce(F.col("_key_plain"), F.lit(False))
            | J.document_ok(F.col("_key_text"), F.col("_k1"), F.col("_k2"))
        ).alias("_key_ok"),
    )
    typed = docs.select(
        *df.columns,
        "_value_text",
        "_value_ok",
        "_key_ok",
        F.when(F.col("_value_ok"), J.document_type(F.col("_value_text"))).alias("_type"),
        F.when(F.col("_value_ok"), J.field(F.col("_v1"), "url", "$[0]")).alias("_url"),
        F.when(F.col("_value_ok"), J.field(F.col("_v1"), "time", "$[0]")).alias("_time"),
    )
    flagged = typed.select(
        "*",
        ((F.col("_type") == "object") & F.col("_url").isNotNull()).alias("_has_url"),
        ((F.col("_type") == "object") & F.col("_time").isNotNull()).alias("_has_time"),
    ).select("*", _valid().alias("_valid"))
    # Decode metrics are observed here. The observation also stops Spark from
    # copying the decoding into filters pushed down towards the scan (a filter
    # on validity or url would otherwise parse every record a second time).
    return flagged.observe(
        f"decode-{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_valid")).alias("valid_clicks"),
    )


def _valid() -> Column:
    return (
        F.col("_value_ok") & (F.col("_type") == "object") & F.col("_has_url") & F.col("_has_time") & F.col("_key_ok")
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Whether each record's key and value parse as JSON, and what the value holds.

    ``key_valid``: the key is null, or valid UTF-8 holding exactly one JSON
    document. ``value_valid``: the value is non-null, valid UTF-8 and exactly
    one JSON document (an empty value is not). ``value_type`` is the JSON type
    of a valid value. ``has_url`` and ``has_time`` tell whether the value is an
    object with a top-level field of that exact name, whatever its value.
    """
    df = _with_parts(records)
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("_key_ok").alias("key_valid"),
        F.col("_value_ok").alias("value_valid"),
        F.col("_type").alias("value_type"),
        F.col("_has_url").alias("has_url"),
        F.col("_has_time").alias("has_time"),
    )


def project_clicks(records: DataFrame, event_time: str = "timestamp", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode records into clicks: url, payload time and event time.

    ``valid`` marks records whose value is one JSON object with ``url`` and
    ``time`` fields and whose key is null or valid JSON. ``url`` and ``time``
    follow the coercions of :func:`clicklens.functions.json.url_text` and
    :func:`clicklens.functions.json.epoch_seconds`, and are null for invalid
    records. ``event_time`` is the record timestamp, whatever ``time`` says.
    Columns named in ``keep`` (such as a processing clock) are passed through.
    """
    df = _with_parts(records)
    valid = F.col("_valid")
    return df.select(
        "topic",
        "partition",
        "offset",
        valid.alias("valid"),
        F.when(valid, J.url_text(F.col("_url"), F.col("_value_text"))).alias("url"),
        F.when(valid, J.epoch_seconds(F.col("_time"))).alias("time"),
        F.col(event_time).alias("event_time"),
        *keep,
    )


def valid_clicks(records: DataFrame, event_time: str = "timestamp", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the valid clicks of :func:`project_clicks`, without the flag."""
    return project_clicks(records, event_time, keep).where("valid").drop("valid")


def quarantine_reason(df: DataFrame) -> Column:
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("_value_text").isNull(), "not_utf8")
        .when(~F.col("_value_ok"), "bad_json")
        .when(F.col("_type") != "object", "not_object")
        .when(~F.col("_has_url"), "missing_url")
        .when(~F.col("_has_time"), "missing_time")
        .when(~F.col("_key_ok"), "bad_key")
    )


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Records that are not valid clicks, with the first reason that applies.

    Fields of the wrong type (a null or numeric url, a textual time) are
    coerced by :func:`project_clicks`, not set aside. Key and value bytes are
    kept unchanged so the records can be inspected or replayed.
    """
    df = _with_parts(records)
    return df.where(~F.col("_valid")).select(
        "topic",
        "partition",
        "offset",
        quarantine_reason(df).alias("reason"),
        "key",
        "value",
        "timestamp",
    )




def decoded_records(records: DataFrame, event_time: str = "timestamp", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record decoded once, ready to feed several jobs.

    Valid records carry the click fields (url, time, event_time); the others
    carry their quarantine reason and their own key and value bytes. Columns
    named in ``keep`` are passed through.
    """
    df = _with_parts(records)
    valid = F.col("_valid")
    return df.select(
        "topic",
        "partition",
        "offset",
        valid.alias("valid"),
        F.when(valid, J.url_text(F.col("_url"), F.col("_value_text"))).alias("url"),
        F.when(valid, J.epoch_seconds(F.col("_time"))).alias("time"),
        F.col(event_time).alias("event_time"),
        *keep,
        quarantine_reason(df).alias("reason"),
        F.when(~valid, F.col("key")).alias("key"),
        F.when(~valid, F.col("value")).alias("value"),
    )


def register_clicks(clicks: DataFrame, name: str = "clicks") -> DataFrame:
    """Expose clicks as a named view whose time column is the record timestamp.

    ``clicks`` comes from :func:`valid_clicks` (batch or streaming); the view
    has ``url`` and ``event_time`` (the record timestamp, never the payload
    ``time``), so SQL over it windows by event time. Returns the view as a
    DataFrame.
    """
    clicks.select("url", "event_time").createOrReplaceTempView(name)
    return clicks.sparkSession.table(name)
