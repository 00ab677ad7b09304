"""Turning rows into topic messages and messages back into text.

Result messages carry JSON objects whose field names start with a colon
(``{":key":"/home",":count":3}``, ``{":total":4}``): that is the wire format
the downstream readers of topics ``counts`` and ``total`` expect. A message
is keyed by its ``:key`` field when it has one, otherwise by a random UUID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions import json as J
from clicklens.functions.text import json_string, payload_text
from clicklens.settings import CLICKS_TOPIC, PUBLISH_HEADER_KEY, PUBLISH_HEADER_VALUE, prepare

# Wire names of the result fields.
COUNT_FIELDS = {"url": ":key", "count": ":count"}
TOTAL_FIELDS = {"total": ":total"}


def encode_results(df: DataFrame, fields: dict[str, str], key: str | None = None) -> DataFrame:
    """Add ``key`` and ``value`` message columns to result rows.

    ``fields`` maps columns to JSON field names of the value. ``key`` names
    the column used as message key; without one every message gets a fresh
    random UUID.
    """
    value = F.to_json(F.struct(*[F.col(c).alias(name) for c, name in fields.items()]))
    key_col: Column = F.col(key).cast("string") if key else F.expr("uuid()")
    return df.select("*", key_col.alias("key"), value.alias("value"))


def encode_counts(counts: DataFrame) -> DataFrame:
    """Per-URL counts as messages keyed by the bare URL text."""
    return encode_results(counts, COUNT_FIELDS, key="url")


def encode_totals(totals: DataFrame) -> DataFrame:
    """Window totals as messages under random UUID keys."""
    return encode_results(totals, TOTAL_FIELDS)


def unix_seconds_floor(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    micros = F.unix_micros(ts)
    # micros minus its non-negative remainder is an exact multiple of 10^6.
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("bigint")


def publish_clicks(web_clicks: DataFrame) -> DataFrame:
    """Records for topic ``clicks`` from a click log.

    Rows with a null url or click time are not published; a repeated row is
    published each time. The key is the URL as a JSON string literal, the
    value ``{"url":<same literal>,"time":<epoch seconds>}``, and each record
    carries one constant header.
    """
    clicks = web_clicks.where(F.col("url").isNotNull() & F.col("clicked_at").isNotNull())
    key = json_string(F.col("url"))
    value = F.concat(F.lit('{"url":'), key, F.lit(',"time":'), unix_seconds_floor(F.col("clicked_at")).cast("string"), F.lit("}"))
    return clicks.select(
        F.lit(CLICKS_TOPIC).alias("topic"),
        key.alias("key"),
        value.alias("value"),
        F.lit(PUBLISH_HEADER_KEY).alias("header_key"),
        F.lit(PUBLISH_HEADER_VALUE).alias("header_value"),
    )


def as_topic_records(df: DataFrame) -> DataFrame:
    """The (key, value, headers) byte columns a Kafka writer takes."""
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if "header_key" in df.columns:
        header = F.struct(F.col("header_key").alias("key"), F.col("header_value").cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def message_payloads(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, payload) with the value bytes as text.

    The payload is ``""`` when the value is null, empty or not valid UTF-8;
    it is not parsed or checked as JSON.
    """
    return messages.select("topic", "partition", "offset", payload_text(F.col("value")).alias("payload"))


def published_counts(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, url, count) of ``counts`` messages, read strictly.

    A message counts when its value is one JSON object with a string as
    ``:key`` and a 64-bit integer as ``:count``; the others get a null url
    and a count of 0.
    """
    prepare(messages.sparkSession)
    place = ["topic", "partition", "offset"]
    texts = messages.select(*place, J.utf8_text(F.col("value")).alias("text"))
    first, second = J.wrapped_parses(F.col("text"))
    parsed = texts.select("*", first.alias("first"), second.alias("second"))
    document = J.document_ok(F.col("text"), F.col("first"), F.col("second"))
    fields = parsed.select(
        *place,
        *[F.when(document, J.field(F.col("first"), name, "$[0]")).alias(c) for c, name in COUNT_FIELDS.items()],
    )
    readable = (F.schema_of_variant("url") == "STRING") & (F.schema_of_variant("count") == "BIGINT")
    return fields.select(
        *place,
        F.when(readable, F.try_variant_get("url", "$", "string")).alias("url"),
        F.when(readable, F.try_variant_get("count", "$", "bigint")).otherwise(0).alias("count"),
    )


def read_results(payloads: DataFrame) -> DataFrame:
    """Payloads of the result topics with the ``url`` and ``count`` (or total) they carry."""
    fields = F.from_json("payload", "`:key` STRING, `:count` BIGINT, `:total` BIGINT")
    return payloads.select("topic", "partition", "offset", "payload", fields.alias("result")).select(
        "topic",
        "partition",
        "offset",
        F.col("result").getField(":key").alias("url"),
        F.coalesce(F.col("result").getField(":count"), F.col("result").getField(":total")).alias("count"),
        "payload",
    )
