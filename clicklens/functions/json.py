"""Column expressions that decode JSON message bytes, all evaluated JVM-side.

Spark parses JSON text into ``VARIANT`` values; everything here builds on
``try_parse_json`` and the variant accessors, so decoding stays inside
whole-stage code generation with no Python in the path.

Two details of Spark's parser shape these helpers:

* It stops after the first complete document and ignores what follows, so
  ``{"a":1} junk`` would parse. :func:`document_of` wraps the text in an array
  with a sentinel element to tell one document from several.
* It rejects objects that repeat a field name unless
  ``spark.sql.variant.allowDuplicateKeys`` is on, in which case the last
  occurrence wins (see :func:`clicklens.settings.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column) -> Column:
    """Bytes as text, or null when they are null or not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def _wrapped(text: Column, sentinel: str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + sentinel + "]")))


def wrapped_parses(text: Column) -> tuple[Column, Column]:
    """The two parses :func:`document_of` needs: ``[text,null]`` and ``[text,[]]``.

    The second is only computed for text containing ``]``. Select both into
    columns first and pass the column references on, so each parse runs
    once per row.
    """
    return _wrapped(text, "null"), F.when(text.contains("]"), _wrapped(text, "[]"))


def document_ok(text: Column, first: Column, second: Column) -> Column:
    """Whether ``text`` holds exactly one JSON document.

    ``first`` and ``second`` are the parses from :func:`wrapped_parses`.
    ``[text,null]`` must parse to two elements ending in JSON null. The
    parser could still close that array early at a ``]`` inside ``text``
    and ignore the rest, so text containing ``]`` must also parse as
    ``[text,[]]`` ending in an empty array: an early close would end both
    parses on the same element, which cannot be null and ``[]`` at once.
    Surrounding white space is allowed; empty text is not a document. The
    document itself is element ``$[0]`` of ``first``; reading fields through
    that path avoids copying it out.
    """
    first_ok = (
        first.isNotNull()
        & F.is_variant_null(F.try_variant_get(first, "$[1]", "variant"))
        & F.try_variant_get(first, "$[2]", "variant").isNull()
    )
    second_ok = (
        second.isNotNull()
        & (F.to_json(F.try_variant_get(second, "$[1]", "variant")) == F.lit("[]"))
        & F.try_variant_get(second, "$[2]", "variant").isNull()
    )
    return F.when(first_ok & ~text.contains("]"), True).when(first_ok, second_ok).otherwise(False)


def document_of(text: Column, first: Column, second: Column) -> Column:
    """The variant of ``text`` if it holds exactly one JSON document, else null."""
    return F.when(document_ok(text, first, second), F.try_variant_get(first, "$[0]", "variant"))


# A JSON string with no escapes and no control characters: the usual message key.
_PLAIN_JSON_STRING = r'^"[^"\\\x00-\x1f]*"\z'


def plain_json_string(text: Column) -> Column:
    """Whether ``text`` is a JSON string literal without escapes (valid without parsing)."""
    return text.rlike(_PLAIN_JSON_STRING)


def document_type(text: Column) -> Column:
    """JSON type of a valid document, read from its first non-blank character."""
    lead = F.regexp_extract(text, r"^\s*(.)", 1)
    return (
        F.when(lead == "{", "object")
        .when(lead == "[", "array")
        .when(lead == '"', "string")
        .when(lead.isin("t", "f"), "boolean")
        .when(lead == "n", "null")
        .otherwise("number")
    )


def field(doc: Column, name: str, prefix: str = "$") -> Column:
    """Top-level field of an object document as a variant.

    Null when the field is absent; a variant holding JSON null when the
    field is present with a null value. ``prefix`` is the path of the
    document inside ``doc`` (``$[0]`` for a wrapped parse).
    """
    return F.try_variant_get(doc, f"{prefix}.{name}", "variant")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


# A number outside of strings, and all that stands between it and the last one.
_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(document: Column) -> Column:
    """A JSON document with its numbers put in quotes, so that they are read as they were written."""
    return F.regexp_replace(document, F.lit(_NUMBER), F.lit('$1"$2"'))


def url_text(value: Column, document: Column) -> Column:
    """Click URL from its JSON value, which is field ``url`` of ``document``.

    A string gives its decoded text unchanged; a number or boolean its JSON
    text; JSON null the text ``"null"``; an object or array ``""``. A parsed
    number has lost its spelling (1.50 or 1e3), so numbers, rare as they are,
    are taken from the document a second time.
    """
    kind = _kind(value)
    number = ~kind.isin("STRING", "BOOLEAN")
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .when(number, F.try_variant_get(F.try_parse_json(numbers_as_text(document)), "$.url", "string"))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )


# A string that holds an integer or a decimal number, blanks around it allowed.
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def _text_seconds(text: Column) -> Column:
    # Truncation toward zero of a decimal string is its signed integer part.
    digits = F.regexp_extract(text, r"^\s*[+-]?([0-9]*)", 1)
    negative = F.regexp_extract(text, r"^\s*([+-]?)", 1) == "-"
    magnitude = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("bigint"))
    return F.when(text.rlike(_NUMERIC_TEXT), F.when(negative, -magnitude).otherwise(magnitude))


def epoch_seconds(value: Column) -> Column:
    """Payload time in epoch seconds from its JSON value.

    An integer gives itself and a decimal is truncated toward zero; a string
    holding an integer or decimal is read the same way; ``true`` is 1 and
    ``false`` 0; null, other text, objects and arrays give 0.
    """
    kind = _kind(value)
    numeric = (
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "BOOLEAN", "DOUBLE", "FLOAT")
        | kind.startswith("DECIMAL")
    )
    parsed = (
        F.when(numeric, F.try_variant_get(value, "$", "bigint"))
        .when(kind == "STRING", _text_seconds(F.try_variant_get(value, "$", "string")))
    )
    return F.coalesce(parsed, F.lit(0).cast("bigint"))
