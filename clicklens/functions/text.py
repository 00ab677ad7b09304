"""Text encodings used when writing messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a two-character JSON escape, and their escapes.
_SHORT_ESCAPES = [("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\b", "\\b"), ("\f", "\\f")]

_CONTROL = r"[\x00-\x1f]"


def json_string(text: Column) -> Column:
    """Compact JSON string literal of ``text``: quotes included.

    Quote and backslash are escaped by a backslash; tab, newline, carriage
    return, backspace and form feed use their short escapes; every other
    control character below U+0020 becomes ``\\u00`` plus two lower-case hex
    digits. Everything else, non-ASCII included, is written raw and nothing
    is trimmed.
    """
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    controls = escaped
    for char, escape in _SHORT_ESCAPES:
        controls = F.replace(controls, F.lit(char), F.lit(escape))
    short = {char for char, _ in _SHORT_ESCAPES}
    for code in range(0x20):
        if chr(code) not in short:
            controls = F.replace(controls, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    body = F.when(text.rlike(_CONTROL), controls).otherwise(escaped)
    return F.concat(F.lit('"'), body, F.lit('"'))


def payload_text(raw: Column) -> Column:
    """Message bytes as text; ``""`` when null or not valid UTF-8."""
    return F.coalesce(F.try_validate_utf8(raw.cast("string")), F.lit(""))
