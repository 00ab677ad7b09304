"""Record decoding against a plain-Python statement of the same rules.

The records are made up for the test: hand-written payloads that cover the
awkward cases (repeated fields, trailing text, brackets inside strings,
bytes that are not UTF-8, numbers as text) plus generated JSON values.
"""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicklens.operators import records
from clicklens.operators.records import QUARANTINE_REASONS
from clicklens.schemas import RECORD


def _reject_constant(name):
    raise ValueError(name)


def py_document(raw: bytes | None):
    """(valid, value) with Python's json: one document, UTF-8, last field wins."""
    if raw is None:
        return False, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    if text.strip(" \t\n\r") == "":
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def py_type(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def py_url(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, (dict, list)):
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return json.dumps(value)


def py_time(value) -> int:
    import re

    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return math.trunc(value)
    if isinstance(value, str):
        m = re.fullmatch(r"\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*", value)
        if m and (m.group(2) or (m.group(3) and len(m.group(3)) > 1)):
            digits = int(m.group(2) or "0")
            return -digits if m.group(1) == "-" else digits
        return 0
    return 0


VALUES = [
    b'{"url":"/home","time":1772404200}',
    b'{"url":"/a","time":1,"url":"/b"}',
    b'  {"url":"/a","time":1}\n',
    b'{"url":"/a","time":1} x',
    b'{"url":"/a","time":1}{"b":2}',
    b'{"url":"/a]","time":1}',
    b'{"url":"/a","time":1}]',
    b'{"url":"/a","time":1},null],[0',
    b'[1,2]',
    b'[]',
    b'"text"',
    b"17",
    b"null",
    b"true",
    b"",
    b"   ",
    b'{"url":"/p/1","time":17',
    b"{oops",
    b'{"url":null,"time":null}',
    b'{"url":{"path":"/x"},"time":"17.9"}',
    b'{"url":735,"time":17.9}',
    b'{"url":true,"time":"abc"}',
    b'{"url":[1],"time":" 17 "}',
    b'{"url":"x","time":-17.9}',
    b'{"url":"x","time":"-3.99"}',
    b'{"url":"x","time":".5"}',
    b'{"url":"x","time":"n/a"}',
    b'{"url":"x","time":false}',
    b'{"URL":"x","Time":1}',
    b'{"url":"caf\\u00e9","time":1}',
    '{"url":"/es/größe","time":1}'.encode(),
    b'{"url":"/p/1\xff","time":1}',
    b'{"url":"x","time":NaN}',
    b'{"url":"x","time":01}',
    b"{'url':1}",
    None,
]

KEYS = [b'"/home"', b"/home", b'"/a\\"b"', b"  17 ", b"", b'"x"]', b'"\xff"', None, b'"x" "y"']


def _rows():
    rows = []
    offset = 0
    for value in VALUES:
        for key in KEYS[:3] if value is not None and value.startswith(b'{"url":"/home"') else [b'"/k"']:
            rows.append((key, value, "clicks", 0, offset, None, 0, []))
            offset += 1
    for key in KEYS:
        rows.append((key, b'{"url":"/k","time":5}', "clicks", 1, offset, None, 0, []))
        offset += 1
    return rows


@pytest.fixture(scope="module")
def decoded(spark):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [r[:5] + (ts,) + r[6:] for r in _rows()]
    df = spark.createDataFrame(rows, RECORD)
    flags = {r["offset"]: r for r in records.decode_records(df).collect()}
    clicks = {r["offset"]: r for r in records.project_clicks(df).collect()}
    reasons = {r["offset"]: r["reason"] for r in records.quarantine_bad_records(df).collect()}
    return rows, flags, clicks, reasons


def test_flags_match_python(decoded):
    rows, flags, _, _ = decoded
    for key, value, _, _, offset, *_ in rows:
        ok, doc = py_document(value)
        key_ok = key is None or py_document(key)[0]
        got = flags[offset]
        assert got["value_valid"] == ok, value
        assert got["key_valid"] == key_ok, key
        assert got["value_type"] == (py_type(doc) if ok else None), value
        is_obj = ok and isinstance(doc, dict)
        assert got["has_url"] == (is_obj and "url" in doc), value
        assert got["has_time"] == (is_obj and "time" in doc), value


def test_clicks_match_python(decoded):
    rows, _, clicks, reasons = decoded
    for key, value, _, _, offset, *_ in rows:
        ok, doc = py_document(value)
        key_ok = key is None or py_document(key)[0]
        valid = ok and isinstance(doc, dict) and "url" in doc and "time" in doc and key_ok
        got = clicks[offset]
        assert got["valid"] == valid, (key, value)
        if valid:
            assert got["url"] == py_url(doc["url"]), value
            expected_time = py_time(doc["time"])
            if -(2**63) <= expected_time < 2**63:
                assert got["time"] == expected_time, value
            assert offset not in reasons
        else:
            assert got["url"] is None and got["time"] is None
            assert offset in reasons


def test_quarantine_reasons_in_order(decoded):
    rows, _, _, reasons = decoded
    assert set(reasons.values()) <= set(QUARANTINE_REASONS)
    by_value = {value: reasons.get(offset) for key, value, _, _, offset, *_ in rows if key == b'"/k"'}
    assert by_value[None] == "null_value"
    assert by_value[b'{"url":"/p/1\xff","time":1}'] == "not_utf8"
    assert by_value[b""] == "bad_json"
    assert by_value[b'{"url":"/a","time":1} x'] == "bad_json"
    assert by_value[b"[1,2]"] == "not_object"
    assert by_value[b'{"URL":"x","Time":1}'] == "missing_url"
    assert by_value[b'{"url":null,"time":null}'] is None
    key_reasons = {key: reasons.get(offset) for key, value, _, part, offset, *_ in rows if part == 1}
    assert key_reasons[b"/home"] == "bad_key"
    assert key_reasons[b'"\xff"'] == "bad_key"
    assert key_reasons[None] is None
    assert key_reasons[b"  17 "] is None


NUMBERS = {
    b'{"url":1.50,"time":1}': "1.50",
    b'{"a":{"url":7},"url":1e3 ,"time":1,"z":"\\"url\\":5"}': "1e3",
    b'{"time":1,"url":1E400}': "1E400",
    b'{"url":"/a","time":1,"url":-0.0}': "-0.0",
    b'{"url":%s,"time":1}' % (b"9" * 50): "9" * 50,
    b'{"b":"caf\\u00e9 12 \\\\","url":735,"c":[1,{"url":8}],"time":1}': "735",
}


def test_numeric_urls_keep_their_spelling(spark):
    rows = [(None, value, "clicks", 0, i, None, 0, []) for i, value in enumerate(NUMBERS)]
    clicks = records.project_clicks(spark.createDataFrame(rows, RECORD)).collect()
    assert {rows[click["offset"]][1]: click["url"] for click in clicks} == NUMBERS


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["url", "time", "a", "]"]), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=12), st.sampled_from(["", " ", "x", "]", ",null]", "}"]))
def test_generated_documents(spark, docs, tail):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, doc in enumerate(docs):
        raw = (json.dumps(doc, ensure_ascii=bool(i % 2)) + tail).encode()
        rows.append((None, raw, "clicks", 0, i, ts, 0, []))
    got = {r["offset"]: r for r in records.decode_records(spark.createDataFrame(rows, RECORD)).collect()}
    for _, raw, _, _, i, *_ in rows:
        ok, value = py_document(raw)
        assert got[i]["value_valid"] == ok, raw
        if ok:
            assert got[i]["value_type"] == py_type(value), raw
