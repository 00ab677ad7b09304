"""Operators on small frames the tests build, against brute-force Python."""

import datetime as dt
import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from clicklens.functions.text import json_string, payload_text
from clicklens.operators import joins, listed, messages, records, windows

UTC = dt.timezone.utc


def _clicks(spark):
    base = dt.datetime(2026, 3, 1, 23, 59, 0, tzinfo=UTC)
    rows = []
    urls = ["/home", "/home", "/Home", "/cart ", "/es/größe", "/es/größe", "", "null", "/p/1"]
    for i in range(120):
        url = urls[i % len(urls)]
        ts = base + dt.timedelta(seconds=i * 1.7)
        rows.append(("clicks", i % 3, i, url, ts))
    # An exact copy of one record, which must count once.
    rows.append(rows[5])
    return spark.createDataFrame(rows, "topic string, partition int, offset long, url string, event_time timestamp")


def _lookup(spark):
    # Made-up list: a repeat, a case variant, a trailing space, a null and both Unicode forms.
    urls = ["/home", "/home", "/Home", "/cart ", None, "/es/größe", "/never"]
    return spark.createDataFrame([(u,) for u in urls], "url string")


def _brute_minutes(spark):
    listed_urls = Counter(r["url"] for r in _lookup(spark).collect() if r["url"] is not None)
    seen, counts = set(), Counter()
    for r in _clicks(spark).collect():
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        if r["url"] in listed_urls:
            start = int(r["event_time"].timestamp()) // 60 * 60
            counts[(r["url"], start)] += listed_urls[r["url"]]
    return counts


def test_listed_minutes_same_on_both_plans(spark):
    want = _brute_minutes(spark)
    for limit in (1000, 0):
        rows = listed.listed_window_counts(_clicks(spark), _lookup(spark), max_broadcast_rows=limit).collect()
        got = Counter({(r["url"], int(r["window_start"].timestamp())): r["count"] for r in rows})
        assert got == want, limit
        for r in rows:
            assert r["window_end"] - r["rowtime"] == dt.timedelta(milliseconds=1)


def test_listed_days_same_on_both_plans(spark):
    minutes = _brute_minutes(spark)
    want = Counter()
    for (url, start), n in minutes.items():
        want[(url, dt.datetime.fromtimestamp(start, UTC).date())] += n
    for limit in (1000, 0):
        rows = listed.listed_daily_counts(_clicks(spark), _lookup(spark), max_broadcast_rows=limit).collect()
        assert Counter({(r["url"], r["day"]): r["count"] for r in rows}) == want, limit


def test_join_lookup_pairs_on_both_plans(spark):
    clicks = records.distinct_records(_clicks(spark))
    listed_urls = Counter(r["url"] for r in _lookup(spark).collect() if r["url"] is not None)
    want = sum(listed_urls[r["url"]] for r in clicks.collect())
    for limit in (1000, 0):
        assert joins.join_lookup(clicks, _lookup(spark), max_broadcast_rows=limit).count() == want


def test_fits_reads_at_most_one_row_more(spark):
    df = spark.range(10)
    assert joins.fits(df, 10)
    assert not joins.fits(df, 9)


def test_counts_and_totals(spark):
    clicks = records.distinct_records(_clicks(spark))
    per_url = {r["url"]: r["count"] for r in windows.count_by_key(clicks).collect()}
    assert sum(per_url.values()) == 120
    assert per_url["/home"] != per_url["/Home"]
    assert windows.count_total(clicks).first()["total"] == 120
    totals = windows.sliding_totals(clicks).collect()
    assert sum(r["total"] for r in totals) == 240


def test_daily_counts_use_utc_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = windows.daily_counts(records.distinct_records(_clicks(spark))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    days = {r["day"] for r in rows}
    assert days == {dt.date(2026, 3, 1), dt.date(2026, 3, 2)}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_json_string_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "u string")
    got = [r["k"] for r in df.select(json_string(F.col("u")).alias("k")).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in texts]


def test_publish_clicks_records(spark):
    # Made-up click log rows, including ones that must not be published.
    rows = [
        ("/a\t\"b\\", dt.datetime(2026, 3, 1, 0, 0, 1, 999999, tzinfo=UTC)),
        ("  padded ", dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)),
        (None, dt.datetime(2026, 3, 1, tzinfo=UTC)),
        ("/x", None),
        ("/dup", dt.datetime(2026, 3, 1, tzinfo=UTC)),
        ("/dup", dt.datetime(2026, 3, 1, tzinfo=UTC)),
    ]
    df = spark.createDataFrame(rows, "url string, clicked_at timestamp")
    out = messages.publish_clicks(df).collect()
    assert len(out) == 4
    first = out[0]
    assert first["key"] == json.dumps("/a\t\"b\\")
    assert json.loads(first["value"]) == {"url": "/a\t\"b\\", "time": 1772323201}
    assert first["value"] == '{"url":' + first["key"] + ',"time":1772323201}'
    assert json.loads(out[1]["value"])["time"] == -1
    assert {(r["topic"], r["header_key"], r["header_value"]) for r in out} == {("clicks", "header_key", "header_value")}


def test_result_messages(spark):
    counts = spark.createDataFrame([("/é\"x", 3)], "url string, count long")
    row = messages.encode_counts(counts).first()
    assert row["key"] == "/é\"x"
    assert json.loads(row["value"]) == {":key": "/é\"x", ":count": 3}
    totals = spark.createDataFrame([(4,), (4,)], "total long")
    rows = messages.encode_totals(totals).collect()
    assert [r["value"] for r in rows] == ['{":total":4}'] * 2
    assert rows[0]["key"] != rows[1]["key"] and len(rows[0]["key"]) == 36


def test_payload_text(spark):
    df = spark.createDataFrame([(b'{"a":1}',), (None,), (b"",), (b"\xff\xfe",)], "v binary")
    got = [r["p"] for r in df.select(payload_text(F.col("v")).alias("p")).collect()]
    assert got == ['{"a":1}', "", "", ""]


def test_lookup_csv_is_read_exactly_as_stored(spark, tmp_path):
    from clicklens.sources import tables

    # A made-up headerless lookup file: a repeat, a trailing space, both Unicode forms.
    path = tmp_path / "urls.csv"
    path.write_text("/url/4\n/url/6\n/url/4\n/cart \n/es/größe\n/es/größe\n", encoding="utf-8")
    got = [r["url"] for r in tables.read_lookup(spark, str(path)).collect()]
    assert got == ["/url/4", "/url/6", "/url/4", "/cart ", "/es/größe", "/es/größe"]


def test_lookup_csv_keeps_quoted_commas_and_rejects_others(spark, tmp_path):
    from clicklens.sources import tables

    # Made-up lookup files.
    quoted, bare = tmp_path / "quoted.csv", tmp_path / "bare.csv"
    quoted.write_text('"/search?q=a,b"\n/home\n')
    bare.write_text("/search?q=a,b\n/home\n")
    assert [r["url"] for r in tables.read_lookup(spark, str(quoted)).collect()] == ["/search?q=a,b", "/home"]
    with pytest.raises(Exception, match="MALFORMED"):
        tables.read_lookup(spark, str(bare)).collect()


def test_text_after_a_json_string_is_not_part_of_it(spark):
    from clicklens.functions.json import plain_json_string

    # Made-up keys: line ends that Java's $ would let pass.
    df = spark.createDataFrame([('"x"',), ('"x"\u2028',), ('"x"\u0085',), ('"x"\n',)], "k string")
    assert [r[0] for r in df.select(plain_json_string(F.col("k"))).collect()] == [True, False, False, False]


def test_published_records_decode_back_to_the_click_log(spark, sf0001):
    import datetime as _dt

    from clicklens.schemas import RECORD
    from clicklens.sources import tables

    log = tables.read_web_clicks(spark, sf0001)
    published = messages.publish_clicks(log).withColumn("offset", F.monotonically_increasing_id())
    as_records = published.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        "offset",
        F.lit(_dt.datetime(2026, 3, 1, tzinfo=UTC)).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.array(F.struct(F.col("header_key").alias("key"), F.col("header_value").cast("binary").alias("value"))).alias(
            "headers"
        ),
    )
    assert as_records.schema.simpleString() == RECORD.simpleString()
    decoded = records.project_clicks(as_records)
    assert decoded.where(~F.col("valid")).count() == 0
    got = Counter((r["url"], r["time"]) for r in decoded.collect())
    want = Counter(
        (r["url"], int(r["clicked_at"].timestamp() // 1))
        for r in log.collect()
        if r["url"] is not None and r["clicked_at"] is not None
    )
    assert got == want


def test_parts_of_the_read_log_do_not_grow_with_it(spark, monkeypatch, tmp_path):
    from clicklens.operators import joins
    from tests.helpers import click_records

    monkeypatch.setattr(joins, "PART_RECORDS", 50)
    click_records(spark, 1000).select("partition", "offset", F.col("timestamp").alias("arrived_at")).write.parquet(f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log")
    timed = joins.with_arrival_clock(click_records(spark, 1000), log.union(log))
    assert timed.rdd.getNumPartitions() == 41
    assert timed.count() == 1000
