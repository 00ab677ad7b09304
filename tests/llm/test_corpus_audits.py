"""Filter and source audits and exact vector search against DuckDB, odd rows included.

All texts, labels and vectors here are made up for these tests.
"""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm import queries, source_audit, top_scores
from clicklens.llm.perfect_hash import PerfectHash
from tests.helpers import assert_same, duck_rows, spark_rows

QUERIES = {
    "filter_audit": queries.filter_interactions,
    "source_audit": queries.source_divergence,
    "top_scores": queries.nearest_embeddings,
}
DOCUMENTS = "doc_id long, text string, lang string, source string, part string, term string, id long"


def documents():
    """Texts that fail each set of filters, copies, letters beyond ASCII, and sources of one document."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 4))) for _ in range(60)]
    texts = [None, "", " \t\r\n", "A" * 40, "été#ÉTÉ", "one\x0btwo three's", " ".join(words * 400)]
    for i in range(130):
        text = " ".join(rng.choices(words, k=rng.choice([30, 199, 200, 500])))
        text = text.title() if i % 3 == 0 else text
        texts.append(text + " 100%" if i % 4 == 0 else text)
    texts += texts[:20] + [texts[30]] * 30
    langs, sources = ["xx", "xx", "yy", None, ""], ["s1", "s2", "", None, "ß", "s10"]
    rows = [(i, text, rng.choice(langs), rng.choice(sources), "p", "t", 0) for i, text in enumerate(texts)]
    return [*rows, (900, "alone", "zz", "s1", "p", "t", 0), (901, None, "zz", "s2", "p", "t", 0)]


def vectors():
    rng = np.random.default_rng(2)
    found = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    found += [(i, found[7][1]) for i in range(300, 340)]
    odd = [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [-1e-9] * 6, [50.0] * 6]
    return [*found, *((400 + i * 50, vector) for i, vector in enumerate(odd))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("audits"))
    docs = documents()
    labels = [(row[0], i % 3 % 2, None if i % 5 == 0 else int(i % 7 == 0)) for i, row in enumerate(docs) if i % 4]
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(vectors(), "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def compare(spark, folder, name):
    con = duckdb.connect()
    for table in ("documents", "labels", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet/*.parquet')")
    found = QUERIES[name](spark, folder)
    rows = spark_rows(found)
    assert_same(rows, duck_rows(con, queries.duckdb_sql(name), found.columns), name)
    return rows


@pytest.mark.parametrize("name", QUERIES)
def test_audits_of_odd_rows(spark, folder, name):
    assert compare(spark, folder, name)


def test_search_in_several_strips_and_bands(spark, folder, monkeypatch):
    monkeypatch.setattr(top_scores, "STRIP_VALUES", 300)
    monkeypatch.setattr(top_scores, "BAND_VALUES", 12)
    compare(spark, folder, "top_scores")


def test_sources_in_several_shards_passes_and_parts(spark, folder, monkeypatch):
    for name, value in {"SHARD_TERMS": 20, "PASS_BYTES": 300, "SLOTS": 50, "CELLS": 60, "BAND": 2}.items():
        monkeypatch.setattr(source_audit, name, value)
    compare(spark, folder, "source_audit")


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows(spark, folder, name, tmp_path):
    for table in ("documents", "labels", "embeddings"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", QUERIES)
def test_audits_of_stored_tables(spark, sf001, name):
    con = duckdb.connect()
    for table in ("documents", "labels", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    found = QUERIES[name](spark, sf001)
    assert_same(spark_rows(found), duck_rows(con, queries.duckdb_sql(name), found.columns), name)


def test_repeated_rows_leave_one_first_text(spark):
    from clicklens.llm.filter_audit import audit_filters

    rows = [(1, "same text", "s"), (1, "same text", "s"), (None, "same text", "s"), (2, "other", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    first = audit_filters(docs, "doc_id", "text", "source", labels).where("filter_order = 'EABCD' and step = 1").head()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (2, 2, 2, 2)


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_gives_every_key_its_own_slot(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 2**64, size, np.uint64))
    table = PerfectHash(keys)
    assert sorted(table.slots(keys).tolist()) == list(range(len(keys)))
    assert sum(bits.nbytes for bits in table.bits) <= 0.7 * len(keys) + 64
    others = table.slots(keys + np.uint64(1))
    assert others.max(initial=-1) < len(keys)


def test_terms_of_sliced_texts():
    texts = pa.array(["skipped", "It's ÜBER-Größe 42x", None, ""]).fill_null("").slice(1)
    words = source_audit.split_terms(texts)
    terms = [words.vocabulary[code].as_py() for code in words.codes]
    # Only A-Z change case.
    assert terms == ["it", "s", "Über", "größe", "x"]
    assert words.bounds.tolist() == [0, 5, 5, 5]


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 5, 10**15, 3 * 10**14 + 7])
    totals = np.array([10**15] * 4)
    assert source_audit.shares(counts, totals).tolist() == [1 + 10**9 * c // t for c, t in zip(counts.tolist(), totals.tolist(), strict=True)]
