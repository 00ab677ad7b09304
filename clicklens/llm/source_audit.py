"""How far the sources of each language differ in their terms.

A first pass counts exactly in how many documents each term occurs and keeps
the frequent ones. Their minimal perfect hashes, in shards, travel to all
tasks together with the terms themselves, which are compared at every look-up.
A second pass then counts each source's terms in dense slots, without a
shuffle of the rare terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clicklens.llm.perfect_hash import PerfectHash
from clicklens.llm.shared import bound_batches, store
from clicklens.llm.words import Words, split_words, word_hashes

# Terms in one perfect hash, and bytes of hashes and terms that tasks hold at
# once; a larger vocabulary is counted in more passes over the documents.
SHARD_TERMS = 1 << 16
PASS_BYTES = 32 * 1024 * 1024
# Slots that a task fills before it hands on its counts.
SLOTS = 1 << 22
# Shares (of sources by terms) that are compared in one group, and its sources.
CELLS = 1 << 21
BAND = 256
SCALE = 1_000_000_000

# A-Z become lower-case; a-z and the bytes of characters beyond ASCII stay; the rest parts terms.
TERM_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20 for byte in range(256)
)


def split_terms(texts: pa.Array) -> Words:
    """The terms of every text."""
    _, offsets, data = texts.buffers()
    changed = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    return split_words(pa.StringArray.from_buffers(len(texts), offsets, changed, None, 0, texts.offset))


def document_frequencies(rows: DataFrame) -> DataFrame:
    """In how many texts of a language each term occurs: (lang, term, documents)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_terms(batch["text"])
            size = max(1, len(words.vocabulary))
            once = np.unique(words.text_numbers() * size + words.codes)
            langs = batch["lang"].dictionary_encode()
            keys = langs.indices.to_numpy()[once // size].astype(np.int64) * size + once % size
            keys, documents = np.unique(keys, return_counts=True)
            columns = [langs.dictionary.take(pa.array(keys // size)), words.vocabulary.take(pa.array(keys % size)), pa.array(documents)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents"])

    found = bound_batches(rows.select("lang", "text")).mapInArrow(count, "lang string, term string, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def hash_shards(kept: DataFrame) -> DataFrame:
    """Perfect hashes of the kept terms: (lang, shard, shards, terms), the terms in the order of their slots."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("hash", pa.array(word_hashes(batch["term"]).view(np.int64)))

    def build(rows: pa.Table) -> pa.Table:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(PerfectHash(hashes).slots(hashes))
        terms = pa.array([rows["term"].take(pa.array(order)).to_pylist()], pa.list_(pa.string()))
        return pa.table({name: rows[name].slice(0, 1) for name in ("lang", "shard", "shards")} | {"terms": terms})

    sizes = kept.groupBy("lang").agg(F.floor(F.count("*") / SHARD_TERMS + 1).alias("shards"))
    rows = kept.join(sizes, "lang").select("lang", "term", "shards").mapInArrow(number, "lang string, term string, shards long, hash long")
    shards = rows.withColumn("shard", F.pmod("hash", "shards")).groupBy("lang", "shard")
    return shards.applyInArrow(build, "lang string, shard long, shards long, terms array<string>")


class Vocabulary:
    """The kept terms of one language that a pass counts, each with a slot."""

    def __init__(self, shards: list[tuple[int, int, list[str]]]):
        self.hashes, self.starts, size = {}, {}, 0
        for shard, self.shards, terms in shards:
            self.hashes[shard] = PerfectHash(word_hashes(pa.array(terms, pa.string())))
            self.starts[shard] = size
            size += len(terms)
        self.terms = pa.array([term for _, _, terms in shards for term in terms], pa.string())

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of every term, -1 for one that is not kept."""
        found = np.full(len(terms), -1, np.int64)
        owners = hashes.view(np.int64) % self.shards
        for shard, table in self.hashes.items():
            mine = np.flatnonzero(owners == shard)
            slots = table.slots(hashes[mine])
            mine, slots = mine[slots >= 0], slots[slots >= 0] + self.starts[shard]
            same = pc.equal(terms.take(pa.array(mine)), self.terms.take(pa.array(slots))).to_numpy(zero_copy_only=False)
            found[mine[same]] = slots[same]
        return found


def count_kept(rows: DataFrame, shards: list) -> DataFrame:
    """Occurrences of the terms of ``shards`` in each source: (lang, source, term, n), in parts to be summed."""
    shared = rows.sparkSession.sparkContext.broadcast([(r["lang"], r["shard"], r["shards"], r["terms"]) for r in shards])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {lang: Vocabulary([s[1:] for s in shared.value if s[0] == lang]) for lang in {s[0] for s in shared.value}}
        slots: dict[tuple[str, str], np.ndarray] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in slots.items():
                used = np.flatnonzero(counts)
                columns = [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string())]
                columns += [known[lang].terms.take(pa.array(used)), pa.array(counts[used])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n"])
            slots.clear()

        for batch in batches:
            words = split_terms(batch["text"])
            size = max(1, len(words.vocabulary))
            hashes = word_hashes(words.vocabulary)
            groups: dict[tuple[str, str], int] = {}
            of_text = [groups.setdefault(group, len(groups)) for group in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)]
            keys = np.array(of_text, np.int64)[words.text_numbers()] * size + words.codes
            keys, n = np.unique(keys, return_counts=True)
            edges = np.searchsorted(keys, np.arange(len(groups) + 1) * size)
            for group, begin, end in zip(groups, edges[:-1], edges[1:], strict=True):
                if group[0] in known:
                    vocabulary, codes = known[group[0]], keys[begin:end] % size
                    found = vocabulary.slots(words.vocabulary.take(pa.array(codes)), hashes[codes])
                    if group not in slots:
                        slots[group] = np.zeros(len(vocabulary.terms), np.int64)
                    slots[group][found[found >= 0]] += n[begin:end][found >= 0]
            if sum(map(len, slots.values())) > SLOTS:
                yield from hand_on()
        yield from hand_on()

    return bound_batches(rows).mapInArrow(count, "lang string, source string, term string, n long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals), exact for totals below 2**63 / 1000."""
    share, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return 1 + share


def compare_sources(cells: pa.Table, sources: pa.Table, places: int) -> pa.Table:
    """Divergences within one part of a language's terms: (lang, source, part, item, value).

    ``cells`` has the counts of the part's terms in every source, ``sources``
    all sources of the language with their totals. Only the sources marked
    ``mine`` are compared with all. Pairs are to be summed over the parts; of
    terms, the first ``places`` of each source are returned.
    """
    names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    order = pc.sort_indices(terms.dictionary).to_numpy()
    rank = np.argsort(order)
    counts = np.zeros((len(names), len(order)), np.int64)
    counts[pc.index_in(cells["source"], names).to_numpy(), rank[terms.indices.to_numpy()]] = cells["n"].to_numpy()
    # Languages without kept terms have no totals, and no columns here either.
    found = shares(counts + 5, np.maximum(totals, 1)[:, None])
    whole = shares(counts.sum(axis=0) + 5, np.full(len(order), max(1, sources["lang_total"][0].as_py())))
    out: list[tuple[pa.Array, str, pa.Array, np.ndarray]] = []
    for i in np.flatnonzero(sources["mine"].to_numpy(zero_copy_only=False)).tolist():
        others = np.flatnonzero(np.arange(len(names)) != i)
        apart = np.abs(found - found[i]).sum(axis=1)[others]
        above = np.where(counts[i] > 0, found[i] - whole, 0)
        first = np.argsort(-above, kind="stable")[:places]
        first = first[above[first] > 0]
        out.append((names[i], "pair", names.take(pa.array(others)), apart))
        out.append((names[i], "term", terms.dictionary.take(pa.array(order[first])), above[first]))
    sizes = [len(values) for *_, values in out]
    return pa.table(
        {
            "lang": pa.array([sources["lang"][0].as_py()] * sum(sizes), pa.string()),
            "source": pa.array(np.repeat([name.as_py() for name, *_ in out], sizes), pa.string()),
            "part": pa.array(np.repeat([part for _, part, *_ in out], sizes), pa.string()),
            "item": pa.chunked_array([items for _, _, items, _ in out], pa.string()),
            "value": pa.array(np.concatenate([values for *_, values in out]), pa.int64()),
        }
    )


def audit_sources(
    docs: DataFrame, text_column: str, lang_column: str, source_column: str, min_documents: int = 30, places: int = 50
) -> DataFrame:
    """Compare the term shares of all sources of a language with each other and with the language.

    A term is a run of letters A-Z, taken as lower-case, and characters
    beyond ASCII. Each language keeps the terms of at least ``min_documents``
    of its documents. A term's share is 1 + floor(10**9 * (count + 5) / (N +
    5 * V)): V terms are kept, with N occurrences.

    Returns (lang, source, part, item, value, rank). Part ``pair`` has every
    other source of the language, and the absolute differences of all shares
    added up, 0 where no term is kept. Part ``term`` has the first ``places``
    terms of the source whose share is above the language's, and by how much.
    Ranks go from 1 by falling value, ties by the item's bytes. Null texts,
    languages and sources count as empty strings; repeated rows count each
    time.
    """
    rows = docs.select(
        *[F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))]
    )
    kept = store(document_frequencies(rows).where(F.col("documents") >= min_documents), "kept-terms")
    shards = store(hash_shards(kept), "term-hashes")
    size = shards.agg(F.sum(F.expr("aggregate(terms, 0L, (s, t) -> s + octet_length(t) + 8)"))).head()[0] or 0
    passes = size // PASS_BYTES + 1
    turn = F.pmod(F.xxhash64("lang", "shard"), F.lit(passes))
    counted = reduce(DataFrame.union, (count_kept(rows, shards.where(turn == i).collect()) for i in range(passes)))
    counts = store(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")

    # Every source of a language with N + 5 * V, its own and the language's.
    totals = rows.select("lang", "source", F.lit(0).cast("long").alias("n")).union(counts.select("lang", "source", "n"))
    sources = totals.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = sources.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count("*").alias("sources")).join(vocabulary, "lang", "left")
    langs = langs.fillna(0, ["terms"]).withColumns(
        {"parts": F.expr(f"sources * terms div {CELLS} + 1"), "bands": F.expr(f"sources div {BAND} + 1")}
    )
    langs = store(langs, "languages")
    sides = store(sources.join(langs, "lang"), "sources").select(
        "lang",
        "source",
        (F.col("n") + 5 * F.col("terms")).alias("total"),
        (F.col("lang_n") + 5 * F.col("terms")).alias("lang_total"),
        F.pmod(F.xxhash64("source"), "bands").alias("own"),
        "parts",
        F.explode(F.expr("sequence(0L, bands - 1)")).alias("band"),
    )
    sides = sides.withColumn("piece", F.explode(F.expr("sequence(0L, parts - 1)"))).withColumn("mine", F.expr("own = band"))
    cells = counts.join(langs.select("lang", "parts", "bands"), "lang").select(
        "lang", "source", "term", "n", F.pmod(F.xxhash64("term"), "parts").alias("piece"), F.explode(F.expr("sequence(0L, bands - 1)")).alias("band")
    )
    group = ["lang", "piece", "band"]

    def compare(cells: pa.Table, sources: pa.Table) -> pa.Table:
        return compare_sources(cells, sources, places)

    schema = "lang string, source string, part string, item string, value long"
    parts = cells.groupBy(*group).cogroup(sides.drop("own", "parts").groupBy(*group)).applyInArrow(compare, schema)
    found = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= places))
