"""Jaccard join of texts on word shingles by chosen paths.

A text is the set of its runs of five words. Each set descends a tree of
buckets: at every level it enters the buckets of a few sampled shingles, so
sets that share most shingles meet in one with high probability. Buckets
small enough are compared by brute force on short sketches, larger ones are
split again, and several runs bring the recall to its target. Sketches only
propose groups; inside each group all similarities are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.llm.shared import bound_batches, frugal, store
from clicklens.llm.vector_links import smallest_reached
from clicklens.llm.words import mix, split_words, window_hashes, word_hashes

# A set enters this many buckets of each split on average. A pair with
# similarity 0.8 shares 8/9 of its shingles and parts with probability
# exp(-4 * 8/9) = 0.03 at a split, so RUNS runs miss it once in 30,000 times.
CHOICES = 4
RUNS = 3
# Larger buckets are split, up to this many times.
BUCKET = 5000
LEVELS = 3
# Sets compared with each other in one task.
SIDE = 500
SKETCH = 128


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``width`` lower-case words.

    A shorter text has one shingle, all its words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words.vocabulary)[words.codes]
    every = window_hashes(hashes, width)
    sets = []
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        size = min(width, end - begin)
        found = every[begin : end - width + 1] if size == width else window_hashes(hashes[begin:end], size) if size else every[:0]
        ordered = np.sort(found)
        sets.append(ordered[np.diff(ordered, prepend=~ordered[:1]) != 0])
    return sets


def sketch(shingles: np.ndarray) -> bytes:
    """One byte of the smallest hash in each of SKETCH equal ranges, 0 for an empty one."""
    ranges = (shingles // np.uint64(2**64 // SKETCH)).astype(np.int64)
    first = np.diff(ranges, prepend=-1) != 0
    out = np.zeros(SKETCH, np.uint8)
    out[ranges[first]] = mix(shingles[first]) % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def choices(shingles: np.ndarray) -> list[list[int]]:
    """The shingles that lead a set down, for each run and level."""
    limit = min(1.0, CHOICES / len(shingles)) * 2.0**64
    drawn = (mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2**64)) for i in range(RUNS * LEVELS))
    return [shingles[x.astype(np.float64) <= limit].view(np.int64).tolist() for x in drawn]


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """(id, content, sketch, choices) of every text; content is null where a text has no words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([choices(s) if len(s) else None for s in sets], pa.list_(pa.list_(pa.int64()))),
                ],
                ["id", "content", "sketch", "choices"],
            )

    schema = "id long, content binary, sketch binary, choices array<array<bigint>>"
    return store(bound_batches(texts).mapInArrow(frugal(describe), schema), "shingle-sets")


def descend(sets: DataFrame) -> DataFrame:
    """(bucket, n, id) of every bucket to be compared, n its size.

    A bucket is split while it is large, unless most of the bucket that it
    came from followed: then its sets are much alike and would stay together.
    """
    runs = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")
    open_rows = sets.select("id", runs).select("id", "run", F.col("run").cast("long").alias("bucket"), F.lit(None).cast("long").alias("from"))
    done = None
    for level in range(LEVELS):
        token = F.explode(F.element_at("choices", F.col("run") * LEVELS + level + 1)).alias("token")
        rows = open_rows.join(sets.select("id", "choices"), "id").select("id", "run", "bucket", "from", token)
        rows = store(rows.select("id", "run", F.xxhash64("bucket", "token").alias("bucket"), "from"), "buckets")
        members = rows.groupBy("run", "bucket").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"), F.max("from").alias("from")
        )
        split = F.col("n") > BUCKET
        if level:
            split &= F.col("n") < F.col("from") / 2
        if level == LEVELS - 1:
            split = F.lit(False)
        # Buckets of the same members are compared once. To be split, each run
        # keeps its own: its next choices are another chance to stay together.
        sizes = members.where("n > 1").groupBy("n", "members", split.alias("split"), F.when(split, F.col("run")).alias("run"))
        sizes = sizes.agg(F.min("bucket").alias("bucket")).drop("run")
        found = store(rows.select("id", "run", "bucket").join(store(sizes, "bucket-sizes"), "bucket"), "shared-buckets")
        ready = found.where("not split").select("bucket", "n", "id")
        done = ready if done is None else done.union(ready)
        open_rows = found.where("split").select("id", "run", "bucket", F.col("n").alias("from"))
        if open_rows.isEmpty():
            break
    return done


def deal(rows: DataFrame, group: str, size: Column) -> DataFrame:
    """Deal the members of each group to squares of at most about SIDE by SIDE.

    Members are dealt to ``parts`` sides; square (i, j) gets sides i and j.
    Adds square (i, j packed in one number) and side (0 for i, 1 for j).
    """
    parts = F.ceil(size / SIDE).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("mine", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    square = F.least("mine", "other").cast("long") * F.col("parts") + F.greatest("mine", "other")
    rows = rows.withColumns({"square": square, "side": (F.col("mine") > F.col("other")).cast("int")})
    return rows.drop("parts", "mine", "other").repartition(group, "square").sortWithinPartitions(group, "square", "side", "id")


def squares(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The rows of each square in turn, from rows sorted by square."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        groups, numbers = batch[group].to_numpy(), batch["square"].to_numpy()
        edges = np.flatnonzero((np.diff(groups) != 0) | (np.diff(numbers) != 0)) + 1
        for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(groups)], strict=True):
            if begin == end:
                continue
            if key != (groups[begin], numbers[begin]) and held:
                yield pa.Table.from_batches(held)
                held = []
            key = groups[begin], numbers[begin]
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def wanted_pairs(sides: np.ndarray) -> np.ndarray:
    """Pairs of a square to compare: across its sides, or all if it has one side (upper half)."""
    if sides.any():
        return (sides[:, None] == 0) & (sides[None, :] == 1)
    return np.triu(np.ones((len(sides),) * 2, bool), 1)


def alike_sketches(sketches: np.ndarray) -> np.ndarray:
    """Pairs whose sketches agree as often as sets of similarity 0.8 do, but for once in a million times."""
    same = np.zeros((len(sketches),) * 2, np.int32)
    either = np.zeros_like(same)
    for column in sketches.T:
        filled = column > 0
        same += (column[:, None] == column[None, :]) & filled[:, None]
        either += filled[:, None] | filled[None, :]
    return (same > 0) & (same >= 0.8 * either - 2 * np.sqrt(either))


def propose_groups(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets which may be similar."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in squares(batches, "bucket"):
            ids = rows["id"].to_numpy()
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
            x, y = np.nonzero(alike_sketches(sketches) & wanted_pairs(rows["side"].to_numpy()))
            reach = smallest_reached(ids, x, y)
            moved = reach != ids
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(reach[moved])], ["a", "b"])

    dealt = deal(buckets.join(sets.select("id", "sketch"), "id"), "bucket", F.col("n"))
    return bound_batches(dealt).mapInArrow(frugal(propose), "a long, b long").distinct()


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each pair of sets has in common."""
    counts = np.zeros((len(sets),) * 2, np.float32)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[codes] > 1
    columns, codes = np.unique(codes[shared], return_inverse=True)
    owners = owners[shared]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    for start in range(0, len(columns), 4096):
        part = slice(*np.searchsorted(codes, [start, start + 4096]))
        table = np.zeros((len(sets), min(4096, len(columns) - start)), np.float32)
        table[owners[part], codes[part] - start] = 1
        counts += table @ table.T
    return counts


def exact_links(groups: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links inside proposed groups: (id, links, reach), links weighted by the copies of the other set."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in squares(batches, "component"):
            ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            common = shared_counts(sets).astype(np.float64)
            alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common)
            alike &= wanted_pairs(rows["side"].to_numpy())
            links = alike @ copies + copies @ alike
            linked = links > 0
            if linked.any():
                reach = smallest_reached(ids, *np.nonzero(alike))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(links[linked]), pa.array(reach[linked])], ["id", "links", "reach"]
                )

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array([s.tobytes() for s in shingle_sets(batch["text"], width)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", shingles)

    schema = "id long, component long, size long, copies long, shingles binary"
    dealt = deal(bound_batches(groups).mapInArrow(frugal(attach), schema), "component", F.col("size"))
    return store(dealt.mapInArrow(frugal(compare), "id long, links long, reach long"), "text-links")


def link_texts(docs: DataFrame, id_column: str, text_column: str, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Link texts whose sets of word shingles have a Jaccard similarity of at least ``similarity`` (0.8 or more).

    Returns one row per row of ``docs``: (id, class_id, n_links,
    component_id, kept). Texts of one set form a class, named by its smallest
    id. ``n_links`` counts all other texts linked directly, copies included;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    that text. Letter case and white space do not count. Null texts and texts
    without words have no links. Ids must be distinct whole numbers.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    sets = describe_sets(texts, width)
    classes = sets.where("content is not null").groupBy("content").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    classes = store(classes, "text-classes")
    distinct = sets.join(classes.select(F.col("class_id").alias("id"), "copies"), "id")
    proposed = connected_components(propose_groups(descend(distinct), distinct))
    sizes = proposed.groupBy("component").agg(F.count("*").alias("size"))
    groups = proposed.withColumnRenamed("node", "id").join(sizes, "component").join(distinct.select("id", "copies"), "id")
    links = exact_links(
        texts.join(store(groups, "text-groups"), "id").select("id", "component", "size", "copies", "text"), width, similarity
    )
    components = connected_components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    found = classes.join(links.groupBy(F.col("id").alias("class_id")).agg(F.sum("links").alias("links")), "class_id", "left")
    found = found.join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
    # Stored, so that the join below can split the rows of a text with very many copies.
    found = store(found, "text-components")
    rows = sets.select("id", "content").join(found, "content", "left")
    component = F.coalesce("component", "class_id", "id")
    return rows.select(
        "id",
        F.coalesce("class_id", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
