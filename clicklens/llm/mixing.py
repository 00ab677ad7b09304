"""Mixing of sources to target weights.

A source's documents are cut into blocks of words. Each source draws a quota
of blocks, every block once before any a second time; a tree of
multivariate-hypergeometric splits deals the quotas to output shards, and
every shard takes its own blocks of each source in a random order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clicklens.llm.shared import store

WORD = r"[^\x20\x09-\x0D]+"
# Groups into which a source's blocks are dealt, so that running sums over a
# large source are taken in parts.
PARTS = 4096
TAKES = "source_no int, slot long, width long, first long, end long, shard int"
# numpy's splits take fewer than 10**9 items.
SPLIT_ITEMS = 500_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Target words of every source: (source, source_no, source_size, target).

    Sources in code-point order, null last, take the weights in turn. A
    target stops at ``repeats`` times its source's size, and the others share
    the rest by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * repeats
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("source_no", number).withColumns({"cap": cap, "weight": weight})
    # In order of cap per weight, a source is capped if its equal share of
    # what the ones before it leave would exceed its cap.
    order = W.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = W.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(everything) * share
    capped = F.col("cap") * F.col("after") <= (F.col("total") - F.col("before")) * F.col("weight")
    sources = sources.withColumns({"before": before, "after": after, "total": total}).withColumn("capped", capped)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(left * F.col("weight") / open_weight)
    return sources.select("source", "source_no", "source_size", target.cast("double").alias("target"))


def draw_blocks(sizes: DataFrame, sources: DataFrame, block_words: int, repeats: int, seed: int) -> DataFrame:
    """The blocks that the mix takes, numbered within their source from 0."""
    docs = sizes.where("size > 0").join(
        sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    )
    # A pass over a source that its target does not reach takes no blocks.
    passes = F.least(F.lit(repeats), F.ceil(F.try_divide("target", "source_size"))).cast("long")
    blocks = docs.where(passes > 0).select(
        "id", "row", "size", "source_no", "target", F.explode(F.sequence(F.lit(1).cast("long"), passes)).alias("copy")
    )
    last = F.ceil(F.col("size") / block_words) - 1
    blocks = blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    words = F.least(F.lit(block_words), F.col("size") - F.col("block") * block_words)
    key = F.xxhash64(F.lit(seed), "row", "block", "copy")
    blocks = blocks.withColumns({"n_words": words, "key": key}).withColumn("part", F.pmod("key", F.lit(PARTS)))

    group = ["source_no", "copy", "part"]
    earlier = W.partitionBy("source_no").orderBy("copy", "part").rowsBetween(W.unboundedPreceding, -1)
    parts = blocks.groupBy(group).agg(F.sum("n_words").alias("words"), F.count("*").alias("blocks"))
    parts = parts.select(
        *group,
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("blocks_before"),
    )
    within = W.partitionBy(*group).orderBy("key", "row", "block")
    blocks = blocks.withColumns(
        {"words_within": F.sum("n_words").over(within.rowsBetween(W.unboundedPreceding, 0)), "nth": F.row_number().over(within)}
    ).join(parts, group)
    middle = F.col("words_before") + F.col("words_within") - F.col("n_words") / 2
    return blocks.where(middle <= F.col("target")).select(
        "id", "row", "source_no", "copy", "block", "n_words", (F.col("blocks_before") + F.col("nth") - 1).alias("drawn")
    )


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Blocks of every source that each shard takes; the shards add up to ``quotas``.

    Each node of the tree deals its blocks to its two halves as a random
    order of them would, so every shard is a fair sample of the whole mix.
    """
    if shards == 1:
        return [quotas]
    left = shards // 2
    unit = int(quotas.sum()) // SPLIT_ITEMS + 1
    items = quotas // unit
    dealt = rng.multivariate_hypergeometric(items, int(items.sum()) * left // shards, method="marginals") * unit
    return split_quotas(dealt, left, rng) + split_quotas(quotas - dealt, shards - left, rng)


def shard_takes(counts: list, dealt: np.ndarray) -> list[tuple]:
    """Which of a source's drawn blocks each shard takes, as TAKES rows.

    Shards take consecutive runs of the drawn order, which is random, so the
    second draw of a block lands in a later shard than the first. A run has a
    row for each slot of ``width`` blocks that it touches, so that blocks
    find their shard by an equality join.
    """
    rows = []
    for i, (source_no, blocks, _) in enumerate(counts):
        width = -(-blocks // len(dealt))
        ends = np.cumsum(dealt[:, i])
        for shard, (end, taken) in enumerate(zip(ends.tolist(), dealt[:, i].tolist(), strict=True)):
            slots = range((end - taken) // width, (end - 1) // width + 1) if taken else ()
            rows += [(source_no, slot, width, end - taken, end, shard) for slot in slots]
    return rows


def mix_sources(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 256,
    shard_words: int = 10_000_000,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of ``share`` times all words, sources weighing as ``weights``.

    Returns two tables. The mix has one row per drawn block: id, row, source_no,
    copy, block (words ``block * block_words`` on, ``n_words`` of them),
    shard, and position in the shard. The sizes have one row per row of
    ``docs``: id, row, source, size, source_size and target of its source.

    The list of sources has to fit on the driver. Null or empty texts have
    no words and are never drawn; null is a source of its own. Rows of the
    same id are told apart by their content. The same input gives the same
    mix.
    """
    spark = docs.sparkSession
    source, text = docs[source_column], docs[text_column]
    sizes = store(
        docs.select(
            docs[id_column].alias("id"),
            F.xxhash64(docs[id_column], source, text).alias("row"),
            source.alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    sources = store(source_targets(sizes, weights, share, repeats), "mix-sources")
    blocks = store(draw_blocks(sizes, sources, block_words, repeats, seed), "mix-blocks")

    counts = blocks.groupBy("source_no").agg(F.count("*"), F.sum("n_words")).orderBy("source_no").collect()
    shards = 1 + sum(words for _, _, words in counts) // shard_words
    dealt = split_quotas(np.array([n for _, n, _ in counts], np.int64), shards, np.random.default_rng(seed))
    takes = spark.createDataFrame(shard_takes(counts, np.array(dealt)), TAKES)
    span = F.col("source_no").alias("of"), F.col("slot").alias("at"), "width", "first", "end", "shard"
    widths = takes.groupBy("source_no").agg(F.first("width").alias("width"))
    placed = blocks.join(widths, "source_no").withColumn("slot", F.floor(F.col("drawn") / F.col("width")))
    inside = (F.col("drawn") >= F.col("first")) & (F.col("drawn") < F.col("end"))
    here = (F.col("source_no") == F.col("of")) & (F.col("slot") == F.col("at"))
    mix = placed.drop("width").join(takes.select(*span).drop("width"), here & inside)
    order = W.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 1), "row", "copy", "block"), "row", "copy", "block")
    mix = mix.drop("drawn", "slot", "of", "at", "first", "end").withColumn("position", F.row_number().over(order))
    named = sources.drop("source_no").withColumnRenamed("source", "name")
    return mix, sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def mixed_texts(mix: DataFrame, docs: DataFrame, id_column: str, text_column: str, block_words: int = 256) -> DataFrame:
    """The text of every block of a mix, white space between its words kept.

    ``docs`` are the documents that the mix was drawn from, by distinct ids.
    Returns (shard, position, id, copy, block, n_words, text).
    """
    space = r"[\x20\x09-\x0D]*+"
    cut = F.regexp_extract_all(docs[text_column], F.lit(f"(?:{space}{WORD}+){{1,{block_words}}}+"), F.lit(0))
    blocks = docs.select(docs[id_column].alias("id"), F.posexplode(cut).alias("block", "text"))
    columns = ["shard", "position", "id", "copy", "block", "n_words", "text"]
    return mix.join(blocks.withColumn("block", F.col("block").cast("long")), ["id", "block"]).select(columns)
