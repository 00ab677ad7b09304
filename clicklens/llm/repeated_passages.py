"""Removal of passages that repeat within or across documents.

Every run of ``width`` consecutive words is a window. Rabin-Karp hashes of
all windows are dealt over the cluster and counted; windows that start more
than once merge into maximal intervals, which are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shared import blocks_of, document_blocks, frugal, give_back, open_block
from clicklens.llm.words import Lookup, Words, among, split_words, window_hashes, window_starts, word_hashes

# Words whose windows are hashed at once, which bounds the memory of a task.
HASHED_WORDS = 200_000
# Text in a block. A task holds the hashes of all windows of one block.
BLOCK_BYTES = 8 * 1024 * 1024


def text_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window that lies within one text, hashed a run of texts at a time."""
    known = word_hashes(words.vocabulary)
    starts, hashes, passed = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for part in words.parts(HASHED_WORDS):
        inside = window_starts(part.bounds, width)
        if len(inside):
            starts.append(inside + passed)
            hashes.append(window_hashes(known[part.codes], width)[inside])
        passed += len(part.codes)
    return np.concatenate(starts), np.concatenate(hashes)


def window_counts(blocks: DataFrame, width: int, ranges: int) -> DataFrame:
    """Distinct window hashes of each block, dealt by hash range.

    Returns (range, block, hashes, repeated): sorted 64-bit hashes, and a
    byte per hash that tells whether it occurs more than once in the block.
    """
    # The highest hash of each range but the last.
    edges = np.array([(2**64 * i) // ranges - 1 for i in range(1, ranges)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, documents in blocks_of(batches):
            hashes = text_windows(split_words(documents["text"]), width)[1]
            distinct, counts = np.unique(hashes, return_counts=True)
            cuts = np.concatenate([[0], np.searchsorted(distinct, edges, side="right"), [len(distinct)]])
            rows = [
                (i, block, distinct[a:b].tobytes(), (counts[a:b] > 1).tobytes())
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                if b > a
            ]
            if rows:
                columns = [pa.array(column) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["range", "block", "hashes", "repeated"])

    return blocks.mapInArrow(frugal(count), "range long, block long, hashes binary, repeated binary")


def repeated_windows(group: pa.Table) -> pa.Table:
    """The hashes of one range that occur more than once, for each block that has them."""
    parts = [np.frombuffer(h, np.uint64) for h in group["hashes"].to_pylist()]
    flags = [np.frombuffer(r, bool) for r in group["repeated"].to_pylist()]
    ordered = np.sort(np.concatenate(parts))
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    del ordered
    # One look-up table serves all blocks, so the work grows with the hashes alone.
    lookup = Lookup(shared)
    found = [part[flag | lookup.has(part)] for part, flag in zip(parts, flags, strict=True)]
    keep = [i for i, hashes in enumerate(found) if len(hashes)]
    return pa.table(
        {
            "block": group["block"].take(pa.array(keep, pa.int64())),
            "hashes": pa.array([found[i].tobytes() for i in keep], pa.binary()),
        }
    )


def covered_words(words: Words, repeated: np.ndarray, width: int) -> np.ndarray:
    """Marks every word that lies in a window whose hash is in ``repeated``."""
    starts, hashes = text_windows(words, width)
    hits = starts[among(hashes, repeated)]
    edges = np.zeros(len(words.codes) + 1, np.int8)
    # Windows start at different words, so each edge is met once from either side.
    edges[hits] += 1
    edges[hits + width] -= 1
    return np.cumsum(edges, dtype=np.int32)[:-1] > 0


def without_repeated_passages(
    docs: DataFrame, text_column: str, width: int = 35, keep_layout: bool = False
) -> DataFrame:
    """Cut every word covered by a window that starts anywhere else too.

    ``docs`` keeps its columns; the text becomes its kept words joined by
    single spaces (with ``keep_layout``, a text that loses nothing stays as it
    is), and n_words and n_removed are added (replacing columns of those
    names). Windows are judged on the input, so all copies of a
    repeated passage go, the first included. Null texts have no words and
    become empty; texts shorter than a window stay whole. Windows are equal
    when their 64-bit hashes are; among n windows about n * n / 2**65 pairs
    collide by chance.
    """
    others = [c for c in docs.columns if c not in (text_column, "n_words", "n_removed", "text")]
    packed = docs.select(docs[text_column].alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("others"))
    blocks = document_blocks(packed, "passage-blocks", BLOCK_BYTES)
    counts = window_counts(blocks, width, max(1, blocks.count()))
    repeats = counts.groupBy("range").applyInArrow(repeated_windows, "block long, hashes binary")
    out = packed.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        give_back()
        documents = open_block(block["documents"][0].as_py())
        words = split_words(documents["text"])
        parts = [np.frombuffer(h, np.uint64) for h in found["hashes"].to_pylist()]
        gone = covered_words(words, np.concatenate([np.zeros(0, np.uint64), *parts]), width)
        before = np.concatenate([[0], np.cumsum(~gone)])[words.bounds]
        kept = pa.ListArray.from_arrays(
            pa.array(before, pa.int32()), words.vocabulary.take(pa.array(words.codes[~gone]))
        )
        n_words = np.diff(words.bounds)
        text = pc.binary_join(kept, " ")
        if keep_layout:
            text = pc.if_else(pa.array(n_words == np.diff(before)), documents["text"].combine_chunks(), text)
        return pa.table(
            {
                "text": text,
                "others": documents["others"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_words - np.diff(before), pa.int64()),
            }
        )

    cleaned = blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(cut, out.schema)
    kept = [F.col("text").alias(c) if c == text_column else F.col(f"others.`{c}`") for c in docs.columns if c == text_column or c in others]
    return cleaned.select(*kept, "n_words", "n_removed")
