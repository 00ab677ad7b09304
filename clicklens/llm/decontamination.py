"""Detection of benchmark items in documents by greedy string tiling.

Runs of ``min_match`` words that a document shares with an item are seeds.
The longest common run is marked, then the next longest among the words that
are still free, and so on; the share of an item's words under such tiles is
its coverage. Tiles may come in any order, so reordered passages count too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shared import bound_batches, frugal
from clicklens.llm.words import among, split_words, window_hashes, window_starts, word_hashes

# Bytes of benchmark text that tasks hold at once; more text takes more passes.
PASS_BYTES = 16 * 1024 * 1024
SCHEMA = "id {}, item {}, coverage double, tiles int, longest int"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and hashes of the words of every text, without letter case and punctuation."""
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", "")
    filled = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[words.codes]
    bounds = np.concatenate([[0], np.cumsum(filled)])[words.bounds]
    return bounds, word_hashes(plain)[words.codes[filled]]


def windows(bounds: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts = window_starts(bounds, width)
    return starts, window_hashes(hashes, width)[starts] if len(starts) else np.zeros(0, np.uint64)


def free_runs(taken: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Start and length of every run of at least ``width`` words that are not taken."""
    edges = np.flatnonzero(np.concatenate([[True], taken, [True]]))
    lengths = np.diff(edges) - 1
    wide = lengths >= width
    return zip(edges[:-1][wide].tolist(), lengths[wide].tolist(), strict=True)


def common_runs(places: np.ndarray, starts: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(-length, item start, diagonal) of all longest runs of consecutive matches."""
    order = np.lexsort((starts, places - starts))
    diagonals, starts = (places - starts)[order], starts[order]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(diagonals) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(starts))) + width - 1
    return list(zip((-lengths).tolist(), starts[first].tolist(), diagonals[first].tolist(), strict=True))


def tile(places: np.ndarray, starts: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (document start, item start, length) from all shared windows.

    Equal windows of ``width`` words start at ``places`` of the document and
    ``starts`` of the item. The longest common run goes first, ties by
    position, and what earlier tiles left of a run is tried again, until no
    ``width`` free words of the item lie together.
    """
    runs = common_runs(places, starts, width)
    heapq.heapify(runs)
    document = np.zeros(int(places.max()) + width, bool)
    item = np.zeros(int(starts.max()) + width, bool)
    tiles = []
    while runs:
        length, start, diagonal = heapq.heappop(runs)
        here, there = slice(start, start - length), slice(start + diagonal, start + diagonal - length)
        taken = item[here] | document[there]
        if taken.any():
            for begin, size in free_runs(taken, width):
                heapq.heappush(runs, (-size, start + begin, diagonal))
            continue
        tiles.append((start + diagonal, start, -length))
        item[here] = document[there] = True
        if not any(free_runs(item, width)):
            break
    return tiles


class Items:
    """The seeds of a part of the benchmark."""

    def __init__(self, ids: list, texts: list[str | None], width: int):
        self.ids = ids
        bounds, hashes = plain_words(pa.array(texts, pa.string()))
        self.sizes = np.diff(bounds)
        starts, seeds = windows(bounds, hashes, width)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.items = (np.searchsorted(bounds, starts, side="right") - 1)[order]
        self.starts = starts[order] - bounds[self.items]


def tiled_items(items: Items, texts: pa.Array, width: int, min_coverage: float) -> Iterator[tuple]:
    """(text number, item number, coverage, tiles, longest tile) of every contaminated pair."""
    bounds, hashes = plain_words(texts)
    starts, seeds = windows(bounds, hashes, width)
    hits = np.flatnonzero(among(seeds, items.seeds))
    places, first = starts[hits], np.searchsorted(items.seeds, seeds[hits])
    times = np.searchsorted(items.seeds, seeds[hits], side="right") - first
    owners, cuts = np.unique(np.searchsorted(bounds, places, side="right") - 1, return_index=True)
    # One document at a time, so that only its matches are held.
    for owner, a, b in zip(owners.tolist(), cuts, np.append(cuts, len(hits))[1:], strict=True):
        n = times[a:b]
        matches = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
        where = np.repeat(places[a:b] - bounds[owner], n)
        order = np.argsort(items.items[matches], kind="stable")
        numbers, edges = np.unique(items.items[matches[order]], return_index=True)
        for item, part in zip(numbers.tolist(), np.split(order, edges[1:]), strict=True):
            tiles = tile(where[part], items.starts[matches[part]], width)
            coverage = sum(length for _, _, length in tiles) / int(items.sizes[item])
            if coverage >= min_coverage:
                yield owner, item, coverage, len(tiles), max(length for _, _, length in tiles)


def contaminated(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    benchmark: DataFrame,
    item_column: str,
    item_text: str,
    width: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds at least ``min_coverage`` of.

    Returns (id, item, coverage, tiles, longest), one row per pair of rows.
    Letter case and punctuation do not count. Null texts, empty texts and
    texts of fewer than ``width`` words match nothing. A benchmark too large
    for one task's memory is compared in several passes over the documents.
    """
    benchmark = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text"))
    texts = bound_batches(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")))
    schema = SCHEMA.format(texts.schema["id"].dataType.simpleString(), benchmark.schema["item"].dataType.simpleString())
    size = benchmark.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    passes = size // PASS_BYTES + 1

    def compare(part: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([row["item"] for row in rows], [row["text"] for row in rows]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*shared.value, width)
            for batch in batches:
                found = list(tiled_items(items, batch["text"], width, min_coverage))
                if found:
                    owners, numbers, coverage, tiles, longest = zip(*found, strict=True)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": batch["id"].take(pa.array(owners)),
                            "item": pa.array([items.ids[i] for i in numbers]),
                            "coverage": pa.array(coverage, pa.float64()),
                            "tiles": pa.array(tiles, pa.int32()),
                            "longest": pa.array(longest, pa.int32()),
                        }
                    )

        return texts.mapInArrow(frugal(find), schema)

    return reduce(DataFrame.union, map(compare, range(passes)))
