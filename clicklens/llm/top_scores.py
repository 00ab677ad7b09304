"""Exact search for the vectors of highest inner product, by no-random-access aggregation.

Candidates are dealt to strips. A strip keeps one list per component, sorted
by value. For a band of queries the lists are read from both ends, a run at a
time. What has been read bounds every score from below and above; reading
stops when all but a few candidates can no longer reach a query's best, and
only those few are read to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clicklens.llm.shared import bound_batches, store

# Components in the lists of a strip, and in a band of queries.
STRIP_VALUES = 512 * 1024
BAND_VALUES = 32 * 1024
# Shares of a list that are read from each end before the bounds are compared.
DEPTHS = (0.25, 0.375, 0.4375)
# Reading stops once this share of the candidates is left.
FEW = 0.02


def whole_rows(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of floor(1024 * x), padded with zeros to ``width``."""
    vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = np.floor(1024 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return rows


class Lists:
    """The sorted component lists of a strip, read from both ends."""

    def __init__(self, order: np.ndarray, values: np.ndarray):
        self.order, self.values = order, values
        size, width = values.shape
        self.depth = 0
        # Bounds of every component of every candidate; they meet where it has been read.
        self.low = np.broadcast_to(values[:1], (size, width)).copy()
        self.high = np.broadcast_to(values[-1:], (size, width)).copy()

    def read_to(self, depth: int) -> None:
        """Read the next run of each list from either end, down to ``depth`` entries."""
        size, columns = len(self.values), np.arange(self.values.shape[1])
        for run in (slice(self.depth, depth), slice(size - depth, size - self.depth)):
            self.low[self.order[run], columns] = self.high[self.order[run], columns] = self.values[run]
        rest = self.order[depth : size - depth]
        if depth and len(rest):
            self.low[rest, columns], self.high[rest, columns] = self.values[depth - 1], self.values[size - depth]
        self.depth = depth

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each (query, candidate) can have."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def best_of_strip(
    ids: np.ndarray, lists: Lists, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every query in one strip: query and candidate numbers, and scores."""
    size = len(ids)
    own = query_ids[:, None] == ids[None, :]
    open_pairs = ~own
    for share in DEPTHS:
        lists.read_to(max(lists.depth, int(size * share)))
        low, high = lists.bounds(queries)
        low[own] = -np.inf
        if size > k:
            # Outsiders are those that can't reach the k-th best score that is certain.
            certain = np.partition(low, size - k, axis=1)[:, size - k]
            open_pairs &= high >= certain[:, None]
        if np.count_nonzero(open_pairs) <= FEW * open_pairs.size:
            break
    lists.read_to((size + 1) // 2)
    query, candidate = np.nonzero(open_pairs)
    scores = np.empty(len(query))
    for start in range(0, len(query), 1 << 15):
        part = slice(start, start + (1 << 15))
        scores[part] = np.einsum("ij,ij->i", queries[query[part]], lists.low[candidate[part]])
    order = np.lexsort((ids[candidate], -scores, query))
    query, candidate, scores = query[order], candidate[order], scores[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return query[best], candidate[best], scores[best]


def sorted_lists(vectors: DataFrame, width: int) -> DataFrame:
    """One row per strip of (strip, id, vector): (strip, ids, order, values), each list sorted."""

    def build(rows: pa.Table) -> pa.Table:
        values = whole_rows(rows["vector"], width)
        order = np.argsort(values, axis=0, kind="stable").astype(np.int32)
        values = np.take_along_axis(values, order, axis=0)
        ids = rows["id"].to_numpy()
        return pa.table(
            {
                "strip": rows["strip"].slice(0, 1),
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "order": pa.array([order.tobytes()], pa.binary()),
                "values": pa.array([values.tobytes()], pa.binary()),
            }
        )

    return vectors.groupBy("strip").applyInArrow(build, "strip long, ids binary, order binary, values binary")


def query_bands(vectors: DataFrame, width: int) -> DataFrame:
    """One row per band of (band, id, vector): (band, query_ids, queries)."""

    def build(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "band": rows["band"].slice(0, 1),
                "query_ids": pa.array([rows["id"].to_numpy().tobytes()], pa.binary()),
                "queries": pa.array([whole_rows(rows["vector"], width).tobytes()], pa.binary()),
            }
        )

    return vectors.groupBy("band").applyInArrow(build, "band long, query_ids binary, queries binary")


def top_scores(vectors: DataFrame, id_column: str, vector_column: str, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors of highest inner product for every row where ``queries`` holds.

    Components count as floor(1024 * x), so scores are whole numbers; they
    are exact up to 2**53. Returns (query_id, rank, vec_id, score), ranks from
    1, ties to the smaller id. A query never finds its own id. Vectors that
    are null or hold null or non-finite components take no part; shorter ones
    count as padded with zeros. Repeated rows are candidates of their own, but
    ids should be distinct: rows of one id share a strip.
    """
    usable = F.forall(vectors[vector_column], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).select(
        vectors[id_column].cast("long").alias("id"),
        vectors[vector_column].cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asked"),
    )
    count, asked, width = rows.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector"))).head()
    width = max(1, width or 0)
    strips = count * width // STRIP_VALUES + 1
    bands = asked * width // BAND_VALUES + 1

    def deal(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts))

    lists = store(sorted_lists(rows.select(deal(strips).alias("strip"), "id", "vector"), width), "sorted-lists")
    asking = store(query_bands(rows.where("asked").select(deal(bands).alias("band"), "id", "vector"), width), "query-bands")
    # Every band meets every strip once, each pair in a cell of its own.
    cells = strips * bands
    lists = lists.withColumn("band", F.expr(f"explode(sequence(0L, {bands - 1}L))")).repartition(cells, "strip", "band")
    asking = asking.withColumn("strip", F.expr(f"explode(sequence(0L, {strips - 1}L))")).repartition(cells, "strip", "band")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                order = np.frombuffer(row["order"], np.int32).reshape(len(ids), width)
                values = np.frombuffer(row["values"]).reshape(len(ids), width)
                wanted = np.frombuffer(row["queries"]).reshape(len(query_ids), width)
                query, candidate, scores = best_of_strip(ids, Lists(order, values), query_ids, wanted, k)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": query_ids[query], "vec_id": ids[candidate], "score": scores.clip(-(2.0**63), 2.0**63 - 1024).astype(np.int64)}
                )

    both = bound_batches(lists.join(asking, ["strip", "band"]))
    found = both.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
