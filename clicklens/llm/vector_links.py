"""Links between near-equal vectors by an epsilon grid order join.

Unit vectors are turned onto their principal axes and sorted by the cells of
a grid on the leading ones, so that near vectors lie near in the sequence.
The sequence is cut into blocks; intervals of blocks are joined recursively,
and pairs of intervals that lie too far apart in any leading axis are
dropped. The vectors of the block pairs that remain are compared exactly.
Vectors of one label and direction are compared once, for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.llm.shared import bound_batches, store

# Leading principal axes that have a grid.
AXES = 6
# Vectors in a block, and blocks or intervals in the next larger interval.
BLOCK = 512
FAN = 8


def unit_rows(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and the rows they come from.

    Vectors that are null, zero, or hold null or non-finite components are left out.
    """
    rows, size = [], 0
    for i, vector in enumerate(values.to_pylist()):
        if vector and None not in vector:
            rows.append((i, vector))
            size = max(size, len(vector))
    found = np.zeros((len(rows), size))
    for k, (_, vector) in enumerate(rows):
        found[k, : len(vector)] = vector
    scale = np.abs(found).max(axis=1, initial=0)
    good = np.isfinite(scale) & (scale > 0)
    found = found[good] / scale[good, None]
    return found / np.linalg.norm(found, axis=1, keepdims=True), np.array([i for i, _ in rows], np.int64)[good]


def principal_axes(vectors: DataFrame) -> np.ndarray | None:
    """Leading eigenvectors of the vectors' second moments, summed over all of them."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            units, _ = unit_rows(batch["vector"])
            if len(units):
                total = units.T @ units if total is None else total + units.T @ units
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total))), "sums": pa.array(total.tolist())})

    rows = vectors.select("vector").mapInArrow(moments, "row long, sums array<double>")
    parts = rows.select("row", F.posexplode("sums").alias("column", "x")).groupBy("row", "column").agg(F.sum("x"))
    cells = parts.collect()
    if not cells:
        return None
    total = np.zeros((max(r for r, _, _ in cells) + 1,) * 2)
    for row, column, x in cells:
        total[row, column] = x
    return np.linalg.eigh(total)[1][:, ::-1][:, :AXES]


def place_vectors(vectors: DataFrame, axes: np.ndarray, distance: float) -> DataFrame:
    """(id, label, content, cells, unit) of every usable vector, content a digest of the unit vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rows = unit_rows(batch["vector"])
            if not len(rows):
                continue
            cells = np.floor(units @ axes[: units.shape[1]] / distance).astype(int)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": taken["id"],
                    "label": taken["label"],
                    "content": pa.array([xxhash.xxh3_128_digest(unit.tobytes()) for unit in units], pa.binary()),
                    "cells": pa.array(cells.tolist(), pa.list_(pa.int32())),
                    "unit": pa.array([unit.tobytes() for unit in units], pa.binary()),
                }
            )

    kind = vectors.schema["label"].dataType.simpleString()
    schema = f"id long, label {kind}, content binary, cells array<int>, unit binary"
    return store(bound_batches(vectors).mapInArrow(place, schema), "grid-cells")


def vector_blocks(placed: DataFrame, axes: np.ndarray) -> DataFrame:
    """Blocks of the grid order: (node, label, ids, copies, units, low, high), low and high per axis."""
    kind = placed.schema["label"].dataType.simpleString()
    parts = max(1, placed.count() // (16 * BLOCK))
    order = ["label", "cells", "id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        for batch in batches:
            labels = batch["label"].to_pylist()
            edges = [0, *(i for i in range(1, len(labels)) if labels[i] != labels[i - 1]), len(labels)]
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                for start in range(begin, end, BLOCK):
                    rows = batch.slice(start, min(BLOCK, end - start))
                    units = np.frombuffer(b"".join(rows["unit"].to_pylist())).reshape(rows.num_rows, -1)
                    turned = units @ axes[: units.shape[1]]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "part": pa.array([part]),
                            "nth": pa.array([nth]),
                            "label": rows["label"].slice(0, 1),
                            "ids": pa.array([rows["id"].to_pylist()]),
                            "copies": pa.array([rows["copies"].to_pylist()]),
                            "units": pa.array([units.tobytes()], pa.binary()),
                            "low": pa.array([turned.min(axis=0).tolist()]),
                            "high": pa.array([turned.max(axis=0).tolist()]),
                        }
                    )
                    nth += 1

    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = f"part long, nth long, label {kind}, ids array<long>, copies array<long>, units binary, low array<double>, high array<double>"
    blocks = store(ordered.mapInArrow(cut, schema), "grid-blocks")
    # Number the blocks along the whole sequence.
    counts = sorted(blocks.groupBy("part").count().collect())
    offsets = np.cumsum([0, *(n for _, n in counts)]).tolist()
    rows = [(part, offset) for (part, _), offset in zip(counts, offsets, strict=False)]
    starts = blocks.sparkSession.createDataFrame(rows, "part long, offset long")
    return store(blocks.join(starts, "part").withColumn("node", F.col("offset") + F.col("nth")).drop("part", "nth", "offset"), "grid-order")


def near_blocks(blocks: DataFrame, distance: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks of one label that may hold vectors within ``distance``."""
    levels = [blocks.select("node", "label", "low", "high")]
    while levels[-1].agg(F.max("node")).head()[0]:
        below = levels[-1]
        extremes = [
            F.array(*(f(F.element_at(c, i + 1)) for i in range(AXES))).alias(c) for f, c in ((F.min, "low"), (F.max, "high"))
        ]
        levels.append(store(below.groupBy(F.floor(F.col("node") / FAN).alias("node"), "label").agg(*extremes), "intervals"))
    pairs = levels[-1].select("label", F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels[:-1]):
        sides = []
        for x in "ab":
            up = F.floor(F.col("node") / FAN)
            sides.append(level.select("label", up.alias(x), F.struct("node", "low", "high").alias(f"{x}_box")))
        split = pairs.join(sides[0], ["label", "a"]).join(sides[1], ["label", "b"])
        gaps = [
            F.greatest(
                F.lit(0.0), F.col("a_box.low")[i] - F.col("b_box.high")[i], F.col("b_box.low")[i] - F.col("a_box.high")[i]
            )
            for i in range(AXES)
        ]
        apart = reduce(lambda x, y: x + y, [gap * gap for gap in gaps])
        near = split.where("a_box.node <= b_box.node").where(apart <= distance * distance)
        pairs = store(near.select("label", F.col("a_box.node").alias("a"), F.col("b_box.node").alias("b")), "near-blocks")
    return pairs


def compare_blocks(row: dict, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a block pair, their links (a link to a vector with copies counts for each), and smallest linked id in reach."""
    ids, copies = np.array(row["a_ids"]), np.array(row["a_copies"])
    left = np.frombuffer(row["a_units"]).reshape(len(ids), -1)
    if row["a"] == row["b"]:
        close = left @ left.T >= cosine
        np.fill_diagonal(close, False)
        links = close @ copies
        x, y = np.nonzero(np.triu(close))
    else:
        others, more = np.array(row["b_ids"]), np.array(row["b_copies"])
        close = left @ np.frombuffer(row["b_units"]).reshape(len(others), -1).T >= cosine
        links = np.concatenate([close @ more, copies @ close])
        x, y = np.nonzero(close)
        y = y + len(ids)
        ids = np.concatenate([ids, others])
    return (ids, links, smallest_reached(ids, x, y))


def smallest_reached(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest id that each node reaches over the links x - y (positions in ``ids``)."""
    reach = ids.copy()
    while True:
        before = reach.copy()
        np.minimum.at(reach, x, before[y])
        np.minimum.at(reach, y, reach[x])
        if np.array_equal(before, reach):
            return reach


def link_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal, non-null label whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: (id, n_links, component_id,
    kept). ``component_id`` is the smallest id that links lead to, the
    vector's own included; ``kept`` marks that vector. Cosines are taken in
    double precision. Vectors that are null, zero or hold null or non-finite
    components, and vectors without a label, have no links. Ids must be
    distinct, and vectors of different length count as padded with zeros.
    """
    rows = vectors.select(
        vectors[id_column].cast("long").alias("id"), vectors[label_column].alias("label"), vectors[vector_column].alias("vector")
    )
    compared = rows.where("label is not null and vector is not null")
    axes = principal_axes(bound_batches(compared))
    found = rows.select("id").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id"), "kept": F.lit(True)})
    if axes is None:
        return found
    if axes.shape[1] < AXES:
        axes = np.pad(axes, ((0, 0), (0, AXES - axes.shape[1])))
    # Unit vectors of that cosine are this far apart, with room for rounding.
    distance = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    placed = place_vectors(compared, axes, distance)
    classes = placed.groupBy("label", "content").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    classes = store(classes, "vector-classes")
    distinct = placed.drop("content").join(classes.select(F.col("class_id").alias("id"), "copies"), "id")
    blocks = vector_blocks(store(distinct, "distinct-vectors"), axes)
    pairs = near_blocks(blocks, distance).select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, links, reach = compare_blocks(batch.slice(i, 1).to_pylist()[0], cosine)
                linked = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(links[linked]), pa.array(reach[linked])], ["id", "links", "reach"]
                )

    sides = [
        blocks.select(F.col("node").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("ids", "copies", "units"))) for x in "ab"
    ]
    both = bound_batches(pairs.join(sides[0], "a").join(sides[1], "b"))
    links = store(both.mapInArrow(compare, "id long, links long, reach long"), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    found = classes.join(links.groupBy(F.col("id").alias("class_id")).agg(F.sum("links").alias("links")), "class_id", "left")
    # Stored, so that the joins below can split the rows of a vector with very many copies.
    found = store(found.join(components.withColumnRenamed("node", "class_id"), "class_id", "left"), "vector-components")
    members = placed.select("id", "label", "content").join(found, ["label", "content"])
    out = rows.select("id").join(members, "id", "left")
    component = F.coalesce("component", "class_id", "id")
    return out.select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
