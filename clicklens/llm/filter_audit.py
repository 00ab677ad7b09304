"""How corpus filters interact, over every order of applying them.

Each document fails some of the filters, so a corpus is a small table of
counts per set of failed filters. Every such cell is folded along each order
of the filters with higher-order functions; the weighted steps of all cells
are then summed element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clicklens.llm.shared import store

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
# The filter that drops copies has the last bit; the others look at the text alone.
COPY = 16
# Folds one cell (a set of failed filters with its documents) along every order.
# A document leaves at its first failed filter; later ones are redundant for it.
FOLD = """
flatten(transform(orders, filter_order -> aggregate(
  sequence(1, 5),
  named_struct('gone', false, 'steps', cast(array() AS array<struct<
    filter_order: string, step: int, filter: string, kept: bigint, removed: bigint, redundant: bigint,
    unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)),
  (before, step) -> named_struct(
    'gone', before.gone OR getbit(failed, instr('ABCDE', substr(filter_order, step, 1)) - 1) = 1,
    'steps', concat(before.steps, transform(
      array(getbit(failed, instr('ABCDE', substr(filter_order, step, 1)) - 1) = 1),
      fails -> named_struct(
        'filter_order', filter_order,
        'step', step,
        'filter', substr(filter_order, step, 1),
        'kept', if(before.gone OR fails, 0L, documents),
        'removed', if(fails AND NOT before.gone, documents, 0L),
        'redundant', if(fails AND before.gone, documents, 0L),
        'unique_fails', if(fails AND bit_count(failed) = 1, documents, 0L),
        'good_lost', if(fails AND NOT before.gone, good, 0L),
        'toxic_lost', if(fails AND NOT before.gone, toxic, 0L))))),
  folded -> folded.steps)))
"""


def failed_by_text(text: Column) -> Column:
    """Bits of the filters that a non-null text fails: short, repetitive, capitals, odd signs."""
    words = F.array_remove(F.split(text, SPACE), "")
    conditions = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    bits = F.lit(0)
    for i, fails in enumerate(conditions):
        bits = bits + F.when(fails, 1 << i).otherwise(0)
    return bits.cast("long")


def failure_cells(rows: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: (part, failed, documents, good, toxic).

    ``rows`` has (id, part, digest, failed, good, toxic). All rows but the
    first of each text fail as copies. So every row is counted as a copy, and
    the first of each text is then moved to its own cell, without a join.
    """
    first = rows.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", "good", "toxic")).alias("row")).select("row.*")
    as_copy = F.col("failed").bitwiseOR(COPY).alias("failed")
    counted = [
        rows.select("part", as_copy, "good", "toxic", F.lit(1).alias("n")),
        first.select("part", as_copy, "good", "toxic", F.lit(-1).alias("n")),
        first.select("part", "failed", "good", "toxic", F.lit(1).alias("n")),
    ]
    cells = counted[0].union(counted[1]).union(counted[2]).groupBy("part", "failed")
    return cells.agg(
        F.sum("n").alias("documents"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic")
    )


def audit_filters(docs: DataFrame, id_column: str, text_column: str, part_column: str, labels: DataFrame) -> DataFrame:
    """What each of five filters removes at each step, for all 120 orders.

    A drops texts of under 200 words, B those with under half of their words
    distinct, C those with over 2% capitals A-Z, D those that hold any of
    ``#$%&*|``, and E texts that a row with a smaller id has too. ``labels``
    has the same id column, ``quality`` and ``toxic``.

    Returns one row per part, order and step, zeros included: (part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley). Null texts count as empty, null parts as the empty
    string. Of rows that repeat an id and a text, one stays; rows without an
    id come first. A document labelled twice is good or toxic if any of its
    labels says so. No documents give no rows.
    """
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(
        *[F.max((F.coalesce(column, F.lit(0)) == 1).cast("int")).alias(name) for column, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    text = F.coalesce(docs[text_column], F.lit(""))
    measured = docs.select(
        docs[id_column].alias("id"),
        F.coalesce(docs[part_column].cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failed_by_text(text).alias("failed"),
    )
    rows = measured.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = failure_cells(store(rows, "filter-failures")).withColumn("orders", orders).select("part", F.inline(F.expr(FOLD)))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    summed = steps.groupBy("part", "filter_order", "step", "filter").agg(*[F.sum(name).alias(name) for name in counts])
    shapley = F.sum("removed").over(W.partitionBy("part", "filter")).alias("shapley")
    return summed.select("part", "filter_order", "step", *counts, shapley)
