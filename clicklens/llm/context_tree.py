"""Scoring of texts with context-tree weighting over bytes.

Texts are read as lower-case words, each followed by a space, and one end
mark. Every byte is coded as eight binary decisions. A decision's Krichevsky-
Trofimov estimates in contexts of none up to DEPTH preceding bytes, which
reach across words, are mixed by the weights that the training texts give
them. A text's probability is the product over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.shared import blocks_of, document_blocks, open_block, store
from clicklens.llm.words import Words, split_words

DEPTH = 5
# Contexts of this length begin the branches of the tree that are weighed apart.
SHORT = 2
# Grams in the branches that are weighed together.
PART_GRAMS = 100_000
END = "\n"
# No decision is surer than this.
SURE = 1e-6
# Words whose bytes are looked at together, which bounds the memory of a task.
PART_WORDS = 200_000
# Neighbouring blocks share one list of grams: 2 to the power of this many.
GROUP_BITS = 3


def text_words(texts: pa.ChunkedArray) -> Words:
    """Lower-case words of every text, and the end mark as its last."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END], words.vocabulary.type)])
    return Words(words.bounds + np.arange(len(words.bounds)), codes, vocabulary)


def word_runs(words: Words) -> Iterator[tuple[slice, pa.Array, np.ndarray, int]]:
    """Runs of PART_WORDS words: (place, words, which begin a text, how many at the start only give context)."""
    first = np.zeros(len(words.codes), bool)
    first[words.bounds[:-1]] = True
    for low in range(0, len(first), PART_WORDS):
        high, back = low + PART_WORDS, max(0, low - DEPTH)
        yield slice(low, high), words.vocabulary.take(pa.array(words.codes[back:high])), first[back:high], low - back


def word_grams(words: pa.Array, first: np.ndarray | None = None, skip: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of a run of words, the gram at every byte, and where each word starts.

    A word is its bytes and a closing space. A gram is a byte, lowest, below
    the DEPTH bytes before it. Before a text there are only spaces. ``first``
    tells which words begin a text: each one, if not given. The first ``skip``
    words only give context.
    """
    closed = pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    sizes = pc.binary_length(closed).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    text = np.frombuffer(closed.buffers()[2], np.uint8, sizes.sum())
    begins = starts if first is None else starts[first]
    grams = text.astype(np.int64)
    for depth in range(1, DEPTH + 1):
        before = np.full(len(text), 32, np.int64)
        before[depth:] = text[:-depth]
        for offset in range(depth):
            early = begins + offset
            before[early[early < len(text)]] = 32
        grams |= before << (8 * depth)
    encoded = pa.array(grams[starts[skip] :]).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), starts[skip:] - starts[skip]


def group_of(block: Column) -> Column:
    return F.shiftright(block, GROUP_BITS).alias("group")


def group_grams(blocks: DataFrame) -> DataFrame:
    """Grams of every group of blocks: (group, gram, n), n counted in the texts to learn from.

    A gram comes more than once if the blocks of its group are read by several tasks.
    """

    def count(documents: pa.Table) -> Iterator[pa.Table]:
        words = text_words(documents["text"])
        learn = np.repeat(documents["learn"].to_numpy(), np.diff(words.bounds))
        for run, *part in word_runs(words):
            grams, at, starts = word_grams(*part)
            weights = np.repeat(learn[run], np.diff(np.append(starts, len(at))))
            yield pa.table({"gram": grams, "n": np.bincount(at, weights, len(grams)).astype(np.int64)})

    def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, members in groupby(blocks_of(batches), lambda member: member[0] >> GROUP_BITS):
            parts = pa.concat_tables([part for _, documents in members for part in count(documents)])
            sums = parts.group_by("gram").aggregate([("n", "sum")])
            found = pa.table({"group": np.full(len(sums), group), "gram": sums["gram"], "n": sums["n_sum"]})
            yield from found.combine_chunks().to_batches()

    return blocks.mapInArrow(count_groups, "group long, gram long, n long")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive x, by Stirling's series above 8."""
    y = x + 8.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    for k in range(8):
        series -= np.log(x + k)
    return series


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)


class Level(NamedTuple):
    """The decisions in all contexts of one length.

    ``at`` is the decision's node in the binary tree of a byte, lowest, below
    the context, so its low bytes name the same decision in a shorter context.
    ``total`` is the logarithm of the weighted probability of the decisions
    seen there, and ``share`` the part of it that the context's own estimate has.
    """

    at: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    share: np.ndarray


class Chances(NamedTuple):
    """What contexts up to some length give a decision: ``given`` is settled, ``left`` is the weight of longer ones.

    ``chance`` is that of a 1 if no longer context was seen.
    """

    given: np.ndarray
    left: np.ndarray
    chance: np.ndarray


def shorten(level: Level, longest: int, shortest: int) -> list[tuple[Level, np.ndarray]]:
    """Levels from the longest contexts to the shortest, each with its decisions' places in the next.

    A context's weighted probability is half its own estimate and half the
    product of its longer contexts'.
    """
    levels = []
    for length in range(longest, shortest, -1):
        at, place = np.unique(level.at & (256**length - 1), return_inverse=True)
        levels.append((level, place))
        zeros, ones, longer = (np.bincount(place, x, len(at)) for x in (level.zeros, level.ones, level.total))
        own = log_estimate(zeros, ones)
        total = np.logaddexp(own, longer) - np.log(2)
        level = Level(at, zeros, ones, total, np.exp(own - np.log(2) - total))
    return [*levels, (level, np.arange(len(level.at)))]


def lengthen(levels: list[tuple[Level, np.ndarray]], chances: Chances) -> Chances:
    """Add the estimates of longer and longer contexts to what the shortest give.

    A context that was never seen leaves the chance as it is.
    """
    for level, place in reversed(levels):
        given, left, chance = (x[place] for x in chances)
        seen = level.zeros + level.ones
        estimate = (level.ones + 0.5) / (seen + 1)
        chance = np.where(seen > 0, given + left * estimate, chance)
        chances = Chances(given + left * level.share * estimate, left * (1 - level.share), chance)
    return chances


def gram_level(grams: np.ndarray, n: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """Decisions in the longest contexts, and the place and outcome of the eight decisions of every gram."""
    byte, step = grams & 255, np.arange(8)[:, None]
    one = (byte >> (7 - step) & 1).astype(bool)
    at, place = np.unique(grams - byte + ((byte | 256) >> (8 - step)), return_inverse=True)
    ones = np.bincount(place.ravel(), (one * n).ravel(), len(at))
    zeros = np.bincount(place.ravel(), (~one * n).ravel(), len(at))
    return Level(at, zeros, ones, log_estimate(zeros, ones), np.ones(len(at))), place.reshape(one.shape), one


def gram_scores(grams: DataFrame) -> DataFrame:
    """log10 probability of each gram's byte after the bytes before it: (gram, score), from distinct (gram, n).

    The tree is cut into branches at the contexts of SHORT bytes. Branches are
    weighed side by side; the contexts above them are few in any text.
    """
    grams = store(grams, "gram-counts")
    parts = grams.count() // PART_GRAMS + 1

    def part_of(column: str) -> Column:
        return F.pmod(F.xxhash64(F.shiftright(column, 8).bitwiseAND(256**SHORT - 1)), F.lit(parts)).alias("part")

    def weigh_branches(part: pa.Table) -> pa.Table:
        level, _, _ = gram_level(part["gram"].to_numpy(), part["n"].to_numpy())
        return pa.table(shorten(level, DEPTH, SHORT)[-1][0]._asdict())

    def weigh_top(tops: pa.Table) -> pa.Table:
        levels = shorten(Level(*(tops[name].to_numpy() for name in Level._fields)), SHORT, 0)
        start = np.ones(len(levels[-1][0].at))
        return pa.table({"at": tops["at"], **lengthen(levels, Chances(0 * start, start, start / 2))._asdict()})

    def score(part: pa.Table, tops: pa.Table) -> pa.Table:
        level, place, one = gram_level(part["gram"].to_numpy(), part["n"].to_numpy())
        levels = shorten(level, DEPTH, SHORT)[:-1]
        tops = tops.sort_by("at")
        chances = lengthen(levels, Chances(*(tops[name].to_numpy() for name in Chances._fields)))
        chance = np.clip(chances.chance, SURE, 1 - SURE)[place]
        return pa.table({"gram": part["gram"], "score": np.log10(np.where(one, chance, 1 - chance)).sum(axis=0)})

    numbers = "at long, zeros double, ones double, total double, share double"
    tops = grams.groupBy(part_of("gram")).applyInArrow(weigh_branches, numbers)
    tops = tops.groupBy().applyInArrow(weigh_top, "at long, given double, left double, chance double")
    return grams.groupBy(part_of("gram")).cogroup(tops.groupBy(part_of("at"))).applyInArrow(score, "gram long, score double")


def word_scores(words: pa.Array, known: np.ndarray, scores: np.ndarray, first: np.ndarray | None = None, skip: int = 0) -> np.ndarray:
    """log10 probability of every word, its closing space included, from the scores of all grams of the run."""
    grams, at, starts = word_grams(words, first, skip)
    order = np.argsort(known, kind="stable")
    score = scores[order][np.searchsorted(known, grams, sorter=order)]
    return np.add.reduceat(score[at], starts)


def block_words(blocks: DataFrame) -> DataFrame:
    """Distinct words of every block: (block, code, word, n), n counted in the texts to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, documents in blocks_of(batches):
            words = text_words(documents["text"])
            learn = documents["learn"].to_numpy()
            del documents
            size = len(words.vocabulary)
            used = np.flatnonzero(np.bincount(words.codes, minlength=size))
            n = np.bincount(words.codes[np.repeat(learn, np.diff(words.bounds))], minlength=size)[used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), block)), pa.array(used, pa.int32()), words.vocabulary.take(pa.array(used)), pa.array(n)],
                ["block", "code", "word", "n"],
            )

    return blocks.mapInArrow(count, "block long, code int, word string, n long")


def score_texts(docs: DataFrame, id_column: str, text_column: str, learn: Column) -> DataFrame:
    """Score every text under a model of those where ``learn`` holds.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte).
    Tokens are the lower-case words and one end mark. ``score`` is the
    context tree's log10 probability of the text; ``base_score`` that of its
    tokens by their own training counts, plus one each. ``bits_per_byte`` is
    the code length that ``score`` gives, spread over the UTF-8 bytes of the
    text and its end mark. Null texts have the end mark only. With no text to
    learn from, every decision is even.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = document_blocks(rows, "score-blocks")

    same = Window.partitionBy("word")
    known, leads = F.sum("n").over(same).alias("known"), (F.min("block").over(same) == F.col("block")).alias("leads")
    # A block knows the count of words that only its own texts have.
    words = block_words(blocks).select("block", "code", "n", known, leads).where("leads or known > n")
    words = store(words.select("block", "code", "known", "leads", (F.col("known") > F.col("n")).alias("elsewhere")), "word-counts")
    total, distinct = words.where("leads and known > 0").agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).head()
    base = np.log10(total + distinct + 1)

    grams = store(group_grams(blocks), "grams")
    scores = gram_scores(grams.groupBy("gram").agg(F.sum("n").alias("n")))
    # What a group needs to score its texts: counts of the words of each block, and scores of its grams.
    word_rows = words.where("elsewhere").select(group_of(F.col("block")), "block", F.col("code").cast("long").alias("key"), F.col("known").cast("double").alias("value"))
    gram_rows = grams.join(scores.hint("merge"), "gram").select("group", F.lit(None).cast("long"), "gram", "score")

    def score_block(documents: pa.Table, counts: pa.Table, grams: np.ndarray, scores: np.ndarray) -> pa.Table:
        words = text_words(documents["text"])
        learn = np.repeat(documents["learn"].to_numpy(), np.diff(words.bounds))
        known = np.bincount(words.codes[learn], minlength=len(words.vocabulary)).astype(float)
        known[counts["key"].to_numpy()] = counts["value"].to_numpy()
        known = known[words.codes]
        score = np.concatenate([word_scores(part, grams, scores, *context) for _, part, *context in word_runs(words)])
        n_bytes = pc.fill_null(pc.binary_length(documents["text"]), 0).to_numpy()
        n_tokens = np.diff(words.bounds)
        # Every text has its end mark, so no sum is empty.
        n_known, base_score, score = (np.add.reduceat(x, words.bounds[:-1]) for x in ((known > 0).astype(np.int64), np.log10(known + 1), score))
        return pa.table(
            {
                "id": documents["id"],
                "n_tokens": n_tokens,
                "n_known": n_known,
                "train_tokens": np.full(len(n_tokens), total),
                "base_score": base_score - n_tokens * base,
                "score": score,
                "bits_per_byte": -score * np.log2(10) / (n_bytes + 1.0),
            }
        )

    def score_group(blocks: pa.Table, found: pa.Table) -> pa.Table:
        spelled = found.filter(pc.is_null(found["block"])).sort_by("key")
        grams, scores = spelled["key"].to_numpy(), spelled["value"].to_numpy()
        return pa.concat_tables(
            score_block(open_block(documents.as_py()), found.filter(pc.equal(found["block"], block)), grams, scores)
            for block, documents in zip(blocks["block"], blocks["documents"], strict=True)
        )

    schema = "id {}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    schema = schema.format(rows.schema["id"].dataType.simpleString())
    groups = blocks.groupBy(group_of(F.col("block")))
    return groups.cogroup(word_rows.union(gram_rows).groupBy("group")).applyInArrow(score_group, schema)
