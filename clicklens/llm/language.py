"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text forward and backward, gives every byte position a
probability for each language, and pools these over the whole text. It is
trained in numpy by backpropagation through time on labelled pieces of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.shared import bound_batches, frugal

UNKNOWN = "und"
# Bytes that the network reads in one run; longer texts are read run by run.
RUN = 64
# Runs that are read side by side.
SIDE = 2048
F32 = np.float32


def gates(weights: dict, side: str, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (position, unit, run) for byte codes (position, run), in the order given.

    ``trace`` collects what the backward pass needs.
    """
    inner, state = weights[side + "U"], np.zeros((weights[side + "U"].shape[1], codes.shape[1]), F32)
    units = len(state)
    out = np.empty((len(codes), *state.shape), F32)
    for t, row in enumerate(codes):
        given = np.take(weights[side + "W"], row, axis=1)
        held = inner @ state
        both = np.tanh((given[: 2 * units] + held[: 2 * units]) * F32(0.5))
        both *= F32(0.5)
        both += F32(0.5)
        keep, reset = both[:units], both[units:]
        new = np.tanh(given[2 * units :] + reset * held[2 * units :])
        if trace is not None:
            trace.append((state, keep, reset, new, held[2 * units :]))
        state = new + keep * (state - new)
        out[t] = state
    return out


def backward(weights: dict, side: str, codes: np.ndarray, trace: list, slopes: np.ndarray, grads: dict) -> None:
    """Backpropagation through time of one direction; ``slopes`` are those of the hidden states."""
    inner = weights[side + "U"]
    units = inner.shape[1]
    carried = np.zeros_like(slopes[0])
    given = np.empty((len(codes), 3 * units, codes.shape[1]), F32)
    grads[side + "U"] = np.zeros_like(inner)
    for t in range(len(codes) - 1, -1, -1):
        state, keep, reset, new, held = trace[t]
        slope = slopes[t] + carried
        new_in = slope * (1 - keep) * (1 - new * new)
        keep_in = slope * (state - new) * keep * (1 - keep)
        reset_in = new_in * held * reset * (1 - reset)
        given[t] = np.concatenate([keep_in, reset_in, new_in])
        recurrent = np.concatenate([keep_in, reset_in, new_in * reset])
        grads[side + "U"] += recurrent @ state.T
        carried = slope * keep + inner.T @ recurrent
    seen = np.zeros((codes.size, 256), F32)
    seen[np.arange(codes.size), codes.ravel()] = 1
    grads[side + "W"] = given.transpose(1, 0, 2).reshape(3 * units, -1) @ seen


def position_probabilities(weights: dict, states: np.ndarray) -> np.ndarray:
    """(position, language, run) from the joined states of both directions."""
    scores = np.matmul(weights["V"], states) + weights["c"][:, None]
    np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    return scores / scores.sum(axis=1, keepdims=True)


def read_both_ways(weights: dict, codes: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
    ahead = gates(weights, "f", codes, traces[0])
    back = gates(weights, "b", codes[::-1], traces[1])[::-1]
    return np.concatenate([ahead, back], axis=1)


def train(pieces: list[bytes], labels: np.ndarray, languages: int, units: int = 8, steps: int = 250) -> dict:
    """Weights fitted with Adam on random 32-byte runs of ``pieces``; every position has its text's label."""
    rng = np.random.default_rng(5)
    shapes = {"V": (languages, 2 * units), "c": (languages,)}
    for side in "fb":
        shapes |= {side + "W": (3 * units, 256), side + "U": (3 * units, units)}
    weights = {name: rng.normal(0, 0.3, shape).astype(F32) for name, shape in shapes.items()}
    moments = {name: (np.zeros(shape, F32), np.zeros(shape, F32)) for name, shape in shapes.items()}
    length, side_by_side = 32, 384
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(pieces), side_by_side)
        codes = np.zeros((length, side_by_side), np.intp)
        for column, piece in enumerate(chosen):
            start = rng.integers(0, max(1, len(pieces[piece]) - length + 1))
            part = np.frombuffer(pieces[piece][start : start + length], np.uint8)
            codes[: len(part), column] = part
        traces: tuple[list, list] = ([], [])
        states = read_both_ways(weights, codes, traces)
        slopes = position_probabilities(weights, states)
        slopes[:, labels[chosen], np.arange(side_by_side)] -= 1
        slopes /= F32(codes.size)
        grads = {"V": np.einsum("tln,tun->lu", slopes, states, optimize=True), "c": slopes.sum(axis=(0, 2))}
        below = np.matmul(weights["V"].T, slopes)
        backward(weights, "f", codes, traces[0], below[:, :units], grads)
        backward(weights, "b", codes[::-1], traces[1], below[::-1, units:], grads)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, grad in grads.items():
            first, second = moments[name]
            first += F32(0.1) * (grad - first)
            second += F32(0.01) * (grad * grad - second)
            scale = np.sqrt(second / F32(1 - 0.99**step)) + F32(1e-8)
            weights[name] -= F32(rate / (1 - 0.9**step)) * first / scale
    return weights


def text_probabilities(weights: dict, texts: list[bytes]) -> np.ndarray:
    """Mean over all byte positions of every text of the languages' probabilities."""
    runs = np.array([-(-len(text) // RUN) for text in texts], np.int64)
    ends = np.cumsum(runs)
    codes = np.zeros(int(runs.sum()) * RUN, np.uint8)
    filled = np.zeros(int(runs.sum()), np.int64) + RUN
    for text, end, count in zip(texts, ends.tolist(), runs.tolist(), strict=True):
        start = (end - count) * RUN
        codes[start : start + len(text)] = np.frombuffer(text, np.uint8)
        if count:
            filled[end - 1] = len(text) - (count - 1) * RUN
    codes = codes.reshape(-1, RUN)
    sums = np.zeros((len(codes), len(weights["c"])))
    for start in range(0, len(codes), SIDE):
        part = codes[start : start + SIDE].T.astype(np.intp)
        found = position_probabilities(weights, read_both_ways(weights, part))
        found *= np.arange(RUN)[:, None, None] < filled[start : start + SIDE]
        sums[start : start + SIDE] = found.sum(axis=0).T
    totals = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)])
    return (totals[ends] - totals[ends - runs]) / np.maximum(1, [[len(text)] for text in texts])


def labelled_pieces(docs: DataFrame, texts_per_language: int) -> list:
    """Pieces of up to 300 characters, from anywhere in about so many texts of each language."""
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    docs = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = docs.groupBy("lang").count().collect()
    if not counts:
        return []
    shares = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, texts_per_language / n)])
    start = F.floor(F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - 300))) + 1
    piece = F.substring("text", start.cast("int"), F.lit(300))
    return docs.where(draw < F.element_at(shares, F.col("lang"))).select(piece, "lang").collect()


def identify_languages(
    docs: DataFrame, id_column: str, text_column: str, lang_column: str, learn: Column, texts_per_language: int = 1000
) -> DataFrame:
    """Predict the language of every text: (id, lang_pred, score).

    The network is fitted on a sample of about ``texts_per_language`` texts of
    each label among the rows where ``learn`` holds; only their text and
    label are used. Every row then gets the label with the highest pooled
    probability, its score. Null texts, texts without a letter and, if there
    is no labelled text, all texts are ``und`` with score 0.
    """
    labelled = docs.where(learn).select(docs[text_column].alias("text"), docs[lang_column].alias("lang"))
    sample = labelled_pieces(labelled, texts_per_language)
    languages = sorted({lang for _, lang in sample})
    pieces = [(text.encode(), languages.index(lang)) for text, lang in sample if text]
    weights = train([text for text, _ in pieces], np.array([y for _, y in pieces]), len(languages)) if pieces else None
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if shared.value and texts:
                found = text_probabilities(shared.value, texts)
                names = [languages[i] if text else UNKNOWN for i, text in zip(found.argmax(axis=1), texts, strict=True)]
                scores = np.clip(found.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "lang_pred": pa.array(names), "score": pa.array(scores)})

    text = docs[text_column]
    rows = docs.select(docs[id_column].alias("id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return bound_batches(rows).mapInArrow(frugal(predict), f"id {kind}, lang_pred string, score double")
