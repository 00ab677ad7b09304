"""Greedy tiling against a plain search for the longest free common run."""

import random

import pyarrow as pa

from clicklens.llm.decontamination import Items, tiled_items

WIDTH = 3


def plain_tiles(document, item):
    """Lengths of the tiles, found by trying every pair of places again for each tile."""
    taken_there, taken_here, lengths = set(), set(), []
    while True:
        best = None
        for start in range(len(item)):
            for place in range(len(document)):
                n = 0
                while (
                    start + n < len(item)
                    and place + n < len(document)
                    and item[start + n] == document[place + n]
                    and start + n not in taken_here
                    and place + n not in taken_there
                ):
                    n += 1
                if n >= WIDTH and (best is None or (-n, start, place) < best):
                    best = -n, start, place
        if best is None:
            return lengths
        n, start, place = -best[0], best[1], best[2]
        taken_here.update(range(start, start + n))
        taken_there.update(range(place, place + n))
        lengths.append(n)


def test_tiles_equal_a_plain_search():
    rng = random.Random(5)
    texts = [rng.choices("ab" if i % 2 else "abcd", k=rng.randint(0, 40)) for i in range(40)]
    items = [rng.choices("ab" if i % 2 else "abcd", k=rng.randint(1, 15)) for i in range(12)]
    found = {(o, i): rest for o, i, *rest in tiled_items(Items(list(range(12)), [" ".join(i) for i in items], WIDTH), pa.array([" ".join(t) for t in texts]), WIDTH, 0.0)}
    want = {}
    for o, text in enumerate(texts):
        for i, item in enumerate(items):
            if lengths := plain_tiles(text, item):
                want[o, i] = [sum(lengths) / len(item), len(lengths), max(lengths)]
    assert len(want) > 100
    assert found == want


def test_repetitive_texts_are_tiled_once():
    item = " ".join(["over and out"] * 40)
    text = " ".join(["over and out"] * 20_000)
    found = list(tiled_items(Items([7], [item], 5), pa.array([text, None, ""]), 5, 0.5))
    assert found == [(0, 0, 1.0, 1, 120)]


def test_texts_without_matches_have_no_tiles():
    items = Items([7], ["one two three four five six"], 5)
    assert list(tiled_items(items, pa.array(["nothing of that kind in here", None, ""]), 5, 0.5)) == []
