"""Corpus operators against brute force, on small tables with odd rows.

All texts, vectors and pages here are made up for these tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicklens.llm import (
    context_tree,
    decontamination,
    language,
    licences,
    mixing,
    repeated_passages,
    set_links,
    token_counts,
    vector_links,
    web_archive,
)
from clicklens.llm.words import split_words

random.seed(3)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(1, 7))) for _ in range(300)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


SHARED = prose(50, "shared")
LONG = prose(30_000, "long")
# Columns named like those that the operators add must do no harm.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, n_words string"


def documents(spark):
    texts = {
        1: prose(200, 1),
        2: prose(200, 1),
        3: prose(199, 1) + " changed",
        4: None,
        5: "",
        6: " \t\r\n",
        7: LONG,
        8: f"{prose(60, 8)} {SHARED}",
        9: f"{SHARED}\n{prose(60, 9)}",
        10: "Word",
        11: "one  two\x0bthree four <s> </s>",
        12: "?! 123",
    }
    rows = [(i, t, None if i == 10 else "xx", None if i % 5 == 0 else f"s{i % 3}", 0, 7, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA), texts


def split(text):
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    return [word for word in text.split(" ") if word]


def by_id(df, key="id"):
    return {row[key]: row for row in df.collect()}


def test_token_counts_and_cache(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor

    docs, texts = documents(spark)
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoder = SentencePieceProcessor(model_file=model)
    expected = {i: (len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in texts.items()}
    cache = str(tmp_path / "cache")
    for _ in range(2):
        rows = by_id(token_counts.token_counts(docs.union(docs.limit(0)), "doc_id", "text", model, cache), "doc_id")
        assert {i: (r.n_bytes, r.n_tokens) for i, r in rows.items()} == expected
        # The second run finds every text in the cache.
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()})


def test_token_counts_with_a_partly_filled_cache(spark, tmp_path):
    docs, texts = documents(spark)
    model, cache = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", str(tmp_path / "cache")
    assert token_counts.token_counts(docs.limit(0), "doc_id", "text", model, cache).count() == 0
    few = by_id(token_counts.token_counts(docs.where("doc_id < 4"), "doc_id", "text", model, cache), "doc_id")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert token_counts.token_counts(docs.union(nameless), "doc_id", "text", model, cache).count() == 2 * len(texts)
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()})
    assert few[1].n_tokens == few[2].n_tokens > 0


def test_repeated_passages(spark):
    docs, texts = documents(spark)
    width = 35
    words = {i: split(t) for i, t in texts.items()}
    seen = Counter(tuple(w[j : j + width]) for w in words.values() for j in range(len(w) - width + 1))
    rows = by_id(repeated_passages.without_repeated_passages(docs, "text", width), "doc_id")
    assert len(rows) == len(texts)
    for i, w in words.items():
        gone = set()
        for j in range(len(w) - width + 1):
            if seen[tuple(w[j : j + width])] > 1:
                gone.update(range(j, j + width))
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (rows[i].text, rows[i].n_words, rows[i].n_removed) == (kept, len(w), len(gone)), i


def test_text_links(spark):
    docs, texts = documents(spark)
    sets = {}
    for i, text in texts.items():
        w = split((text or "").lower())
        size = min(5, len(w))
        sets[i] = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} if w else set()
    alike = {
        i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets
    }
    rows = by_id(set_links.link_texts(docs, "doc_id", "text"))
    assert {i: r.n_links for i, r in rows.items()} == {i: len(x) for i, x in alike.items()}
    assert [i for i, r in rows.items() if not r.kept] == [2, 3]
    assert rows[3].component_id == 1


@pytest.mark.parametrize("lasting", range(set_links.RUNS))
def test_large_buckets_are_split_in_every_run(spark, monkeypatch, lasting):
    monkeypatch.setattr(set_links, "BUCKET", 5)
    # All sets meet at first; after that, only the choices of one run keep them together.
    rows = []
    for i in range(10):
        choices = [[1], [100 + i], [100 + i]] * set_links.RUNS
        choices[lasting * set_links.LEVELS + 1] = [1]
        rows.append((i, choices))
    sets = spark.createDataFrame(rows, "id long, choices array<array<bigint>>")
    assert sorted(r["id"] for r in set_links.descend(sets).collect()) == list(range(10))


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    near = rng.normal(size=8)
    vectors = [rng.normal(size=8) for _ in range(60)] + [near + rng.normal(size=8) * 0.15 for _ in range(60)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    # Copies, one of them longer, one under another label and one without any.
    copied = rows[119][1]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, copied, None), (302, copied, 0)]
    rows += [(301, copied, 1), (303, copied, 1), (304, [2 * x for x in copied], 1), (305, rows[0][1], 0)]
    df = spark.createDataFrame(rows, "id long, v array<double>, label int")
    found = by_id(vector_links.link_vectors(df, "id", "v", "label"))
    good = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 200 or i > 300}
    for i, _, _ in rows:
        links = sum(j != i and k == good[i][1] and v @ good[i][0] >= 0.93 for j, (v, k) in good.items()) if i in good else 0
        assert found[i].n_links == links, i
    assert sum(r.n_links for r in found.values()) > 100
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert found[305].component_id == 0 and len({found[i].component_id for i in (119, 301, 303, 304)}) == 1


def test_scores(spark):
    docs, texts = documents(spark)
    rows = by_id(context_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") != 9))
    tokens = {i: [*split((t or "").lower()), "\n"] for i, t in texts.items()}
    train = Counter(x for i, w in tokens.items() if i != 9 for x in w)
    total = sum(train.values())
    for i, w in tokens.items():
        base = sum(np.log10((train[x] + 1) / (total + len(train) + 1)) for x in w)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(w), sum(train[x] > 0 for x in w), total)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0
        assert rows[i].bits_per_byte == pytest.approx(-rows[i].score / np.log10(2) / (len((texts[i] or "").encode()) + 1))


@pytest.mark.parametrize("letters", [100, 10_000])
def test_long_new_words_have_finite_scores(spark, letters):
    word = "".join(random.Random(letters).choices("klmnopqrstuvwxyz", k=letters))
    copies = [(i, " ".join([word] * (i - 1))) for i in (2, 3, 4)]
    docs = spark.createDataFrame([(1, prose(300, 1)), *copies], "id long, text string")
    rows = by_id(context_tree.score_texts(docs, "id", "text", F.col("id") == 1))
    assert -10 * letters < rows[2].score < -letters / 2
    # The model is that of the training texts alone, so every copy of the word costs the same.
    assert rows[3].score < rows[2].score - letters / 2
    assert rows[4].score - rows[3].score == pytest.approx(rows[3].score - rows[2].score)


def test_repeated_windows_of_many_blocks():
    from clicklens.llm.repeated_passages import repeated_windows

    rng = np.random.default_rng(1)
    blocks = [np.unique(rng.integers(0, 5000, 100, np.uint64)) for _ in range(30)]
    flags = [rng.random(len(hashes)) < 0.1 for hashes in blocks]
    seen = Counter(np.concatenate(blocks).tolist())
    table = pa.table({"block": range(30), "hashes": [h.tobytes() for h in blocks], "repeated": [f.tobytes() for f in flags]})
    found = {row["block"]: np.frombuffer(row["hashes"], np.uint64).tolist() for row in repeated_windows(table).to_pylist()}
    expected = {i: [x for x, flag in zip(h.tolist(), f, strict=True) if flag or seen[x] > 1] for i, (h, f) in enumerate(zip(blocks, flags, strict=True))}
    assert found == {i: hashes for i, hashes in expected.items() if hashes}


def test_spelling_is_a_distribution(spark):
    # All single-byte words together, each with its closing space, cannot exceed 1.
    letters = pa.array([bytes([b]) for b in range(256) if b != 32])
    counts = Counter(dict.fromkeys(context_tree.word_grams(letters)[0].tolist(), 0))
    grams, at, _ = context_tree.word_grams(pa.array(["ab", "abc", "b"]))
    counts.update(grams[at].tolist())
    found = context_tree.gram_scores(spark.createDataFrame(list(counts.items()), "gram long, n long")).toArrow()
    scores = context_tree.word_scores(letters, found["gram"].to_numpy(), found["score"].to_numpy())
    assert 0.1 < (10**scores).sum() <= 1


def test_scores_are_those_of_the_context_tree(spark):
    texts = {1: "abba cab abba", 2: "cab abba ab", 3: "abba cab", 4: "zu abba", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    rows = by_id(context_tree.score_texts(docs, "id", "text", F.col("id") < 3))

    def decisions(text):
        """Every bit of the text, with the bits before it in its byte and the bytes before that."""
        data = b" " * context_tree.DEPTH + "".join(f"{word} " for word in [*split(text or ""), "\n"]).encode()
        for i in range(context_tree.DEPTH, len(data)):
            bits = f"{data[i]:08b}"
            yield from ((data[i - context_tree.DEPTH : i], bits[:k], int(bits[k])) for k in range(8))

    seen = Counter()
    for i in (1, 2):
        for context, before, bit in decisions(texts[i]):
            seen.update((context[k:], before, bit) for k in range(len(context) + 1))

    def estimate(zeros, ones):
        odds = [(k + 0.5) / (k + 1 + other) for count, other in ((zeros, 0), (ones, zeros)) for k in range(count)]
        return float(np.prod(odds))

    def weighted(context, before):
        """Probability of the seen decisions in a context and all longer ones."""
        counts = [seen[context, before, bit] for bit in (0, 1)]
        own = estimate(*counts)
        if len(context) == context_tree.DEPTH:
            return own
        longer = {c for c, b, _ in seen if b == before and len(c) == len(context) + 1 and c.endswith(context)}
        return own / 2 + float(np.prod([weighted(c, before) for c in longer])) / 2

    def chance(context, before, bit):
        """Each context's estimate by its part of the weighted probability, from none to the longest one seen."""
        found, left, last = 0.0, 1.0, 0.5
        for k in range(len(context), -1, -1):
            zeros, ones = (seen[context[k:], before, b] for b in (0, 1))
            if zeros + ones:
                now = (ones + 0.5) / (zeros + ones + 1)
                part = 1.0 if k == 0 else estimate(zeros, ones) / 2 / weighted(context[k:], before)
                last = found + left * now
                found, left = found + left * part * now, left * (1 - part)
        return last if bit else 1 - last

    for i, text in texts.items():
        assert rows[i].score == pytest.approx(sum(np.log10(chance(*decision)) for decision in decisions(text))), i
    # Word order counts, across words too.
    assert rows[3].score > rows[4].score


def test_contexts_reach_across_runs_of_words(monkeypatch):
    words = context_tree.text_words(pa.chunked_array([["a b c d e f g h", None, "", "i jk a b", "a b c d e f g"]]))

    def grams():
        found = [context_tree.word_grams(*run) for _, *run in context_tree.word_runs(words)]
        return np.concatenate([distinct[at] for distinct, at, _ in found]).tolist()

    whole = grams()
    monkeypatch.setattr(context_tree, "PART_WORDS", 3)
    assert grams() == whole


def test_long_contexts_last_in_varied_text(spark):
    signs = "abcdefghijklmnopqrstuvwxyz0123456789!#$%&()*+,-./:;<=>?@[]^_{|}~"
    draw = random.Random(5)
    words = ["".join(draw.choices(signs, k=12)) for _ in range(40_000)]
    # New words that, but for their start, are spelled like known ones.
    ends = [word[1:] for word in words[:200]]
    rows = [(i, " ".join(words[i::20] * 10)) for i in range(20)] + [(20, " ".join(ends))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    row = by_id(context_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") < 20))[20]
    assert row.score / len(ends) > -13


def test_languages(spark):
    words = {"aa": ["the", "and", "thing", "with"], "bb": ["qué", "niño", "llama", "ocho"]}
    rows = [(i, " ".join(random.choices(words[k], k=30)), k) for i in range(200) for k in [random.choice(["aa", "bb"])]]
    odd = [(900, None, "aa"), (901, "12 34 !", "aa"), (902, "", None)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = by_id(language.identify_languages(df, "doc_id", "text", "lang", F.col("doc_id") % 2 == 0))
    assert sum(found[i].lang_pred == k for i, _, k in rows if i % 2) >= 0.95 * sum(i % 2 for i, _, _ in rows)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i, _, _ in odd)


def test_licences(spark):
    bsd = " ".join(licences.SENTENCES[x] + "." for x in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = {
        1: "Some words. Released under the MIT License. More words.",
        2: f"Copyright (c) 2020 X\n\n{bsd}",
        3: f"{bsd} {licences.SENTENCES['bsd-endorse']}.",
        4: licences.SENTENCES["mit-keep"],
        5: None,
        6: "We license nothing.",
        7: "Licensed under the\nApache License, Version 2.0.",
    }
    found = by_id(licences.find_licences(spark.createDataFrame(list(texts.items()), "id long, t string"), "id", "t"))
    names = {i: r.licences for i, r in found.items()}
    assert names == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: [], 7: ["Apache-2.0"]}


def test_official_licence_notices(spark):
    gpl = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    texts = [(2, gpl.format(";", ";", 2)), (3, gpl.format(":", ",", 3)), (4, mpl), (5, mpl.replace("\n", " "))]
    found = by_id(licences.find_licences(spark.createDataFrame(texts, "id long, t string"), "id", "t"))
    names = {i: r.licences for i, r in found.items()}
    assert names == {2: ["GPL-2.0-or-later"], 3: ["GPL-3.0-or-later"], 4: ["MPL-2.0"], 5: ["MPL-2.0"]}


@pytest.mark.parametrize("holder", ["the copyright holder", "the University of Somewhere", "Example Inc.", "Made-Up & Sons Ltd."])
def test_bsd_licences_name_their_holder(spark, holder):
    text = f"""Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of {holder} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    row = licences.find_licences(spark.createDataFrame([(1, text)], "id long, t string"), "id", "t").head()
    assert row.licences == ["BSD-3-Clause"]


def test_licence_titles_and_lesser_notices(spark):
    lesser = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    title = "\n                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n Copyright"
    texts = spark.createDataFrame([(1, lesser), (2, title)], "id long, t string")
    names = {i: r.licences for i, r in by_id(licences.find_licences(texts, "id", "t")).items()}
    assert names == {1: ["LGPL-2.1-or-later"], 2: ["AGPL-3.0-only"]}


def test_licence_sentences_keep_their_order(spark):
    grant, keep = (licences.SENTENCES[x] for x in ("mit-grant", "mit-keep"))
    text = f"{grant.replace(' to deal', chr(10) + 'to deal')}:\n\n{keep}."
    row = licences.find_licences(spark.createDataFrame([(1, text)], "id long, t string"), "id", "t").head()
    assert (row.sentences, row.licences) == (["mit-grant", "mit-keep"], ["MIT"])


def test_every_licence_sentence_is_found_alone(spark):
    texts = spark.createDataFrame(list(licences.SENTENCES.items()), "id string, t string")
    found = by_id(licences.find_licences(texts, "id", "t"))
    assert {i: r.sentences for i, r in found.items()} == {i: [i] for i in licences.SENTENCES}


def test_mix(spark):
    rows = [(i, prose(5 + i % 40, i), f"s{i % 4}" if i % 7 else None) for i in range(400)] + [(999, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, sizes = mixing.mix_sources(docs, "doc_id", "text", "source", block_words=8, shard_words=500)
    blocks = mix.collect()
    taken = Counter()
    for row in blocks:
        taken[row["id"]] += row["n_words"]
    assert len({(r["id"], r["copy"], r["block"]) for r in blocks}) == len(blocks)
    assert len({r["shard"] for r in blocks}) > 5
    by_source, target = Counter(), {}
    for row in sizes.collect():
        assert taken[row["id"]] <= 2 * row["size"]
        by_source[row["source"]] += taken[row["id"]]
        target[row["source"]] = row["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(len(split(t)) for _, t, _ in rows))
    assert all(abs(by_source[s] - target[s]) <= 8 for s in target)
    again, _ = mixing.mix_sources(docs.repartition(3), "doc_id", "text", "source", block_words=8, shard_words=500)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, blocks))


def test_decontamination(spark):
    item = prose(40, "item").split()
    docs = [
        (1, f"{prose(50, 21)} {' '.join(item)} {prose(20, 22)}"),
        (2, " ".join([*item[20:], *prose(30, 23).split(), *item[:20]]).upper() + "!"),
        (3, f"{prose(50, 24)} {' '.join(item[:12])}"),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(docs, "id long, text string")
    items = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "a b")], "item long, text string")
    found = decontamination.contaminated(docs, "id", "text", items, "item", "text").collect()
    assert {(r["id"], r["item"], r["coverage"], r["tiles"]) for r in found} == {(1, 0, 1.0, 1), (2, 0, 1.0, 2)}


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "SEGMENT", 1000)
    big = "é\r\n\r\n" * 900 + "WARC/1.1\r\n\r\n"
    pages = [(1, "http://a/ b", "x" * 150), (2, None, "x" * 150), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    pages += [(7, "u", big), (8, "u", big), (9, "u", "\r\n\r\n" * 3 + "\r\n"), (10, "u", "y" * 1000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    web_archive.write_archive(df, path, "2026-01-01T00:00:00Z")
    chunks = web_archive.read_archive(spark, path).collect()
    last = {r.page_id: r for r in chunks if r["last"]}
    assert len(last) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        row = last[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        data = b"".join(r.data for r in sorted((r for r in chunks if r.page_id == page), key=lambda r: r.chunk) if r.data)
        assert data == (b"" if row.record_type == "revisit" else payload)
    assert {i: r.refers_to for i, r in last.items() if r.record_type == "revisit"} == {2: 1, 8: 7}


def test_archives_of_others_are_read(spark, tmp_path):
    """A made-up archive with records that are no pages."""
    import gzip

    kinds = [("warcinfo", b"software: none"), ("request", b"GET / HTTP/1.1"), ("response", b"HTTP/1.1 200 OK\r\n\r\n<p>"), ("metadata", b"x: y")]
    data = b"".join(
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
        for kind, body in kinds
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(data))
    rows = web_archive.read_archive(spark, str(tmp_path)).collect()
    assert b"".join(r.data for r in rows) == kinds[2][1]
    assert {(r.page_id, r.record_type) for r in rows} == {(None, "response")} and rows[-1]["last"]


def test_empty_tables(spark):
    docs = documents(spark)[0].limit(0)
    assert repeated_passages.without_repeated_passages(docs, "text").count() == 0
    assert set_links.link_texts(docs, "doc_id", "text").count() == 0
    assert context_tree.score_texts(docs, "doc_id", "text", F.lit(True)).count() == 0
    assert language.identify_languages(docs, "doc_id", "text", "lang", F.lit(True)).count() == 0
    assert mixing.mix_sources(docs, "doc_id", "text", "source")[0].count() == 0
    vectors = spark.createDataFrame([], "id long, v array<double>, label int")
    assert vector_links.link_vectors(vectors, "id", "v", "label").count() == 0


def test_pipeline(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.count() > 100
    assert out.where(f"regexp_count(text, '{mixing.WORD.replace(chr(92), chr(92) * 2)}') != n_words").count() == 0


def test_copied_rows_leave_one_document(spark):
    docs = spark.createDataFrame([(1, prose(90, 31)), (1, prose(90, 31)), (2, prose(90, 32)), (3, None)], "doc_id long, text string")
    docs = docs.withColumn("n_chars", F.length("text"))
    kept = corpus_pipeline.without_repeats(spark, corpus_pipeline.one_of_each_group(spark, docs, ""), "")
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, prose(90, 31)), (2, prose(90, 32)), (3, "")]


def test_runs_of_texts_cover_every_text_once():
    words = split_words(pa.array(["a b", "", "c d e f g h", None, "a", "b c"]))
    parts = list(words.parts(3))
    assert [len(part.bounds) - 1 for part in parts] == [2, 1, 3]
    assert np.concatenate([part.codes for part in parts]).tolist() == words.codes.tolist()
    assert np.concatenate([np.diff(part.bounds) for part in parts]).tolist() == np.diff(words.bounds).tolist()
