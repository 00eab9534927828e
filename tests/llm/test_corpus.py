"""Corpus operators against brute force on small tables made up for the tests.

All texts, addresses and vectors here are invented, insults and licence lines included.
"""

import hashlib
import re

import numpy as np
import pytest

from barwright.llm import decontaminate, language, licences, mixing, near_vectors, ngram_join, repeated_passages, sharding, toxicity, url_filter
from barwright.llm.suffixes import suffix_array

rng = np.random.default_rng(3)
VOCABULARY = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 9))) for _ in range(900)]
SCHEMA = "doc_id long, text string, source string, component string, n string"


def prose(n):
    return " ".join(rng.choice(VOCABULARY, n))


def edited(text, k):
    words = text.split(" ")
    for i in rng.choice(len(words), k, replace=False):
        words[i] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(300), prose(60)
    out = [None, "", " \n", "one", "One", "two words", base, base, base.upper(), prose(6000)]
    out += [edited(base, k) for k in (1, 3, 5, 8, 12, 12, 20)]
    out += [f"{prose(40)} {shared} {prose(50)}" for _ in range(12)] + [prose(rng.integers(1, 200)) for _ in range(40)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def components(ids, linked):
    top = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            top[a] = top[b] = min(top[a], top[b])
    return top


def test_similar_texts_match_brute_force(docs, none, texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 75 * len(a | b)]
    want = components(range(len(texts)), near)
    got = ngram_join.similar_texts(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in enumerate(sets)}
    assert ngram_join.similar_texts(none).count() == 0


def test_repeated_passages_match_brute_force(docs, none, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeated_passages.without_repeats(docs).collect()} == want
    assert repeated_passages.without_repeats(none).count() == 0


def test_crowded_anchors_give_the_same(docs, monkeypatch):
    want = sorted(map(tuple, repeated_passages.without_repeats(docs).collect()))
    monkeypatch.setattr(repeated_passages, "CROWDED", 1)
    assert sorted(map(tuple, repeated_passages.without_repeats(docs).collect())) == want


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_suffix_array_is_sorted(letters):
    data = rng.integers(0, letters, 700).astype(np.uint8) + np.uint8(7)
    order, text = suffix_array(data, 40), data.tobytes()
    assert sorted(order) == list(range(700))
    starts = [text[i : i + 40] for i in order]
    assert starts == sorted(starts)


def test_benchmark_passages(spark, docs, none, texts):
    item = prose(60)
    leak = item.replace(" ", "-").upper()
    typo = item[:80] + item[82:]
    rows = [(0, f"{prose(30)} {leak} {prose(9)}"), (1, f"{prose(5)} {typo}"), (2, prose(300)), (3, None), (4, ""), (5, item)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 7), (1, 7), (5, 7)}
    assert decontaminate.benchmark_matches(none, bench).count() == decontaminate.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_parts_of_benchmark_items(spark):
    letters = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 700))
    items = [(1, letters[:240]), (2, letters[240:600]), (3, letters[600:])]
    parts = [letters[:220], letters[20:240], letters[45:195], letters[300:450], letters[345:500], letters[603:], letters[:60]]
    rows = [(2 * i, p) for i, p in enumerate(parts)] + [(2 * i + 1, f"{prose(40)} {p} {prose(40)}") for i, p in enumerate(parts)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2 * i + k, item) for i, item in enumerate([1, 1, 1, 2, 2, 3]) for k in (0, 1)}


def test_mix_hits_targets_and_reruns_alike(docs, none, texts):
    rows = mixing.mixed(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(0 <= r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] for r in rows)
    total = {}
    for r in rows:
        total.setdefault((r["source_size"], r["target"]), []).append(r)
    for (_, target), part in total.items():
        assert abs(sum(r["taken"] for r in part) - target) <= 2 * max(r["size"] for r in part)
    assert abs(sum(t for _, t in total) - 1.5 * sum(r["size"] for r in rows)) < 1e-6 * sum(r["size"] for r in rows) + 1e-6
    assert sorted(map(tuple, mixing.mixed(docs.repartition(5)).collect())) == sorted(map(tuple, rows))
    assert mixing.mixed(none).count() == 0


def test_shards_are_level_and_gapless(spark, docs, none):
    from pyspark.sql import functions as F

    rows = sharding.sharded(docs.unionByName(docs).withColumn("ring_key", F.xxhash64(F.coalesce("text", F.lit(""))))).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.with_shards(spark, none, "").count() == 0


def test_near_vectors_match_brute_force(spark):
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:10] + rng.normal(size=(10, 16)) * 0.25, base[:5]])
    rows = [(i, i % 5 % 2, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    frame = spark.createDataFrame([*rows, *((100 + i, 0, v) for i, v in enumerate(odd)), (200, None, rows[0][2])], "vec_id long, label int, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = [(i, j) for i in range(45) for j in range(45) if i != j and rows[i][1] == rows[j][1] and unit[i] @ unit[j] >= 0.93]
    want = components([*range(45), *range(100, 105), 200], near)
    for cell in (20_000, 8):
        got = near_vectors.near_duplicates(frame, cell).collect()
        assert {r["vec_id"]: r["component_id"] for r in got} == want
        assert {r["vec_id"]: r["n_links"] for r in got} == {i: sum(a == i for a, _ in near) for i in want}
    assert near_vectors.near_duplicates(frame.limit(0)).count() == 0


def test_addresses(spark):
    urls = ["http://a.b.NET/x?y", "https://www.example.net/en/1", "http://example.com/de/", "http://org/fr/#a", "http://x.org", "no address", None, "http://q.example.com/en/"]
    rows = {r["page_id"]: r for r in url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i]["rule"] for i in range(8)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [rows[i]["host"] for i in (0, 5, 6)] == ["a.b.net", "", ""] and rows[0]["path"] == "/x"
    assert {r["verdict"] for r in rows.values()} <= {"allow", "block"}


def test_licences(spark, none):
    text = f"{prose(9)}.\nReleased  under the MIT license!\n{prose(4)}"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "the MIT")], "doc_id long, text string")
    assert [(r["doc_id"], r["licence"]) for r in licences.licences(frame).collect()] == [(1, "MIT")]
    assert licences.licences(none).count() == 0


def test_wrapped_licences(spark):
    """Made-up files that carry the usual notices, hard-wrapped."""
    mit = """MIT License

Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
    apache = 'Licensed under the Apache License, Version 2.0\n(the "License"); see there'
    comment = "/*\n" + "".join(f" * {line}\n" for line in mit.splitlines()) + " */"
    texts = [mit, gpl, comment, mit.replace("\n", "\r\n"), apache, f"Some words\nReleased under the MIT License\nmore words\n\n{gpl}"]
    found = licences.licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    mits, gpls = ["mit-grant", "mit-condition"], ["gpl-free", "gpl3-terms"]
    assert sorted((r["doc_id"], r["licence"], r["sentences"]) for r in found) == [
        (0, "MIT", mits), (1, "GPL-3.0-or-later", gpls), (2, "MIT", mits), (3, "MIT", mits), (4, "Apache-2.0", ["apache-header", "apache-notice"]),
        (5, "GPL-3.0-or-later", ["mit-notice", *gpls]), (5, "MIT", ["mit-notice", *gpls]),
    ]


def test_common_licences(spark):
    """Made-up files with the usual notices of other licences."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    names = """3. Neither the name of Nobody Limited nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior
   written permission.
"""
    end = """
THIS SOFTWARE IS PROVIDED BY NOBODY ``AS IS'' AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
    free = "{} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} as\npublished by the Free Software Foundation{} either version {} of\nthe License, or (at your option) any later version."
    texts = {
        bsd + end: "BSD-2-Clause", bsd + names + end: "BSD-3-Clause",
        free.format("This program", "General Public License", ";", "2"): "GPL-2.0-or-later",
        free.format("This library", "Lesser General Public License", ";", "2.1"): "LGPL-2.1-or-later",
        free.format("Some tool", "Affero General Public License", ",", "3"): "AGPL-3.0-or-later",
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": "MPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    }
    found = licences.licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == list(enumerate(texts.values()))


def test_languages(spark, none):
    samples = {"ab": b"abab baba abba baab " * 9, "xy": b"xyxy yxyx xyyx yxxy " * 9}
    frame = spark.createDataFrame([(1, "ABBA baba"), (2, "xyyx yxxy xy" * 99), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identified(frame, samples).collect()}
    assert got == {1: "ab", 2: "xy", 3: "und", 4: "und", 5: "und"}
    assert language.identified(none, samples).count() == 0 and language.language_samples(none.withColumn("lang", none.n)) == {}


def test_a_stray_mark_quotes_nothing():
    lexicon = toxicity.Lexicon({"clodhead": 3.0})
    plain = lambda text: lexicon.features(text)[0] > 0
    assert plain('a 12" plate, you clodhead') and plain('"hello there, you clodhead') and plain("« a » clodhead")
    assert plain('a 12" plate and "fine" words, you clodhead')
    assert not plain('they said "you clodhead" to me') and not plain("they said “you clodhead, go” to me")


def test_lexicon_finds_misspellings_and_tells_quotes():
    lexicon = toxicity.Lexicon({"villain": 2.0, "scound*": 1.0})
    assert [lexicon.weigh(w) for w in ("villain", "vilain", "villaim", "scoundrels", "villa", "plain")] == [(2.0, False), (2.0, True), (2.0, True), (1.0, False), (0.0, False), (0.0, False)]
    said, meant = lexicon.features('he said "you villain" today'), lexicon.features("you villain")
    assert said[0] == 0 < said[5] and meant[5] == 0 < meant[0]
    assert lexicon.features(None) == lexicon.features("")


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, f"{prose(30)} {'villain' if i % 3 == 0 else prose(1)} {prose(20)}", int(i % 3 == 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_scorer(frame.filter("doc_id < 180"))
    tested = frame.filter("doc_id >= 180").select("toxic", score("text").alias("score")).collect()
    assert np.mean([(r["score"] >= 0.3) == r["toxic"] for r in tested]) > 0.95
    assert frame.limit(2).select(toxicity.toxicity_scorer(frame.limit(0))("text")).first()[0] == 0.0


def test_rejected_texts_leave_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_trained", lambda *_: lambda text: text.cast("double"))
    monkeypatch.setattr(toxicity, "read", lambda *_: scores)
    scores = spark.createDataFrame([(1, "0.1"), (2, "0.29"), (3, "0.3"), (4, "0.45"), (5, "0.9")], "doc_id long, text string")
    kept = {r["doc_id"] for r in toxicity.without_toxic(spark, scores, "").collect()}
    assert kept == {r["doc_id"] for r in toxicity.document_toxicity(spark, "").collect() if not r["predicted"]} == {1, 2}


def test_repeated_rows_are_one_text_to_passage_removal(spark):
    one, shared = prose(60), prose(40)
    rows = [(1, f"{one} {shared}"), (1, f"{one} {shared}"), (2, f"{shared} {prose(50)}")]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"] > 0) for r in got) == [(1, False), (1, False), (2, True)]
