"""The training-data operators against brute force, exact round trips and held-out labels.

All texts, pages, addresses and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_dir
from skyledger.llm import toxicity
from skyledger.llm.components import connected_components
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.html_text import extract_text, repeated_runs
from skyledger.llm.importance_resampling import kth_largest, select_by_importance
from skyledger.llm.license_scan import scan_licenses
from skyledger.llm.near_duplicates import near_duplicates
from skyledger.llm.packing import fullest, minimum_slack, pack_documents
from skyledger.llm.storage import read_corpus
from skyledger.llm.token_counts import token_counts
from skyledger.llm.toxicity import BlockMaxIndex, score_toxicity
from skyledger.llm.url_filters import filter_urls
from skyledger.llm.vector_search import nearest_vectors

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("st", "nd", "rk", "ll", "m", "t")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def odd_texts() -> list[str | None]:
    return [None, "", "  \n\t ", "one", "a  b\n c d  ", "don't <|endoftext|> it's", "É́ ÇA ½x ŁÓDŹ", "x" * 5_000,
            "word " * 4_000, "tail \n", " lead", "same text here", "same text here"]


def documents(spark, texts, **extra):
    rows = [(i, text, *extra.values()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{name} string" for name in extra)]))


def test_token_counts_equal_the_library(spark):
    # Other white space, and control characters that are none to the tokenizer.
    texts = [*odd_texts(), "one\u00a0two\u2003three\u0085four\u3000 five", "one\x1ctwo \x1f three\x1d\tfour\u00a0five"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = token_counts(documents(spark, texts, n_tokens="clash", word="clash")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False)), repr(text[:40])
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 2048)
    assert len(rows) == len(texts)
    assert token_counts(documents(spark, [])).count() == 0


def test_packing_keeps_every_token_without_gaps(spark):
    rng = random.Random(1)
    texts = odd_texts() + [sentence(rng, rng.randint(1, 3_000)) for _ in range(60)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(documents(spark, texts, length="clash", slice="clash")).collect()
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 2048 for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for row in group:
            assert row.offset == at
            at += row.length
        assert at <= 2048
    assert pack_documents(documents(spark, [])).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        lengths = sorted(rng.choices(range(1, 15), k=rng.randint(1, 7)), reverse=True)
        room = rng.randint(0, 40)
        available = [(length, lengths.count(length)) for length in dict.fromkeys(lengths)]
        best = max(sum(c) for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n) if sum(c) <= room)
        chosen = fullest(available, room)
        assert sum(length * n for length, n in chosen.items()) == best
        assert all(n <= dict(available)[length] for length, n in chosen.items())
    counts = {7: 5, 5: 4, 3: 9, 1: 2}
    patterns = minimum_slack(counts, 10)
    assert {length: sum(t * c.get(length, 0) for t, c in patterns) for length in counts} == counts


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [sentence(rng, 60).split() for _ in range(6)]
    texts = odd_texts() + ["A b C", "a\tB c", "a b c d"]
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates(documents(spark, texts, bucket="clash", id="clash")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(130, 129), (200, 200), (7, 6)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 131)}


def labelled(spark):
    rng = random.Random(4)
    texts, toxic, good = [], [], []
    for i in range(400):
        words = sentence(rng, 40).split()
        toxic.append(i % 5 == 0)
        good.append(i % 7 != 0)
        if toxic[-1]:
            words[3:3] = rng.sample(["zork", "blarg", "quux", "vlim"], 3)
        texts.append(" ".join(words if good[-1] else [w + "!!" for w in words]))
    labels = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in enumerate(zip(good, toxic))] + [(None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    return documents(spark, texts + [None, ""], toxic="clash", quality="clash"), labels, toxic, good


def test_toxicity_on_held_out_documents(spark):
    docs, labels, toxic, _ = labelled(spark)
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == len(toxic) + 2 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < len(toxic)]
    assert np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.97
    assert all(zlib.crc32(str(i).encode()) % 4 != 2 for r in rows for i in r.evidence)
    assert score_toxicity(docs, labels.limit(0)).select("score").distinct().first()[0] == 0.5


def test_toxicity_from_a_few_examples(spark):
    # Made-up words stand for insults; clean texts use one of them too.
    rng = random.Random(9)
    texts = [sentence(rng, 30) + (" zork blarg" if i % 6 == 0 else " zork" if i % 20 == 1 else "") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(80)], "doc_id long, toxic int")
    rows = score_toxicity(documents(spark, texts), labels).collect()
    assert np.mean([r.predicted == (r.doc_id % 6 == 0) for r in rows if r.held_out]) > 0.9
    assert all(r.predicted for r in rows if r.held_out and r.doc_id % 6 == 0)


def test_toxicity_on_the_smallest_corpus(spark):
    docs, labels = (read_corpus(spark, data_dir("sf0.001"), name) for name in ("documents", "labels"))
    rows = score_toxicity(docs, labels).join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id").collect()
    assert sum(r.predicted for r in rows if r.toxic) >= 0.7 * sum(r.toxic for r in rows)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.1 * sum(not r.toxic for r in rows)


def test_block_max_search_equals_full_search():
    rng = np.random.default_rng(5)
    vectors = []
    for _ in range(300):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.sqrt((weights ** 2).sum())))
    index = BlockMaxIndex(vectors, np.arange(300), np.zeros(300, bool), 40)
    dense = np.zeros((300, 40))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    for terms, weights in vectors[:60]:
        full = dense[:, terms] @ weights
        best = np.lexsort((np.arange(300), -full.round(9)))[:15]
        rows, _ = index.nearest(terms, weights, 15)
        assert index.ids[rows].tolist() == best[full[best] > 0].tolist()


def test_importance_resampling_prefers_the_target(spark):
    docs, labels, _, good = labelled(spark)
    rows = {r.doc_id: r for r in select_by_importance(docs, labels).collect()}
    assert len(rows) == len(good) + 2
    assert np.mean([rows[i].selected == g for i, g in enumerate(good)]) > 0.97
    assert select_by_importance(docs, labels, k=25).where("selected").count() == 25
    assert select_by_importance(documents(spark, []), labels).count() == 0
    values = [random.Random(6).gauss(0, 1) for _ in range(500)] + [1.5] * 9
    frame = spark.createDataFrame([(v,) for v in values], "value double")
    assert [kth_largest(frame, k) for k in (1, 40, 509)] == [sorted(values, reverse=True)[k - 1] for k in (1, 40, 509)]


def test_benchmark_items_are_found_with_changed_values(spark):
    item = "If Anna walks 3.5 km in 12 minutes, how far does Anna walk in 40 minutes at that pace?"
    texts = [f"Some words first. {item} And more.",
             "If Bob walks 4 miles in 30 minutes, how far does Bob walk in 90 minutes at that pace?",
             "If Bob walks 4 miles in 30 minutes, how far does Carl walk in 90 minutes at that pace?",
             "how far does it go", None, "", item.upper()[:30]]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.changed_values > 0) for r in
             find_contamination(documents(spark, texts, item_id="clash", window="clash"), benchmark).collect()}
    assert found == {0: (7, False), 1: (7, True)}
    assert find_contamination(documents(spark, texts), benchmark.limit(0)).count() == 0


def leaks(spark, texts, *items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_contamination(documents(spark, texts), benchmark).collect()}


def test_short_items_and_lists_of_values_are_found(spark):
    items = ["Compute 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10", "What is the capital of France?", "Sort Anna, Bob, Carl, Dora, Emil, Fritz, Gina, Hans"]
    texts = [f"Before it. {item} After it." for item in items] + ["Compute 1 + 2 + 5 + 6 + 1 + 8 + 2 + 11", "The capital of France is large."]
    assert leaks(spark, texts, *items) == {(0, 0), (1, 1), (2, 2)}


def test_items_are_found_in_other_case_and_line_breaks(spark):
    item = "If Anna walks 3.5 km in 12 minutes, how far does Anna walk in 40 minutes at that pace?"
    texts = [item.lower(), item.upper(), item.replace(" ", "\n"), item.replace(" ", " \t "), item.upper().replace("40", "50")]
    assert leaks(spark, texts, item) == {(i, 0) for i in range(5)}


def test_excerpts_of_long_items_are_found(spark):
    words = sentence(random.Random(10), 500).split()
    texts = [" ".join(words[100:300]), " ".join(words[50:63]), " ".join(words[50:62]), " ".join(words[10:20] + ["x"] + words[21:31])]
    assert leaks(spark, texts, " ".join(words)) == {(0, 0), (1, 0)}


def test_page_text(spark):
    menu = "<div>Home News Sport Weather Travel Money Games Shop</div>"
    pages = [(i, "http://a.example/x", f"<body>{menu}<div><p>Own words number {i} of this&nbsp;page &amp; no\n other</p></div>")
             for i in range(6)]
    pages += [(10, None, None), (11, "u", ""), (12, "http://b.example", '<nav>m</nav><article><h1>T</h1><p>One<br>two<p>three'
              '<script>"</p>"</script><div class="comments"><p>no</p></div></article><aside>no</aside>'), (13, "u", "<p"), (14, "u", "a < b")]
    rows = {r.page_id: r for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")
                                               .withColumn("host", F.lit(1)).withColumn("main", F.lit(1))).collect()}
    assert all(rows[i].text == f"Own words number {i} of this page & no other" for i in range(6))
    assert rows[10].text == rows[11].text == "" and rows[12].text == "T\nOne two\nthree"
    assert all(r.n_chars == len(r.text) for r in rows.values()) and len(rows) == len(pages)


def test_sections_named_after_their_titles_stay(spark):
    kept = ['id="related-work"', 'id="search"', 'class="section social-history"', 'id="menu" class="text"', "class=notice-of-change"]
    dropped = ['class="comments"', 'class="x related-posts"', 'role="search"', "class='shareButtons'", 'class="text" hidden']
    source = "<article>" + "".join(f"<section {a}>{i}</section>" for i, a in enumerate(kept + dropped)) + "</article>"
    row = extract_text(spark.createDataFrame([(1, "u", source)], "page_id long, url string, html string")).first()
    assert row.text.split() == [str(i) for i in range(len(kept))]


def test_boilerplate_is_counted_over_the_whole_host(spark):
    rng = random.Random(11)
    note = "<div>Five pages of this host carry this very same line</div>"
    pages = [(i, f"http://{host}.example/{i}", f"<body>{note if i % 1_000 < 5 and i < 1_000 else ''}<p>{i} {rng.random()} own</p>")
             for host, ids in (("large", range(2_000)), ("small", range(10_000, 10_300))) for i in ids]
    pages += [(20_000 + i, f"http://small.example/{i}", f"<body>{note}<p>{i} own</p>") for i in range(5)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == len(pages) and all(r.text.endswith(" own") and "\n" not in r.text for r in rows)


def test_articles_lose_what_their_host_puts_into_most_of_them_and_keep_copies(spark):
    rng = random.Random(5)
    note = "Read all of our stories first and subscribe to the weekly letter"
    passage = "This passage of ten words was copied by some articles"

    def own():
        return " ".join(str(rng.random()) for _ in range(30))

    copy = own()
    texts = {("most", i): [own(), note, own()] for i in range(12)} | {("most", 12 + i): [copy, note] for i in range(5)}
    texts |= {("some", i): [own(), passage] if i < 6 else [own()] for i in range(14)}
    texts |= {("few", i): [own(), note] for i in range(9)} | {("copies", i): [copy, passage, f"Copy {i}"] for i in range(20)}
    texts |= {("large", i): [own(), *([note] if i % 3 else [passage])] for i in range(1_500)}
    pages = [(f"{host} {i}", f"http://{host}.example/{i}", "<article>" + "".join(f"<p>{text}</p>" for text in blocks) + "</article>")
             for (host, i), blocks in texts.items()]
    rows = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id string, url string, html string")).collect()}
    assert rows == {f"{host} {i}": "\n".join(text for text in blocks if text != note or host == "few")
                    for (host, i), blocks in texts.items()}


def test_repeated_runs_equal_brute_force():
    rng = np.random.default_rng(7)
    words, pages = rng.integers(0, 2, 400), np.sort(rng.integers(0, 12, 400))
    runs = {}
    for i in range(393):
        if pages[i] == pages[i + 7]:
            runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    expected = np.zeros(400, bool)
    for places in runs.values():
        if len({pages[i] for i in places}) >= 3:
            for i in places:
                expected[i:i + 8] = True
    assert (repeated_runs(words, pages, 3) == expected).all()


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/x.py", "no word on it"), ("z/y.py", None), ("a/own.py", "text\nLicensed under CC BY-NC 4.0.\ntext"), (None, "x"), ("q", "")]
    rows = {r.path: (r.license, r.basis, r.stated_in) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows["a/b/c/x.py"] == ("Apache-2.0", "inherited", "a/COPYING.txt")
    assert rows["z/y.py"] == rows["q"] == ("MIT", "inherited", "LICENSE")
    assert rows["a/own.py"] == ("CC-BY-NC-4.0", "own", "a/own.py") and rows[None] == (None, None, None)


def test_licenses_are_read_over_line_breaks(spark):
    header = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY."""
    kinds = {"GPL-3.0": ("", "3"), "GPL-2.0": ("", "2"), "LGPL-3.0": ("Lesser ", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "AGPL-3.0": ("Affero ", "3")}
    files = [(f"{name}/{i}", mark + header.format(*words).replace("\n", "\n" + mark) + "\ncode()")
             for name, words in kinds.items() for i, mark in enumerate(["", "# ", " * ", "// ", "dnl "])]
    rows = scan_licenses(spark.createDataFrame([("LICENSE", "Released under the MIT License."), *files], "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {"LICENSE": "MIT"} | {path: path.split("/")[0] for path, _ in files}


def test_licenses_that_share_sentences_are_told_apart(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
    clause = """
3. Neither the name of {} nor the names of its contributors may be used to endorse or
   promote products derived from this software without specific prior written permission.
"""
    grant = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted{}."
    files = {
        "BSD-2-Clause/a": bsd, "BSD-3-Clause/a": bsd + clause.format("the copyright holder"), "BSD-3-Clause/b": bsd + clause.format("Example Labs"),
        "0BSD/a": grant.format(""),
        "ISC/a": grant.format(", provided that the above\ncopyright notice and this permission notice appear in all copies"),
        "MIT/a": "# SPDX-License-Identifier: MIT\ncode()", "GPL-2.0/a": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        "GPL-3.0/a": "SPDX-License-Identifier: GPL-3.0+.", "BSD-2-Clause/b": "// SPDX-License-Identifier: BSD-2-Clause\n" + bsd + clause.format("X"),
        "MIT OR Apache-2.0/a": "// SPDX-License-Identifier: (MIT OR Apache-2.0)\n",
        "EPL-2.0/a": " * This program and the accompanying materials are made\n * available under the terms of the Eclipse Public License 2.0\n"
                     " * which is available at https://www.eclipse.org/legal/epl-2.0/",
        "GPL-3.0/b": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone may copy",
    }
    rows = scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {path: path.split("/")[0] for path in files}


def test_urls_are_judged_by_the_lists_of_their_time(spark):
    day = lambda n: datetime(2024, 1, 1 + n)
    changes = [("l", "Bad.example", day(2), True), ("l", "bad.example", day(5), False), ("l", "bad.example", day(5), True),
               ("l", "ok.example/x", day(0), True), ("l", None, day(0), True), ("l", "e.example", None, True)]
    captures = [(i, "https://u@www.BAD.example:80/p?q", day(i)) for i in range(8)] + [
        (10, "http://ok.example/x/y.html", day(1)), (11, "http://ok.example/xy", day(1)), (12, None, day(1)), (13, "http://bad.example", None), (14, "", day(3))]
    found = {r.capture_id for r in filter_urls(
        spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, added boolean")).where("blocked").collect()}
    assert found == {2, 3, 4, 10}


@pytest.mark.parametrize("relaxation", [1.0, 1.5])
def test_nearest_vectors_against_brute_force(spark, relaxation):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.normal(size=(900, 8)), np.repeat(rng.normal(size=(1, 8)), 40, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8),
                                                             (1060, [None] * 8), (1080, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("shard", F.lit("clash"))
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, relaxation=relaxation).orderBy("query_id", "rank").collect()
    recall = []
    for q in range(0, 940, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(940), -scores)) if i != q][:20]
        own = [r for r in found if r.query_id == q]
        recall.append(len({r.vec_id for r in own} & set(best)) / 20)
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]]) and [r["rank"] for r in own] == list(range(1, 21))
        assert relaxation > 1 or [r.vec_id for r in own] == best
    assert np.mean(recall) >= 0.9 and {r.query_id for r in found} == set(range(0, 940, 20))


@pytest.mark.parametrize("length", [1e-7, 1e7])
def test_nearest_vectors_of_any_length(spark, length):
    vectors = np.random.default_rng(12).normal(size=(400, 8)) * length
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    for q in range(0, 400, 100):
        best = [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]
        assert [r.vec_id for r in found if r.query_id == q] == best


def test_nearest_examples_equal_brute_force(monkeypatch):
    # Few full rows and small blocks, so that both kinds of terms and passed-over blocks occur.
    monkeypatch.setattr(toxicity, "FREQUENT_TERMS", 8)
    monkeypatch.setattr(toxicity, "FIRST_BLOCKS", 1)
    rng = np.random.default_rng(3)

    def vector():
        terms = np.unique((60 * rng.random(rng.integers(1, 9)) ** 2).astype(np.int64))
        weights = rng.random(len(terms)) + 0.1
        return terms, weights / np.sqrt((weights ** 2).sum())

    examples = [vector() for _ in range(1_000)]
    examples += examples[:50]
    dense = np.zeros((len(examples), 60))
    for row, (terms, weights) in enumerate(examples):
        dense[row, terms] = weights
    ids = rng.permutation(len(examples))
    index = toxicity.BlockMaxIndex(examples, ids, ids % 2 == 0, 60)
    for terms, weights in [vector() for _ in range(100)]:
        cosines = (dense[:, terms] @ weights).round(9)
        order = [row for row in np.lexsort((ids, -cosines)) if cosines[row] > 0][:16]
        rows, found = index.nearest(terms, weights, 16)
        assert index.ids[rows].tolist() == ids[order].tolist() and np.allclose(found, cosines[order])
