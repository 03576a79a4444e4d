"""Pages with loose markup, list entries as URLs, very short benchmark items, vectors of several sizes.

All pages, addresses, texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import zlib
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.html_text import extract_text, page_blocks
from skyledger.llm.packing import token_bytes
from skyledger.llm.tokenizer_files import open_merger
from skyledger.llm.toxicity import score_toxicity
from skyledger.llm.url_filters import filter_urls
from skyledger.llm.vector_search import nearest_vectors

PAGES = {
    "<article><p>One</p><datalist><option value=1>x<option>y</datalist><p>Two</p></article>": "One\nTwo",
    '<article><section data-title="The hidden cost">kept</section><p hidden>no</p></article>': "kept",
    '<article><p title="5" tall">Hello</p></article>': "Hello",
    "<article>Let <math><mi>x</mi>=<mn>2</mn></math> be</article>": "Let x=2 be",
    "<article>a <button>b <p>c": "a b\nc",
    "<article>3 < 4 and 5 > 4": "3 < 4 and 5 > 4",
    "<article>a<!-- <b> -->b<script>if (a < b) c</script> c": "ab c",
}


def test_loose_markup_loses_no_text(spark):
    pages = spark.createDataFrame([(i, "http://a.example/", page) for i, page in enumerate(PAGES)],
                                  "page_id long, url string, html string")
    assert {row.page_id: row.text for row in extract_text(pages).collect()} == dict(enumerate(PAGES.values()))


@pytest.mark.parametrize("part", ["<", "<a ", "<!", '<a b=">" ', "<a b='", "<svg>", "<!--"])
def test_long_broken_pages_take_time_by_their_length(part):
    start = time.process_time()
    list(page_blocks("<main>" + part * (1_000_000 // len(part))))
    assert time.process_time() - start < 10


def test_list_entries_are_read_like_urls(spark):
    day = datetime(2024, 1, 1)
    entries = ["bad.example/x/", "http://Worse.example", "https://me@port.example:8080/a//b?q#f"]
    changes = spark.createDataFrame([("l", entry, day, True) for entry in entries * 2],
                                    "list string, entry string, changed_at timestamp, added boolean")
    urls = {"http://bad.example/x": True, "bad.example/x/y": True, "http://bad.example/z": False,
            "https://www.worse.example/": True, "http://port.example/a/b/c": True, "http://port.example/a": False}
    captures = spark.createDataFrame([(i, url, datetime(2024, 2, 1), "clash") for i, url in enumerate(urls)],
                                     "capture_id long, url string, fetched_at timestamp, entry string")
    assert {row.url: row.blocked for row in filter_urls(captures, changes).collect()} == urls
    assert filter_urls(captures.limit(0), changes).count() == 0


def test_items_of_a_few_words_prove_no_copy(spark):
    docs = spark.createDataFrame([(1, "I asked why? and then what is the capital of France? he said"), (2, "why? " * 300)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Why?"), (2, "What is the capital of France?"), (3, ""), (4, None)],
                                  "item_id long, text string")
    assert {(row.doc_id, row.item_id) for row in find_contamination(docs, items).collect()} == {(1, 2)}
    assert find_contamination(docs.limit(0), items).count() == 0


def test_vectors_of_every_size_and_length_are_searched_exactly(spark):
    rng = np.random.default_rng(9)
    rows = {i: rng.normal(size=8 if i % 3 else 3) * (1e9 if i == 7 else 1e-6 if i % 2 else 1) for i in range(400)}
    vectors = spark.createDataFrame([(i, x.tolist(), i) for i, x in rows.items()], "vec_id long, embedding array<double>, size int")
    got = {}
    for row in nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    for query in range(0, 400, 20):
        others = [(-float(rows[query] @ x), i) for i, x in rows.items() if i != query and len(x) == len(rows[query])]
        assert got[query] == [i for _, i in sorted(others)[:5]]


def test_a_labelled_text_is_no_evidence_for_itself(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["tree", "river", "stone", "cloud", "grass", "wind"], k=12)) for _ in range(60)]
    toxic = [i for i in range(60) if i % 5 == 0]
    docs = spark.createDataFrame([(i, text + (" vile scum" if i in toxic else "")) for i, text in enumerate(texts)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(60)], "doc_id long, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert all(row.doc_id not in row.evidence for row in rows)
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows)
    assert {row.doc_id for row in rows if row.predicted} == set(toxic)


def test_the_fast_merger_gives_the_library_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = SimpleNamespace(value=("byte", file.read()))
    library, merger = Tokenizer.from_str(shared.value[1]), open_merger(shared)
    rng = random.Random(6)
    signs = list("aZé漢9٣½ \t\n\r\x0b\x0c\x1c\x1f\x85   　﻿​'.,<|>s") + ["'ll", "don't", "<|endoftext|>", "🙂", "é"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(20_000)] + ["x" * 5_000, " " * 5_000, "ab " * 9_000]
    assert merger is not None
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert token_bytes(text, library, merger) == np.array(ids, "<u4").tobytes(), repr(text[:80])
