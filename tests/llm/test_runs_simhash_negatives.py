"""Periodic runs, SimHash groups and hard negatives against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.hard_negatives import mine_hard_negatives, spanning_tree
from skyledger.llm.periodic_runs import find_runs, periodic_runs
from skyledger.llm.simhash import shared_lists, simhash_duplicates
from skyledger.llm.streams import whole_groups


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# ----------------------------------------------------------------------------- periodic runs

def runs_by_comparison(words) -> list[tuple[int, int, int]]:
    """Every stretch of equal words one period apart, for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_the_comparison_of_all_periods():
    rng = random.Random(13)
    for _ in range(1_500):
        letters = rng.choice([1, 2, 3, 8])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = [rng.randrange(letters) for _ in range(rng.randint(1, 9))] * rng.randint(1, 9)
        assert find_runs(np.array(words, np.int64)) == runs_by_comparison(words), words


def test_periodic_runs_of_odd_texts(spark):
    line = "to be or not to be that is the question"
    texts = [None, "", " \n", "one", "na " * 50_000, f"so {line}\n{line}\r\n {line} then", f"{line} {line}", line,
             "A a " * 6, "É é x " * 8, f"{line} {line}"]
    rows = spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, start string, n_runs int")
    got = periodic_runs(rows).collect()
    assert len(got) == len(texts)
    for row in got:
        words = split(texts[row.doc_id])
        runs = [(0, 50_000, 1)] if row.doc_id == 4 else runs_by_comparison(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(word for at, word in enumerate(words) if at not in dropped)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        if runs:
            start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (start, length, period, 1000 * length // period)
        else:
            assert row.start is row.length is row.period is row.exponent_milli is None
    assert periodic_runs(rows.limit(0)).count() == 0


# ----------------------------------------------------------------------------- SimHash

def fingerprint_by_bits(text) -> int:
    words = split(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints: dict[int, int]) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    for doc in sorted(prints):
        for other in sorted(prints):
            if other > doc and (prints[doc] ^ prints[other]).bit_count() <= 4 and group[doc] != group[other]:
                low, high = sorted((group[doc], group[other]))
                group = {each: low if old == high else old for each, old in group.items()}
    return group


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    base = [str(rng.randrange(1_000)) for _ in range(300)]
    texts = [None, "", " \t", "One two", "one TWO", "one two three four", "É é É é É", "w " * 20_000]
    for _ in range(250):  # near copies of one text, some of them equal
        words = base[:rng.choice([50, 300])]
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = str(rng.randrange(9_999))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(3 * i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, print int")
    prints = {3 * i: fingerprint_by_bits(text) for i, text in enumerate(texts)}
    groups = groups_by_all_pairs(prints)
    for list_rows in (1_000, 10):  # compared within lists, and met halfway
        got = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash_duplicates(docs, list_rows).collect()}
        assert got == {doc: (f"{prints[doc]:016x}", groups[doc]) for doc in prints}
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_a_sorted_stream_is_cut_between_groups():
    rng = random.Random(2)
    keys = sorted(rng.randrange(12) for _ in range(200))
    table = pa.table({"key": keys, "at": range(len(keys))})
    for size in (1, 3, 17, 500):
        groups = [part["key"].to_pylist() for part in whole_groups(iter(table.to_batches(size)), "key")]
        assert sum(groups, []) == keys
        assert all(one[-1] < other[0] for one, other in zip(groups, groups[1:]))


def test_the_index_is_never_broadcast(spark):
    prints = spark.range(1_000).select("id", F.xxhash64("id").alias("print"))
    assert "Broadcast" not in shared_lists(prints)._jdf.queryExecution().executedPlan().toString()


# ----------------------------------------------------------------------------- hard negatives

def negatives_by_sorting(rows, every: int) -> set[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
              if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for anchor, own, vector in usable:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in usable
                        if i != anchor and len(other) == len(vector))
        for minus, positive, _ in [x for x in ranked if x[2] == own][:5]:
            inside = [x for x in ranked if x[2] != own and -80 * minus <= -100 * x[0] <= -100 * minus]
            found |= {(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(inside[:5], 1)}
    return found


def test_hard_negatives_equal_sorting_everything(spark):
    rng = random.Random(12)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):  # repeated vectors make ties, some vectors are shorter
        vector = [x + rng.gauss(0, rng.choice([0, 0.05, 0.3])) for x in rng.choice(centres)]
        rows.append((i, vector if i % 50 else vector[:3], rng.randrange(4)))
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [math.nan] * 6, 1), (1030, [0.0] * 6, None),
             (1040, [0.0] * 6, 2), (1050, [1e6] * 6, 2), (1060, [], 2), (1070, [], 2), (1080, [], 1)]
    vectors = spark.createDataFrame([(*row, "clash", 0) for row in rows],
                                    "vec_id long, embedding array<double>, label int, size string, part int")
    got = [tuple(row) for row in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_by_sorting(rows, 10)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_a_spanning_tree_visits_parents_first():
    points = np.random.default_rng(4).normal(size=(60, 3))
    order, parent, edge = spanning_tree(points)
    assert sorted(order) == list(range(60)) and parent[0] == -1
    for at in range(1, 60):
        assert parent[at] < at
        assert np.isclose(edge[at], np.linalg.norm(points[order[at]] - points[order[parent[at]]]))
