"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch whose words equal those one period earlier, at least two
periods and ``LEAST_WORDS`` words long, that the neighbouring words don't carry on.

Two equal pieces of a text form a maximal pair if neither the words before nor
the words after them are equal too.  Where their distance is no greater than
their length they overlap or touch, and together they are exactly one run: both
ends are maximal already, so nothing has to be extended.  Maximal pairs are read
off the tree of LCP intervals of the text's suffix array, from the bottom up.
Every interval keeps its positions by the word on their left, so that two
intervals are paired only across different left words.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.session import share_package

LEAST_WORDS = 12
# A run of at least two periods and LEAST_WORDS words overlaps itself by at least this many words.
OVERLAP = LEAST_WORDS // 2
COLUMNS = ("n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string")


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before it.

    ``words`` are numbers, equal for equal words.  Ranks by 1, 2, 4, ... words
    are kept until all differ; common prefixes are put together from them.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while n and ranks[-1].max() < n - 1:
        ahead = np.zeros(n, np.int64)
        width = 1 << len(ranks) - 1
        if width < n:
            ahead[:n - width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + ahead, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    one, other, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        inside = np.flatnonzero(np.maximum(one, other) + (1 << level) <= n)
        same = inside[ranks[level][one[inside]] == ranks[level][other[inside]]]
        for moved in (one, other, common[1:]):
            moved[same] += 1 << level
    return order, common


class Interval:
    """Positions of equal pieces of text, all together and by the word on their left."""

    def __init__(self, position: int, left: int):
        self.positions = [position]
        self.by_left = {left: [position]}

    def partners(self, position: int, left: int, reach: int) -> Iterator[int]:
        """Positions within ``reach`` that have another word on their left."""
        first, end = bisect_left(self.positions, position - reach), bisect_right(self.positions, position + reach)
        if end - first <= len(self.by_left):
            own = self.by_left.get(left, [])
            for other in self.positions[first:end]:
                at = bisect_left(own, other)
                if at == len(own) or own[at] != other:
                    yield other
        else:
            for word, others in self.by_left.items():
                if word != left:
                    yield from others[bisect_left(others, position - reach):bisect_right(others, position + reach)]

    def add(self, other: Interval) -> None:
        for position in other.positions:
            insort(self.positions, position)
        for left, positions in other.by_left.items():
            own = self.by_left.setdefault(left, [])
            for position in positions:
                insort(own, position)


def pairs_in_group(order: list[int], common: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first position, distance, length) of maximal pairs whose distance is at most their length.

    ``order`` is a part of a suffix array and ``common`` holds what each suffix
    shares with the next; the last one shares nothing that counts.
    """
    open_intervals: list[tuple[int, Interval]] = []
    for position, shared in zip(order, common):
        interval = Interval(position, left[position])
        while open_intervals and open_intervals[-1][0] >= shared:
            length, larger = open_intervals.pop()
            if len(larger.positions) < len(interval.positions):
                larger, interval = interval, larger
            for word, positions in interval.by_left.items():
                for one in positions:
                    for other in larger.partners(one, word, length):
                        yield min(one, other), abs(one - other), length
            larger.add(interval)
            interval = larger
        open_intervals.append((shared, interval))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    order, common = suffix_array(words)
    edges = np.flatnonzero(common < OVERLAP)
    sizes = np.diff(np.append(edges, n))
    if sizes.max() == 1:
        return []
    left = np.concatenate([[-1], words[:-1]])

    # Only groups with different left words, and with two pieces close enough to touch, hold a run.
    group = np.repeat(np.arange(len(edges)), sizes)
    lefts = left[order]
    mixed = np.minimum.reduceat(lefts, edges) < np.maximum.reduceat(lefts, edges)
    by_place = np.lexsort((order, group))
    gaps = np.diff(order[by_place], append=0)
    gaps[np.append(edges[1:], n) - 1] = n
    near = np.minimum.reduceat(gaps, edges) <= np.maximum.reduceat(np.where(common < OVERLAP, 0, common), edges)
    shortest: dict[tuple[int, int], int] = {}
    lefts_by_position = left.tolist() if (mixed & near).any() else []
    for at in np.flatnonzero(mixed & near):
        part = slice(edges[at], edges[at] + sizes[at])
        shared = [*common[part][1:].tolist(), 0]
        for start, period, length in pairs_in_group(order[part].tolist(), shared, lefts_by_position):
            if period + length >= LEAST_WORDS:
                run = start, period + length
                shortest[run] = min(period, shortest.get(run, period))
    return sorted((start, length, period) for (start, length), period in shortest.items())


def describe(text: str | None) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    if runs:
        inside = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            inside[start + period] += 1
            inside[start + length] -= 1
        words = [words[at] for at in np.flatnonzero(np.cumsum(inside[:-1]) == 0)]
    start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
    return (len(runs), start, length, period, 1000 * length // period if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 5 + [pa.string()] * 2
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    for batch in batches:
        columns = zip(*[describe(text.as_py()) for text in batch.column(1)]) if batch.num_rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds))],
                                         ["doc_id", *names])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the text without repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and
    repeated rows stay repeated.  Words are what lies between ASCII white space.
    Of runs of equal length the first counts as the longest, then the one of the
    shortest period.  ``runs_sha256`` is over lines ``start,length,period``;
    ``collapsed_sha256`` is over the words that no run holds after its first
    period, joined by spaces.  Null and empty texts, and texts without runs, have
    no longest run (nulls) and the digest of an empty list.  A text is handled
    whole in its task, which takes about 150 bytes a word.  An empty table gives
    an empty result.
    """
    share_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_describe, f"doc_id {kind}, {COLUMNS}")
