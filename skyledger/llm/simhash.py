"""Near-duplicate documents by SimHash fingerprints and an index of their bytes by position.

1. A document's fingerprint has a bit for each of 64 columns of its shingles'
   hashes: 1 if more than half of them have it.  Equal fingerprints are one
   class from here on, represented by the smallest id.
2. Fingerprints that differ in at most ``DISTANCE`` = 4 of their 64 bits agree in
   at least 4 of their 8 bytes.  The inverted index lists fingerprints by the
   values of three bytes at once.  Whichever 4 bytes two fingerprints share,
   three of them are among the first 7, so the pair meets in a list.
3. Within a list the shared bytes of each pair are tallied.  Pairs that reach the
   guaranteed 4 are verified bit by bit.
4. A list of many near copies would grow pairs with the square of its length.  The
   fingerprints of lists longer than ``LIST_ROWS`` meet halfway instead: two of
   them are linked exactly if some third value is within 2 bits of both.
5. Components of the links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from skyledger.llm.components import connected_components
from skyledger.llm.storage import saved
from skyledger.llm.streams import edges, whole_groups
from skyledger.session import share_package

WORDS = 4
SEED = 42
BITS, BYTES = 64, 8
DISTANCE = 4
SHARED_BYTES = BYTES - DISTANCE
LIST_ROWS = 1_000
SHORT_LIST = 8
HASHES_AT_ONCE = 1 << 16

_HALFWAY = np.array([sum(1 << bit for bit in bits) for n in range(DISTANCE // 2 + 1)
                     for bits in combinations(range(BITS), n)], np.uint64)


def fingerprint(text: str | None) -> int:
    """The SimHash fingerprint of a text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + at for at, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[WORDS - 1:] or ends[-1:]
    ones, n = np.zeros(BITS, np.int64), len(last)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at:min(n, at + HASHES_AT_ONCE)], last[at:])
        hashes = b"".join([xxh64_digest(joined[start:end], SEED) for start, end in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def near(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which fingerprints share enough bytes by position and then differ in few enough bits."""
    difference = np.bitwise_xor(one, others)
    shared = (difference.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    found = shared >= SHARED_BYTES
    found[found] = np.bitwise_count(difference[found]) <= DISTANCE
    return found


def spanning_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together whatever hangs together: each fingerprint is reached once."""
    left, reached = np.arange(1, len(prints)), [0]
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        found = near(prints[at], prints[left])
        yield np.full(found.sum(), at), left[found]
        reached.extend(left[found])
        left = left[~found]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each list; short lists are compared all at once."""
    for table in whole_groups(batches, "positions", "bytes"):
        ids, prints = (table[name].to_numpy() for name in ("id", "print"))
        prints = prints.view(np.uint64)
        starts = edges([table[name].to_numpy() for name in ("positions", "bytes")])
        sizes = np.diff(starts)
        ends = np.repeat(starts[1:], np.where(sizes <= SHORT_LIST, sizes, 0))
        rows = np.flatnonzero(np.repeat(sizes <= SHORT_LIST, sizes))
        found = []
        for step in range(1, SHORT_LIST):
            inside = rows + step < ends
            rows, ends = rows[inside], ends[inside]
            linked = rows[near(prints[rows], prints[rows + step])]
            found.append((linked, linked + step))
        for at in np.flatnonzero(sizes > SHORT_LIST):
            found += [(starts[at] + a, starts[at] + b) for a, b in spanning_links(prints[starts[at]:starts[at + 1]])]
        a, b = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _halfway(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            part = batch.slice(start, 100)
            values = part.column(1).to_numpy().view(np.uint64)[:, None] ^ _HALFWAY
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column(0).to_numpy(), len(_HALFWAY))),
                                              pa.array(values.ravel().view(np.int64))], ["id", "value"])


def shared_lists(prints: DataFrame) -> DataFrame:
    """The index: every fingerprint (id, print) in each of its lists that has other members, and their number."""
    choices = [sum(0xFF << 8 * byte for byte in chosen) for chosen in combinations(range(BYTES - 1), SHARED_BYTES - 1)]
    lists = prints.select("id", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(x)) for x in choices]))
                          .alias("positions", "bytes"))
    key = ["positions", "bytes"]
    shared = lists.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    # The planner takes the lists to be as small as the fingerprints and would broadcast them.
    return lists.join(shared.hint("merge"), key)


def links(prints: DataFrame, list_rows: int = LIST_ROWS) -> DataFrame:
    """(a, b): links between distinct fingerprints (id, print), enough to connect all that are connected."""
    key = ["positions", "bytes"]
    lists = saved(shared_lists(prints), "lists")
    short = (lists.where(F.col("members") <= list_rows).drop("members").repartition(*key).sortWithinPartitions(*key)
             .mapInArrow(_links, "a long, b long"))
    # A value has at most as many fingerprints within 2 bits as there are ways to change 2 bits.
    crowded = lists.where(F.col("members") > list_rows).select("id", "print").distinct()
    met = (crowded.mapInArrow(_halfway, "id long, value long").groupBy("value")
           .agg(F.min("id").alias("a"), F.collect_list("id").alias("near")).where(F.size("near") > 1)
           .select("a", F.explode("near").alias("b")).where("a <> b"))
    return short.unionByName(met).distinct()


def simhash_duplicates(docs: DataFrame, list_rows: int = LIST_ROWS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Words lie between ASCII white space, with A-Z as a-z, and shingles
    are four words long; a shorter text is one shingle.  Null, empty and
    white-space texts have the fingerprint 0 and are linked like any other.
    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  A very long text is read in pieces of ``HASHES_AT_ONCE`` shingles.
    An empty table gives an empty result.
    """
    share_package(docs.sparkSession)
    described = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                      .mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    prints = saved(described.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    groups = connected_components(links(prints, list_rows))
    classes = prints.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return described.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
