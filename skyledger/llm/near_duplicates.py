"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

1. Every document becomes its set of five-word shingles.  Documents with equal
   sets are one class from here on, represented by the smallest id.
2. A signature takes two permutations: the first deals shingles to places on a
   circle, the second gives every place a rank.  Coordinate k is the lowest
   rank among a document's places, all moved on by k.
3. Coordinates are banded.  Classes that agree on a whole band share a bucket.
4. Each class is compared exactly with the smallest member of its buckets.
   Where a bucket's members then still lie in different components, blocks of
   them are compared across components inside tasks that hand on nothing but
   the links they find.
5. Components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.hashing import mix, space_words, text_blocks
from skyledger.llm.storage import saved, saved_ids
from skyledger.session import share_package

WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 40
ROWS = 5
PLACES = 1 << 20
BLOCK = 1_500

_WEIGHTS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SHORT = mix(np.arange(101, 101 + WORDS, dtype=np.uint64))
_BAND_WEIGHTS = mix(np.arange(201, 201 + ROWS, dtype=np.uint64)) | np.uint64(1)
_BAND_TAGS = mix(np.arange(301, 301 + BANDS, dtype=np.uint64))
_circle: list[np.ndarray] = []


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Fewer than five words make one shingle; no words make none.
    """
    for first, end, data, offsets in text_blocks(column):
        words, bounds = space_words(data, offsets)
        counts = np.diff(bounds)
        long = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            long += words[k:k + len(long)] * _WEIGHTS[k]
        long = mix(long)
        for row in range(end - first):
            at, n = bounds[row], counts[row]
            if n >= WORDS:
                yield np.unique(long[at:at + n - WORDS + 1])
            elif n:
                yield mix((words[at:at + n] * _WEIGHTS[:n]).sum(keepdims=True) + _SHORT[n])
            else:
                yield np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of a document's circulant MinHash signature."""
    if not _circle:
        ranks = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
        turns = np.concatenate([ranks, ranks[:BANDS * ROWS]])
        _circle.append(np.lib.stride_tricks.sliding_window_view(turns, BANDS * ROWS))
    places = (shingles >> np.uint64(64 - 20)).astype(np.int64)
    signature = np.full(BANDS * ROWS, PLACES, np.uint32)
    for start in range(0, len(places), 2048):
        np.minimum(signature, _circle[0][places[start:start + 2048]].min(axis=0), out=signature)
    banded = signature.reshape(BANDS, ROWS).astype(np.uint64)
    return mix((banded * _BAND_WEIGHTS).sum(axis=1) + _BAND_TAGS).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            sizes, low, high, bands = [], [], [], []
            for shingles in shingle_sets(part.column(1)):
                sizes.append(len(shingles))
                low.append(np.bitwise_xor.reduce(mix(shingles), initial=np.uint64(0)))
                high.append(mix(shingles + np.uint64(77)).sum(dtype=np.uint64))
                bands.append(band_keys(shingles) if len(shingles) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                part.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, bands)]).astype(np.int32),
                                         pa.array(np.concatenate(bands or [np.empty(0, np.int64)]))),
            ], ["doc_id", "n_shingles", "low", "high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.int64()), pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())],
                ["id", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = []
        for one, other in zip(batch.column(2), batch.column(3)):
            one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            if len(one) > len(other):
                one, other = other, one
            at = np.searchsorted(other, one)
            shared.append(int((other[np.minimum(at, len(other) - 1)] == one).sum()))
        sizes = [pa.array([len(x.as_buffer()) // 8 for x in batch.column(i)], pa.int64()) for i in (2, 3)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.int64()), *sizes],
                                         ["a", "b", "shared", "size_a", "size_b"])


def compared(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their exact Jaccard similarity and whether that makes a link."""
    full = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b"))
    found = full.mapInArrow(_compare, "a long, b long, shared long, size_a long, size_b long")
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return found.select("a", "b", (F.col("shared") / union).alias("similarity"),
                        (100 * F.col("shared") >= SIMILARITY_PERCENT * union).alias("linked"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Null, empty and white-space texts have no shingles, link with
    nothing and are kept.  An empty table gives an empty result.  Two documents
    are linked when they share at least 75 % of their joint five-word shingles;
    of every group of linked documents the one with the smallest id is kept.
    """
    share_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    described = saved(docs.mapInArrow(_describe, "doc_id long, n_shingles long, low long, high long, bands array<long>"),
                      "signatures")
    same = ["n_shingles", "low", "high"]
    classes = saved(described.where("n_shingles > 0").groupBy(*same)
                    .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")
    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members"))
    buckets = saved(buckets.join(shared.where("members > 1").drop("members"), "bucket"), "buckets")

    # Only texts that share a bucket are read again, once, for their whole sets.
    texts = docs.join(saved_ids(buckets.select(F.col("id").alias("doc_id")), "members"), "doc_id", "left_semi")
    sets = saved(texts.select("doc_id", "text").mapInArrow(_sets, "id long, shingles binary"), "shingles")
    pairs = buckets.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    first = saved(compared(sets, pairs), "compared")
    links = first.where("linked").select("a", "b")
    groups = saved(connected_components(links), "groups")
    groups = connected_components(links.unionByName(_remaining_links(sets, buckets, first, groups)))

    members = described.join(classes.select(*same, "id"), same, "left").join(
        groups.select(F.col("node").alias("id"), "component"), "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"),
                          (component == F.col("doc_id")).alias("kept"))


def _remaining_links(sets: DataFrame, buckets: DataFrame, first: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between members of a bucket that lie in different components so far.

    A large bucket is dealt into parts, and every two parts meet in a task.
    """
    placed = (buckets.where("id <> hub").join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
              .join(first.select(F.col("a").alias("hub"), F.col("b").alias("id"), "similarity"), ["hub", "id"])
              .select("bucket", "id", F.coalesce("component", "id").alias("component"), "similarity"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                          F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
             .where("x < y").select("bucket", "parts"))
    placed = saved(placed.join(mixed, "bucket"), "open")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = (placed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .join(sets, "id"))
    return dealt.groupBy("bucket", "low", "high").applyInPandas(_links_across, "a long, b long")


def _links_across(rows: pd.DataFrame) -> pd.DataFrame:
    """Links across components in one block; one for each document and component suffices.

    A pair is compared in the first of its common buckets only.  The Jaccard
    distance is a metric: two members whose distances to the bucket's smallest
    member differ by more than a link's distance can't be linked.
    """
    rows = rows.sort_values("id")
    ids, groups, near = rows["id"].to_numpy(), rows["component"].to_numpy(), rows["similarity"].to_numpy()
    part, crossing = rows["part"].to_numpy(), rows["low"].iloc[0] != rows["high"].iloc[0]
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    known, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    bands = np.stack([band_keys(x) for x in sets])
    earlier = bands[:, :int(np.flatnonzero(bands[0] == rows["bucket"].iloc[0])[0])]
    values, counts = np.unique(groups, return_counts=True)
    largest = groups == values[counts.argmax()]
    reach = 1 - SIMILARITY_PERCENT / 100 + 1e-9
    held = np.zeros(len(known), bool)
    links = []
    for i in np.flatnonzero(~largest):
        open_to = (groups != groups[i]) & (np.abs(near - near[i]) <= reach)
        open_to &= 100 * np.minimum(sizes, sizes[i]) >= SIMILARITY_PERCENT * np.maximum(sizes, sizes[i])
        open_to &= largest | (np.arange(len(ids)) > i)
        if crossing:
            open_to &= part != part[i]
        others = np.flatnonzero(open_to)
        others = others[~(earlier[others] == earlier[i]).any(axis=1)]
        if not len(others):
            continue
        own = shingles[starts[i]:starts[i] + sizes[i]]
        held[own] = True
        ends = np.cumsum(sizes[others])
        places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
        shared = np.add.reduceat(held[shingles[places]].astype(np.int64), ends - sizes[others])
        held[own] = False
        linked = others[100 * shared >= SIMILARITY_PERCENT * (sizes[others] + sizes[i] - shared)]
        links += [(ids[i], ids[j]) for j in linked[np.unique(groups[linked], return_index=True)[1]]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
