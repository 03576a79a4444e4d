"""Hard negatives for training retrieval models: other labels' vectors nearly as near as the positives.

1. The anchors of a label are joined by a spanning tree of short edges.
2. Vectors are dealt into shards, and every shard meets every tree, parents
   before their children.  A vector's score with an anchor differs from its score
   with the parent anchor by no more than the edge's length times the vector's
   norm.  Only vectors whose bounds overlap the wanted window are scored again.
3. The first search finds each anchor's positives.  The second takes the window
   below each positive's score and finds the first vectors of other labels in it.

Components are rounded down to multiples of 1/``SCALE``, so scores are whole
numbers and ties are well defined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import saved
from skyledger.llm.streams import edges, whole_groups
from skyledger.session import share_package

SCALE = 256
POSITIVES = NEGATIVES = 5
LEAST_PERCENT = 80
SHARD_COMPONENTS = 1 << 22
TREE_ANCHORS = 1_024

TREE = "size int, label long, part long, place int, vec_id long, vector array<long>, parent int, edge double"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
STREAM = ["shard", "size", "kind", "label", "part"]


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in the order of visits, each one's parent as a place in it (-1: none), and the edges' lengths.

    Every row hangs on the nearest of those before it (Prim's algorithm).  The
    largest branch is visited last, so that few parents are waited for at a time.
    """
    n = len(points)
    distance, hook, outside = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    added = []
    at = 0
    for _ in range(n):
        outside[at] = False
        added.append(at)
        away = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = outside & (away < distance)
        distance[closer], hook[closer] = away[closer], at
        at = int(np.argmin(np.where(outside, distance, np.inf)))
    below = np.ones(n, np.int64)
    branches: list[list[int]] = [[] for _ in range(n)]
    for at in reversed(added[1:]):
        below[hook[at]] += below[at]
        branches[hook[at]].append(at)
    order, waiting = [], [0]
    while waiting:
        at = waiting.pop()
        order.append(at)
        waiting += sorted(branches[at], key=below.__getitem__, reverse=True)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    order = np.array(order)
    return order, np.where(hook[order] < 0, -1, place[hook[order]]), np.where(hook[order] < 0, np.inf, distance[order])


def _with_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    anchors = anchors.sort_values("vec_id", ignore_index=True)
    order, parent, edge = spanning_tree(np.stack(anchors["vector"].to_numpy()).astype(float))
    return anchors.iloc[order].assign(place=np.arange(len(order)), parent=parent, edge=edge)


def matrix(table: pa.Table, size: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, size)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k largest scores are, largest first; earlier ones win ties."""
    found = np.arange(len(scores))
    if len(scores) > k:
        found = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
    return found[np.argsort(-scores[found], kind="stable")][:k]


def search_tree(ids: np.ndarray, points: np.ndarray, norms: np.ndarray, anchors: pa.Table, vectors: np.ndarray,
                k: int) -> Iterator[tuple]:
    """Rows of ``FOUND`` for the anchors of one tree; ``ids`` rise.

    An anchor without windows wants the k best of all scores.
    """
    own, parents, lengths = (anchors[name].to_numpy() for name in ("vec_id", "parent", "edge"))
    children = np.bincount(parents + 1, minlength=len(parents) + 1)[1:]
    largest = max(np.abs(points).max(initial=0), np.abs(vectors).max(initial=0))
    exact = points.shape[1] * float(largest) ** 2 < 2 ** 53
    floats = points.astype(float) if exact else points
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at, windows in enumerate(anchors["windows"].to_pylist()):
        if parents[at] < 0 or not exact:
            low, high = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
        else:
            low, high = bounds[parents[at]]
            reach = lengths[at] * norms * (1 + 1e-9)
            low, high = low - reach, high + reach
            children[parents[at]] -= 1
            if not children[parents[at]]:
                del bounds[parents[at]]
        if windows is None:
            # At least k others score no less than the least of the k + 1 largest lower bounds.
            wanted = [(None, None, np.partition(low, -k - 1)[-k - 1] if len(low) > k else -np.inf, np.inf)]
        else:
            wanted = [(x["vec_id"], x["score"], -(-LEAST_PERCENT * x["score"] // 100), x["score"]) for x in windows]
        least, most = min((x[2] for x in wanted), default=np.inf), max((x[3] for x in wanted), default=-np.inf)
        rows = np.flatnonzero((high >= least) & (low <= most))
        scores = (floats if len(rows) == len(ids) else floats[rows]) @ vectors[at].astype(floats.dtype)
        if exact and children[at]:
            low[rows] = high[rows] = scores
            bounds[at] = low, high
        other = ids[rows] != own[at]
        rows, scores = rows[other], scores[other].astype(np.int64)
        for positive, score, least, most in wanted:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for found in inside[best(scores[inside], k)]:
                yield own[at], positive, score, ids[rows[found]], scores[found]


def searcher(k: int, same_label: bool):
    """Search of a stream that brings each shard's vectors before the trees."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids = None, np.empty(0, np.int64)
        for table in whole_groups(batches, *STREAM):
            keys = [table[name].to_numpy() for name in STREAM]
            starts = edges(keys)
            for start, end in zip(starts[:-1], starts[1:]):
                here, size, kind, label = (int(key[start]) for key in keys[:4])
                group = table.slice(start, end - start)
                vectors = matrix(group, size)
                if kind == 0:
                    order = np.argsort(group["vec_id"].to_numpy())
                    shard, ids, points = (here, size), group["vec_id"].to_numpy()[order], vectors[order]
                    labels, norms = group["own_label"].to_numpy()[order], np.sqrt((points.astype(float) ** 2).sum(axis=1))
                elif shard == (here, size):
                    part = (labels == label) == same_label
                    found = [*search_tree(ids[part], points[part], norms[part], group, vectors, k)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                                         [column.split()[0] for column in FOUND.split(", ")])

    return search


def first_in_windows(vectors: DataFrame, trees: DataFrame, shards: int, k: int, same_label: bool) -> DataFrame:
    """For every anchor and window of ``trees`` the k best of ``vectors``, with their ``rank``."""
    none = F.lit(None)
    windows = trees.schema["windows"].dataType
    rows = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "size", F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("label"), F.lit(0).cast("long").alias("part"), F.lit(0).alias("place"), "vec_id",
        "vector", F.col("label").alias("own_label"), none.cast("int").alias("parent"), none.cast("double").alias("edge"),
        none.cast(windows).alias("windows"))
    asked = trees.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "size", F.lit(1).alias("kind"), "label", "part",
        "place", "vec_id", "vector", F.col("label").alias("own_label"), "parent", "edge", "windows")
    found = (rows.unionByName(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions(*STREAM, "place")
             .mapInArrow(searcher(k, same_label), FOUND))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, vector, size of the labelled vectors whose components are all finite."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * SCALE).cast("long"))
    return (vectors.where("vec_id is not null and label is not null and embedding is not null")
            .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    whole.alias("vector"), F.size("embedding").alias("size")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` holds vec_id (unique), embedding and an integer label; other
    columns are ignored.  ``is_anchor`` is a condition on vec_id.  An anchor's
    positives are the ``POSITIVES`` other vectors of its label with the largest
    inner product, its negatives for a positive the first ``NEGATIVES`` of other
    labels that score between ``LEAST_PERCENT`` % of the positive's score and all of
    it.  Ties go to the smaller vec_id.  Rows with a null id, label or vector, or a
    component that is null or not finite, take no part.  Vectors meet only vectors
    with as many components.  Scores must fit into 64 bits.  An anchor without
    positives or negatives gives no row, and an empty table an empty result.
    """
    spark = vectors.sparkSession
    share_package(spark)
    usable = saved(usable_vectors(vectors), "vectors")
    components = usable.agg(F.sum("size")).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-components // SHARD_COMPONENTS))

    anchors = usable.where(is_anchor)
    parts = anchors.groupBy("size", "label").agg(F.ceil(F.count(F.lit(1)) / TREE_ANCHORS).alias("parts"))
    trees = saved(anchors.join(parts, ["size", "label"])
                  .select("size", "label", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"), "vec_id", "vector")
                  .groupBy("size", "label", "part").applyInPandas(_with_tree, TREE), "trees")

    window = "array<struct<vec_id:bigint,score:bigint>>"
    positives = saved(first_in_windows(usable, trees.withColumn("windows", F.lit(None).cast(window)), shards, POSITIVES, True)
                      .select("anchor_id", "vec_id", "score"), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("windows"))
    # Anchors without positives stay in their trees, as others may hang on them; they want nothing.
    asked = trees.join(windows, "vec_id", "left").withColumn("windows", F.coalesce("windows", F.array().cast(window)))
    negatives = first_in_windows(usable, asked, shards, NEGATIVES, False)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                            F.col("score").alias("negative_score"))
