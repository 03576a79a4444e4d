"""Nearest vectors by inner product with vantage-point trees.

Vectors are dealt into shards.  Each shard's tree splits its vectors by their
distance to a vantage point, near half and far half, down to small leaves.  One
more coordinate gives all vectors the same length, by which the largest inner
product becomes the smallest Euclidean distance and the triangle inequality
holds.  A search passes over a half that the inequality shows to be too far.
``relaxation`` multiplies the gap to that half before the comparison: larger
factors pass over more, and factor 1 finds exactly the nearest vectors.

Every block of queries meets every shard in a task of its own, which returns
the shard's best few per query; the best of those are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import saved
from skyledger.session import share_package

SHARD_ROWS = 20_000
QUERY_ROWS = 4_096
LEAF = 256
DIGITS = 12
RELAXATION = 1.0


def rounded(scores: np.ndarray) -> np.ndarray:
    """Scores to ``DIGITS`` digits of their own size, so that equal vectors tie wherever they are compared."""
    parts, powers = np.frexp(scores)
    return np.ldexp(parts.round(DIGITS), powers)


class VantagePointTree:
    """A tree over the rows of ``points``, whose ids break ties."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        self.squares = (points ** 2).sum(axis=1)
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage = self.points[rows[0]]
        far = np.sqrt(np.maximum(self.squares[rows] - 2 * self.points[rows] @ vantage + vantage @ vantage, 0))
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        return (vantage, far[order[half - 1]], far[order[half]],
                self._split(rows[order[:half]]), self._split(rows[order[half:]]))

    def search(self, best: "Nearest", relaxation: float) -> None:
        self._visit(self.root, np.arange(len(best.queries)), best, relaxation)

    def _visit(self, node, queries: np.ndarray, best: "Nearest", relaxation: float) -> None:
        if not len(queries):
            return
        if isinstance(node, np.ndarray):
            best.offer(queries, self.points[node], self.ids[node])
            return
        vantage, inner, outer, near, far = node
        away = np.sqrt(np.maximum(best.squares[queries] - 2 * best.queries[queries] @ vantage + vantage @ vantage, 0))
        inside = away <= (inner + outer) / 2
        gap_near, gap_far = relaxation * (away - inner), relaxation * (outer - away)
        self._visit(near, queries[inside], best, relaxation)
        self._visit(far, queries[~inside], best, relaxation)
        open_far, open_near = inside.copy(), ~inside
        open_far[inside] = gap_far[inside] <= best.reach(queries[inside])
        open_near[~inside] = gap_near[~inside] <= best.reach(queries[~inside])
        self._visit(far, queries[open_far], best, relaxation)
        self._visit(near, queries[open_near], best, relaxation)


class Nearest:
    """The best ``k`` neighbours so far of a block of queries; a vector is no neighbour of itself."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, radius: float):
        self.queries = np.column_stack([queries, np.zeros(len(queries))])
        self.squares = (queries ** 2).sum(axis=1)
        self.own, self.k, self.radius = ids, k, radius
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """The distance within which a vector may still be among the best (with room for rounding)."""
        square = self.squares[queries] + self.radius ** 2 - 2 * self.scores[queries, -1]
        return np.sqrt(np.maximum(square, 0)) + 1e-7

    def offer(self, queries: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        scores = rounded(self.queries[queries] @ points.T)
        scores[self.own[queries][:, None] == ids[None, :]] = -np.inf
        if len(ids) > self.k:
            # Candidates at or above each query's k-th score here; ties at that score go to the smaller ids.
            order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :self.k]
            scores, ids = np.take_along_axis(scores, order, 1), ids[order]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.where(np.isneginf(scores), np.iinfo(np.int64).max, np.concatenate([self.ids[queries], ids], axis=1))
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, norm) of the vectors that have a direction: none null, zero or not finite."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .withColumn("norm", F.sqrt(squares)).where("norm > 0"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, relaxation: float = RELAXATION) -> DataFrame:
    """query_id, rank, vec_id, score: the k vectors of largest inner product for each query.

    ``vectors`` holds vec_id (unique) and embedding; ``is_query`` is a condition
    on vec_id.  Every row but the query's own is a candidate, and ties go to the
    smaller vec_id.  Rows with a null id, and vectors that are null, zero, or
    hold null or non-finite components, take no part.  Vectors meet only vectors
    with as many components.  An empty table gives an empty result.
    """
    share_package(vectors.sparkSession)
    usable = saved(usable_vectors(vectors), "vectors")
    # Each number of components has shards, blocks of queries and a greatest length of its own.
    sizes = (usable.groupBy(F.size("vector").alias("size"))
             .agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"), F.max("norm").alias("radius"),
                  F.ceil(F.count_if(is_query) / QUERY_ROWS).alias("blocks")).where("blocks > 0"))
    usable = usable.withColumn("size", F.size("vector")).join(sizes, "size").drop("norm")

    def dealt(rows: DataFrame, column: str, parts: str, other: str, copies: str) -> DataFrame:
        """Rows dealt into parts by their id, with a copy for each part of the other side."""
        copied = F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1))
        # Aliases tell the columns of the two sides apart.
        return rows.select(F.pmod(F.xxhash64("vec_id"), F.col(parts)).alias(column), copied.alias(other),
                           *[F.col(name).alias(name) for name in ("size", "radius", "vec_id", "vector")])

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored = stored.sort_values("vec_id")
        points, ids = np.stack(stored.vector.to_numpy()), stored.vec_id.to_numpy(np.int64)
        wanted, own = np.stack(asked.vector.to_numpy()), asked.vec_id.to_numpy(np.int64)
        radius = stored.radius.iloc[0]
        # Lengths relative to the largest, and queries of length one, which keeps their order: rounding suits vectors of any length.
        scaled = points / radius
        lift = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))
        best = Nearest(wanted / np.sqrt((wanted ** 2).sum(axis=1, keepdims=True)), own, k, 1.0)
        VantagePointTree(np.column_stack([scaled, lift]), ids).search(best, relaxation)
        rows, places = np.nonzero(~np.isneginf(best.scores))
        found = best.ids[rows, places]
        scores = np.concatenate([(wanted[rows[i:i + 50_000]] * points[np.searchsorted(ids, found[i:i + 50_000])]).sum(axis=1)
                                 for i in range(0, len(rows), 50_000)] or [np.empty(0)])
        return pd.DataFrame({"query_id": own[rows], "vec_id": found, "score": scores})

    pair = ["size", "block", "shard"]
    found = (dealt(usable.where(is_query), "block", "blocks", "shard", "shards").groupBy(*pair)
             .cogroup(dealt(usable, "shard", "shards", "block", "blocks").groupBy(*pair))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
