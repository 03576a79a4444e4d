"""Toxicity scores from the nearest labelled examples.

A text's terms are its lower-cased words and the words' first letters, which
inflected forms share.  The vocabulary holds the terms whose presence goes most
along with the label in the labelled examples, ranked by chi-square.  Texts are
compared by the exact cosine of their TF-IDF vectors over it, in which a term
also weighs by its squared correlation with the label, so that texts are near
each other for what they insult with and not for their topic.  Neither the
ranking nor the weights need a certain number of examples.  The examples lie in an inverted index
in blocks that know each term's largest weight, so that a search passes over
blocks that can't hold one of the nearest.  The neighbours vote with their
squared cosine as weight; votes are drawn towards the share of toxic examples, so that
a score is a probability, and the neighbours are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hashing import mix, span_hashes, text_blocks
from skyledger.llm.storage import saved
from skyledger.session import share_package

EXAMPLES = 12_000
VOCABULARY = 4_096
PREFIX = 5
NEIGHBOURS = 15
BLOCK = 32
FIRST_BLOCKS = 16
FREQUENT_TERMS = 128
PRIOR_WEIGHT = 1.0
THRESHOLD = 0.3

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row of each term, hash of each term) for blocks of texts."""
    for first, end, data, offsets in text_blocks(pc.utf8_lower(column.cast(pa.large_string()))):
        word = _WORD[data]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        joined = np.zeros(len(word) + 1, bool)
        joined[1:-1] = word[1:] & word[:-1]
        joined[inner] = False
        starts = np.flatnonzero(word & ~joined[:-1])
        ends = np.flatnonzero(word & ~joined[1:]) + 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        long = ends - starts > PREFIX
        stems = mix(span_hashes(data, starts[long], starts[long] + PREFIX) + np.uint64(1))
        yield first, np.concatenate([rows, rows[long]]), np.concatenate([span_hashes(data, starts, ends), stems])


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch, and how many toxic ones, hold each term."""
    for batch in batches:
        toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
        for first, rows, terms in text_terms(batch.column(0)):
            order = np.lexsort((rows, terms))
            rows, terms = rows[order], terms[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
            rows, terms = rows[new], terms[new]
            starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
            if len(starts):
                yield pa.RecordBatch.from_arrays([
                    pa.array(terms[starts].view(np.int64)), pa.array(np.diff(np.r_[starts, len(terms)])),
                    pa.array(np.add.reduceat(toxic[first + rows].astype(np.int64), starts))], ["term", "n", "toxic"])


@dataclass
class Vocabulary:
    """Term hashes in ascending order and their weights: document frequency inverted, times correlation squared."""

    terms: np.ndarray
    weights: np.ndarray

    def counts(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's terms (positions in the vocabulary) and their counts."""
        done = 0
        empty = np.empty(0, np.int64), np.empty(0, np.int64)
        for first, rows, hashes in text_terms(column):
            at = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
            known = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
            pairs, counts = np.unique(rows[known] * len(self.terms) + at[known], return_counts=True)
            if len(pairs):
                rows, terms = pairs // len(self.terms), pairs % len(self.terms)
                for start, end in zip(*(lambda s: (s, np.r_[s[1:], len(rows)]))(np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]))):
                    while done < first + rows[start]:
                        yield empty
                        done += 1
                    yield terms[start:end], counts[start:end]
                    done += 1
        while done < len(column):
            yield empty
            done += 1

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A text's weights, of length one; sublinear in a term's count."""
        weights = (1 + np.log(counts)) * self.weights[terms]
        return weights / np.sqrt((weights ** 2).sum())


class BlockMaxIndex:
    """Exact nearest examples by cosine, passing over blocks that can't hold them.

    The most frequent terms, which most of a search's time would go into, have a
    weight for every example instead of a list of those that hold them.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, toxic: np.ndarray, size: int):
        # Neighbouring examples share their heaviest term, which keeps the blocks' largest weights telling.
        order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], ids[i]))
        self.ids, self.toxic = ids[order], toxic[order].astype(float)
        self.blocks = -(-len(order) // BLOCK)
        self.most = np.zeros((size, self.blocks))
        rows = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        terms = np.concatenate([vectors[i][0] for i in order] or [np.empty(0, np.int64)])
        weights = np.concatenate([vectors[i][1] for i in order] or [np.empty(0)])
        np.maximum.at(self.most, (terms, rows // BLOCK), weights)

        frequent = np.argsort(-np.bincount(terms, minlength=size), kind="stable")[:FREQUENT_TERMS]
        self.place = np.full(size, -1)
        self.place[frequent] = np.arange(len(frequent))
        self.full = np.zeros((len(frequent), self.blocks, BLOCK))
        listed = self.place[terms] < 0
        self.full[self.place[terms[~listed]], rows[~listed] // BLOCK, rows[~listed] % BLOCK] = weights[~listed]
        rows, terms, weights = rows[listed], terms[listed], weights[listed]
        by_term = np.lexsort((rows, terms))
        self.rows, self.weights = rows[by_term], weights[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(size + 1))

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The query's cosine with every example; only those of some blocks have to be right."""
        places = self.place[terms]
        full, listed = places >= 0, np.flatnonzero(places < 0)
        found = np.zeros((self.blocks, BLOCK))
        if 8 * len(blocks) < self.blocks:
            found[blocks] = np.tensordot(weights[full], self.full[places[full][:, None], blocks], 1)
        else:
            # Whole rows are added faster than many parts of them are picked.
            for weight, place in zip(weights[full].tolist(), places[full].tolist()):
                found += weight * self.full[place]
        found = found.ravel()
        for weight, term in zip(weights[listed].tolist(), terms[listed].tolist()):
            part = slice(self.starts[term], self.starts[term + 1])
            found[self.rows[part]] += weight * self.weights[part]
        return found

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine above zero (ties: smaller id) and the cosines."""
        if not self.blocks:
            return np.empty(0, np.int64), np.empty(0)
        bounds = weights @ self.most[terms]
        able = np.argsort(-bounds, kind="stable")[:max(FIRST_BLOCKS, 2 * k // BLOCK + 1)]
        least = 0.0
        for _ in range(2):
            cosines = self._cosines(terms, weights, able).reshape(self.blocks, BLOCK)[able].ravel()
            near = np.flatnonzero((cosines >= least - 1e-9) & (cosines > 0))
            rows, cosines = able[near // BLOCK] * BLOCK + near % BLOCK, cosines[near]
            if len(near) >= k:
                least = np.partition(cosines, -k)[-k]
            able = np.flatnonzero((bounds >= least - 1e-9) & (bounds > 0))
        best = np.lexsort((self.ids[rows], -cosines.round(9)))[:k]
        return rows[best], cosines[best]


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    index: BlockMaxIndex
    share: float
    share_without_terms: float

    def score(self, own: int | None, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Probability of the label and the ids of the examples that it rests on, never the document's ``own``."""
        if not len(terms):
            return self.share_without_terms, []
        rows, cosines = self.index.nearest(terms, self.vocabulary.vector(terms, counts), NEIGHBOURS + 1)
        other = self.index.ids[rows] != own
        rows, cosines = rows[other][:NEIGHBOURS], cosines[other][:NEIGHBOURS]
        weights = cosines ** 2
        votes = (weights * self.index.toxic[rows]).sum() + PRIOR_WEIGHT * self.share
        return float(votes / (weights.sum() + PRIOR_WEIGHT)), self.index.ids[rows].tolist()


def is_held_out(doc_id) -> F.Column:
    """Whether a document's label is kept for evaluation: a quarter of all ids."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most ``EXAMPLES`` labelled documents; term frequencies count all documents.

    Held-out documents, null labels and labels of unknown documents are left
    out; a document labelled both ways counts as toxic.
    """
    wanted = (labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                                                     & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    examples = saved(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id"), "examples")
    n, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()

    # Chi-square of "holds the term" against "is toxic".  A term of a single example links no two of them.
    a, held = F.col("toxic").cast("double"), F.col("n").cast("double")
    chi = n * F.pow(a * n - held * toxic, F.lit(2)) / (held * (n - held + 0.5) * (toxic + 0.5) * (n - toxic + 0.5))
    terms = (examples.select("text", "toxic").mapInArrow(_present, "term long, n long, toxic long")
             .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where("n > 1").withColumn("chi", chi).where("chi > 0")
             .orderBy(F.desc("chi"), "term").limit(VOCABULARY).select("term", "chi").collect())
    known = np.array([row.term for row in terms], np.int64).view(np.uint64)
    order = np.argsort(known)
    known, correlation = known[order], np.array([row.chi for row in terms], float)[order] / max(n, 1)
    plain = Vocabulary(known, np.ones(len(known)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(known) + 1, np.int64), 0
        for batch in batches:
            for found, _ in plain.counts(batch.column(0)):
                total[found] += 1
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

    found = docs.select("text").mapInArrow(frequencies, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(len(known) + 1)
    for row in found:
        held[row["at"]] = row["n"]
    vocabulary = Vocabulary(known, correlation * (np.log((1 + held[-1]) / (1 + held[:-1])) + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = list(plain.counts(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([x.tolist() for x, _ in counted], pa.list_(pa.int64())),
                 pa.array([x.tolist() for _, x in counted], pa.list_(pa.int64()))], ["doc_id", "toxic", "terms", "counts"])

    rows = (examples.select("doc_id", "text", "toxic")
            .mapInArrow(count, "doc_id long, toxic boolean, terms array<long>, counts array<long>")
            .where(F.size("terms") > 0).orderBy("doc_id").collect())
    vectors = [(np.array(r.terms), vocabulary.vector(np.array(r.terms), np.array(r.counts))) for r in rows]
    labels_of = np.array([r.toxic for r in rows], bool)
    index = BlockMaxIndex(vectors, np.array([r.doc_id for r in rows], np.int64), labels_of, len(known))
    share = (toxic + 0.5) / (n + 1)
    return ToxicityModel(vocabulary, index, share, (toxic - int(labels_of.sum()) + share) / (n - len(rows) + 1))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted, evidence for every row of ``docs`` (doc_id, text).

    ``labels`` holds doc_id and toxic (0 or 1); other columns of both tables are
    ignored.  Null and empty texts, and texts without telling terms, get the
    share of toxic ones among such examples, and no evidence.  Repeated rows
    stay repeated.  Without any usable label every score is 0.5.
    """
    spark = docs.sparkSession
    share_package(spark)
    model = spark.sparkContext.broadcast(fit(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = model.value.vocabulary.counts(batch.column(1))
            scores = [model.value.score(own, *x) for own, x in zip(batch.column(0).to_pylist(), counted)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([s for s, _ in scores], pa.float64()),
                 pa.array([e for _, e in scores], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
