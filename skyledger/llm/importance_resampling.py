"""Quality selection by importance resampling with hashed n-gram models.

Two generative models, one of the target texts and one of the whole corpus,
give every one-word and two-word sequence a probability; sequences are hashed
into a fixed number of slots.  A text's importance is the ratio of its
probability under the two models.  A sample of k texts without replacement, in
which each text is as likely as its weight says, is the k texts with the
largest sum of log weight and Gumbel noise.  A text's log weight is its log
importance over the root of its number of n-grams, by which the sums of long
and short texts scatter alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hashing import mix, text_blocks, word_and_sign_runs
from skyledger.llm.storage import saved
from skyledger.session import share_package

SLOTS = 1 << 16
TARGET_TEXTS = 20_000
SHRINKAGE = 40.0
FLOOR = -3.3
SHARPNESS = 5.0
BINS = 2_000
SEED = 17


def slots(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, text of each n-gram, slot of each n-gram) for blocks of texts.

    A pair that ends in the word just before it, or in the one before that, is
    counted as a repetition of any word: looping texts then stand out in a
    corpus of any size.
    """
    for first, end, data, offsets in text_blocks(column):
        words, bounds = word_and_sign_runs(data, offsets)
        rows = np.repeat(np.arange(end - first), np.diff(bounds))
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        pairs[words[1:] == words[:-1]] = 1
        pairs[1:][words[2:] == words[:-2]] = 2
        inside = rows[1:] == rows[:-1]
        yield (first, end, np.concatenate([rows, rows[1:][inside]]),
               (np.concatenate([words, pairs[inside]]) % np.uint64(SLOTS)).astype(np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, _, _, found in slots(batch.column(0)):
            total += np.bincount(found, minlength=SLOTS)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for counts in batch.column(0):
            total += np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def slot_counts(texts: DataFrame) -> np.ndarray:
    """How often each slot occurs in a table of texts.

    Each task adds up its own texts; the tasks' tables are added in groups, so
    that few of them reach the driver.
    """
    tables = texts.select("text").mapInArrow(_count, "counts binary")
    groups = max(1, math.isqrt(texts.rdd.getNumPartitions()))
    counts = np.zeros(SLOTS)
    for row in tables.repartition(groups).mapInArrow(_add, "counts binary").toLocalIterator():
        counts += np.frombuffer(row.counts, np.int64)
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each slot's probability in the target model over that in the raw one.

    Both counts are shrunk towards what the raw model expects of as many target
    n-grams: a rare n-gram that the target texts happen to lack says nothing.
    """
    expected = raw * (target.sum() / max(1.0, raw.sum()))
    return np.log((target + SHRINKAGE) / (expected + SHRINKAGE))


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_grams and log_importance of every row of ``docs``; ``target`` holds the target texts."""
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratio(slot_counts(target), slot_counts(docs)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, end, rows, found in slots(batch.column(1)):
                sizes[first:end] = np.bincount(rows, minlength=end - first)
                sums[first:end] = np.bincount(rows, ratio.value[found], end - first)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes), pa.array(sums)],
                                             ["doc_id", "n_grams", "log_importance"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_grams long, log_importance double")


def target_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts labelled as good, ``TARGET_TEXTS`` at most, picked by a hash of their id."""
    good = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS))
    return docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left_semi")


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of the finite numbers in ``values.value``, found by ever finer histograms."""
    low, high, rest = *values.agg(F.min("value"), F.max("value")).first(), k
    while True:
        width = (high - low) / BINS
        inside = values.where(F.col("value").between(low, high))
        if low + width <= low:
            return low
        bins = (inside.groupBy(F.least(F.floor((F.col("value") - low) / width), F.lit(BINS - 1)).alias("bin"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
                .orderBy(F.desc("bin")).collect())
        for found in bins:
            if found.n >= rest:
                break
            rest -= found.n
        if found.n == 1 or found.low == found.high:
            return found.low
        low, high = found.low, found.high


def select_by_importance(docs: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """doc_id, n_grams, log_importance, sampling_key, selected for every row of ``docs`` (doc_id, text).

    ``labels`` holds doc_id and quality; texts with quality 1 are the target.
    The k documents with the largest keys are selected.  By default k is the
    number of documents that the target model doesn't clearly reject, those
    with a log weight of ``FLOOR`` or more.  Null and empty texts have neither
    n-grams nor preference: their log importance is 0.  Repeated rows get the
    same key and are selected together.  Without any target text all documents
    are alike.  An empty table gives an empty result.
    """
    share_package(docs.sparkSession)
    weighed = saved(importance(docs, target_texts(docs, labels)), "importance")
    weight = F.col("log_importance") / F.sqrt(F.greatest("n_grams", F.lit(1)))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) + 0.5) / float(1 << 53)
    keyed = weighed.withColumn("sampling_key", SHARPNESS * weight - F.log(-F.log(uniform)))
    if k is None:
        k = weighed.where(weight >= FLOOR).count()
    least = kth_largest(keyed.select(F.col("sampling_key").alias("value")), k) if k else float("inf")
    return keyed.withColumn("selected", F.col("sampling_key") >= least)
