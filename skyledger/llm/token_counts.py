"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

A pre-token here is a run of characters without white space; the
tokenizer never joins characters across white space and drops it, so a text's
token count is the sum over its pre-tokens.  The first tier is a table of the
corpus's frequent pre-tokens, sent to every executor, with which each Python
worker starts.  The second is the worker's own cache, filled by encoding what
the first tier misses.  Texts and
their pre-tokens never leave their task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tokenizer_files import forget, known_words, open_tokenizer, share_tokenizer, split_word

FREQUENT = 32_768
TASK_TABLE = 8_192
TRACKED = 200_000
CACHED = 200_000

# Python splits at these control characters too; for the tokenizer they are visible.
_no_spaces = re.compile(r"[\x1c-\x1f]").search
_ascii_words = re.compile(r"[^ \t\n\r\f\v]+").findall


def pre_tokens(text: str) -> list[str]:
    """The runs of visible characters of a text."""
    return _ascii_words(text) if _no_spaces(text) else text.split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's most frequent pre-tokens, counted over all its texts.

    When too many are tracked, those seen once since the last time are let go,
    which a word that is frequent in the task survives.
    """
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            seen.update(pre_tokens(text.as_py() or ""))
            if len(seen) > TRACKED:
                floor = sorted(seen.values())[len(seen) // 2]
                seen = Counter({word: n - floor for word, n in seen.items() if n > floor})
    top = [x for x in seen.most_common(TASK_TABLE) if len(x[0]) <= 64]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                      pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def frequent_lengths(docs: DataFrame, tokenizer: Broadcast) -> dict[str, int]:
    """Token counts of the ``FREQUENT`` pre-tokens that lead the tasks' own rankings.

    Only the tasks' bounded rankings are brought together, never the pre-tokens.
    """
    top = (docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    words = [row.word for row in top]
    encoded = open_tokenizer(tokenizer)[1].encode_batch_fast(words, add_special_tokens=False)
    return {word: len(x) for word, x in zip(words, encoded)}


def token_counts(docs: DataFrame, tokenizer_file: str = "word_bpe_49k.json", folder: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit for every row of ``docs`` (doc_id, text).

    A null text counts as empty: no bytes, no tokens.  Repeated rows stay
    repeated, other columns are ignored, an empty table gives an empty result.
    The counts are those of the tokenizer on the whole text without added
    tokens; strings of special tokens inside a text count as one token each.
    ``tokenizer_file`` must drop white space, as word-level BPE files do.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_file, folder)
    frequent = spark.sparkContext.broadcast(frequent_lengths(docs, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, library = open_tokenizer(tokenizer)
        cache = known_words("counts", key)
        cache.update(frequent.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                totals = _totals(part.column(1).to_pylist(), cache, library)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
                        .alias("row"), "text")
    counted = sized.mapInArrow(count, f"doc_id struct<doc_id:{kind},n_bytes:bigint>, n_tokens long")
    return counted.select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _totals(texts: list[str | None], cache: dict[str, int], library) -> list[int]:
    """Token counts of some texts; encodes each pre-token that isn't known yet once.

    A full cache takes new pre-tokens for this call only, and any cache takes long ones so.
    """
    words = [pre_tokens(text or "") for text in texts]
    missing = set().union(*words).difference(cache)
    full = len(cache) >= CACHED
    if missing:
        parts = {word: split_word(word) for word in missing}
        new = list({part for pair in parts.values() for part in pair}.difference(cache))
        cache.update(zip(new, map(len, library.encode_batch_fast(new, add_special_tokens=False))))
        cache.update({word: cache[head] + cache[rest] for word, (head, rest) in parts.items() if rest})
    totals = [sum(map(cache.__getitem__, each)) for each in words]
    if missing:
        forget(cache, missing.union(new), full)
    return totals
