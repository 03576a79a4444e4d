"""Pack tokenized documents into training sequences by minimum bin slack.

Every sequence is filled as well as the remaining lengths allow: starting from
the longest piece left, a bitset of reachable sums over the available lengths
finds the fullest feasible combination, which is then removed.  Pieces of equal
length are interchangeable, so the packing is worked out on the number of
pieces of each length, a table no larger than the sequence length however many
documents there are.  One combination fills as many sequences at once as there
are pieces for it.  The pieces then take their places by rank within their
length.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from skyledger.llm.storage import saved
from skyledger.llm.tokenizer_files import open_merger, open_tokenizer, share_tokenizer

SEQUENCE_LENGTH = 2048
RANK_SLICE = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Pieces that are merged at once by a method whose time grows with the square of their length.
LONGEST_PIECE = 500

_long_gap = re.compile(rf"\s{{{LONGEST_PIECE}}}").search


def token_bytes(text: str, library: Tokenizer, merger: Encoding | None) -> bytes:
    """The token ids of a text as the tokenizer library gives them, as little-endian unsigned 32-bit integers.

    ``merger`` finds the same ids several times faster.  Texts with strings of
    special tokens, or with very long runs of visible or of white characters, are
    left to the library.
    """
    if merger is None or any(special in text for special in merger.special_tokens_set) or _long_gap(text) \
            or max(map(len, text.split()), default=0) > LONGEST_PIECE:
        ids = library.encode(text, add_special_tokens=False).ids
    else:
        ids = merger.encode_ordinary(text)
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(docs: DataFrame, tokenizer: Broadcast, end_id: int, length: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every document's pieces."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, merger = open_tokenizer(tokenizer)[1], open_merger(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                rows = []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, text in zip(part.column(0).to_pylist(), texts):
                    ids = token_bytes(text, library, merger) + end
                    total = len(ids) // 4
                    low, high = 0, total % length or length
                    for piece in range(-(-total // length)):
                        rows.append((doc_id, piece, low, high - low, zlib.crc32(ids[4 * low:4 * high])))
                        low, high = high, high + length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """Lengths and how often each is taken, for the largest sum within ``room``.

    ``available`` holds (length, count), longest first.  Bit s of a bitset says
    that sum s can be reached; one bitset per step is kept to read the choice off.
    """
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length, count in available:
        count = min(count, room // length) if length <= room else 0
        chunk = 1
        while count > 0:
            taken = min(chunk, count)
            steps.append((length, taken, reach))
            reach |= reach << length * taken & mask
            count, chunk = count - taken, chunk * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            total -= length * taken
            chosen[length] = chosen.get(length, 0) + taken
    return chosen


def minimum_slack(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, lengths in each) that together hold every piece."""
    left = dict(sorted(counts.items(), reverse=True))
    patterns = []
    while left:
        seed = next(iter(left))
        left[seed] -= 1
        chosen = fullest([x for x in left.items() if x[1]], capacity - seed)
        left[seed] += 1
        chosen[seed] = chosen.get(seed, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
        patterns.append((times, chosen))
    return patterns


def pack_documents(docs: DataFrame, tokenizer_file: str = "byte_bpe_50k.json", folder: str | None = None,
                   end_id: int = 0, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  A document is its text's token ids and then ``end_id``, so that
    null and empty texts are one token long.  Documents longer than a sequence
    are cut into whole sequences from their end; what is left over is their
    first piece.  Pieces fill sequences without gaps.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    cut = saved(pieces(docs, share_tokenizer(spark, tokenizer_file, folder), end_id, length), "pieces")
    full = cut.where(F.col("length") == length)
    part = cut.where(F.col("length") < length)

    # Rank within a length: slices of a length are numbered on their own and shifted by what lies before them.
    slices = max(1, part.count() // RANK_SLICE)
    part = part.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    sizes = saved(part.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n")), "sizes")
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ranked = (part.withColumn("at", F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece")))
              .join(sizes.drop("n"), ["length", "slice"])
              .withColumn("rank", F.col("at") + F.col("before") - 1))

    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, chosen in minimum_slack(counts, length):
        offset = 0
        for size, n in chosen.items():
            places.append((size, used[size], used[size] + times * n, n, sequence, offset))
            used[size] += times * n
            offset += size * n
        sequence += times
    plan = spark.createDataFrame(places, "length long, low long, high long, n long, first long, base long")

    # Each length's runs of ranks, in order; the run that holds a rank is the last one that starts at or before it.
    runs = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "n", "first", "base"))).alias("runs"))
    run = F.element_at(F.filter("runs", lambda x: x["low"] <= F.col("rank")), -1)
    inside = F.col("rank") - F.col("run.low")
    packed = (ranked.join(F.broadcast(runs), "length").withColumn("run", run)
              .withColumn("sequence_id", F.col("run.first") + F.floor(inside / F.col("run.n")))
              .withColumn("offset", F.col("run.base") + F.pmod(inside, F.col("run.n")) * F.col("length")))
    whole = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return packed.select(columns).unionByName(whole.select(columns))
