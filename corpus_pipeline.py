"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  The filtering stages return the
columns of ``documents`` without the rows that they reject; the last stage
returns the places of the documents' pieces in the sequences.  Rows without a
doc_id can't be told apart by the filters and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.importance_resampling import select_by_importance
from skyledger.llm.near_duplicates import near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.storage import read_corpus, saved, saved_ids
from skyledger.llm.toxicity import score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones; texts are shuffled only where the rejected ids are too many to broadcast."""
    return docs.join(saved_ids(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards the good examples leaves out."""
    return _without(docs, select_by_importance(docs, read_corpus(spark, sf_dir, "labels")).where("not selected"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble toxic examples."""
    return _without(docs, score_toxicity(docs, read_corpus(spark, sf_dir, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also one with changed values."""
    return _without(docs, find_contamination(docs, read_corpus(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents that are left and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
