"""The training-data jobs: each reads a corpus folder and returns its whole result.

A corpus folder holds one parquet table per name: ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.html_text import extract_text
from skyledger.llm.importance_resampling import select_by_importance
from skyledger.llm.near_duplicates import near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.simhash import simhash_duplicates
from skyledger.llm.storage import read_corpus
from skyledger.llm.token_counts import token_counts
from skyledger.llm.toxicity import score_toxicity
from skyledger.llm.vector_search import nearest_vectors


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and the labelled examples that it rests on."""
    return score_toxicity(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates by it."""
    return simhash_duplicates(read_corpus(spark, folder, "documents"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling keeps."""
    chosen = select_by_importance(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
    return chosen.where("selected").drop("selected")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts(read_corpus(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return extract_text(read_corpus(spark, folder, "pages"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
