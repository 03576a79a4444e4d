"""Reading the input tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.ranking import broadcast_if_small
from skyledger.session import saved


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table of the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved_ids(df: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``df``, saved, to pick texts by.

    They are broadcast if their number allows it, so that the texts stay where
    they are; otherwise both sides are shuffled.
    """
    return broadcast_if_small(saved(df.distinct(), name), reuse=False)
