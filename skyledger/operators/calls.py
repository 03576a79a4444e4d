"""The procedure request log: redelivered copies and per-procedure call sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import broadcast_if_small


def collapse_copies_with_repeats(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Collapse rows identical in every column to one row; also return the keys still repeated.

    Identical copies share their key, so only rows whose key is null or
    repeated need a distinct; the repeated keys are found with a map-side
    aggregate on the key column and every other row passes through without
    a shuffle.  The keys that remain repeated after collapsing (rows that
    share a key but differ) come from the small set of repeated rows, so
    a key check after the collapse needs no second pass over the table.
    """
    repeated = broadcast_if_small(
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > 1) & F.col(key).isNotNull())
        .select(key), reuse=True)
    singles = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    doubles = df.where(F.col(key).isNull()).unionByName(df.join(repeated, key, "left_semi")).distinct()
    still = (doubles.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).select(key))
    return singles.unionByName(doubles), still


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows identical in every column to one row (see :func:`collapse_copies_with_repeats`)."""
    return collapse_copies_with_repeats(df, key)[0]


def dedupe_call_log(calls: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered calls carry the same ``seq`` and identical values."""
    return collapse_copies(calls, "seq")


def calls_of(calls: DataFrame, procedure: str, *columns: str, deduped: bool = False) -> DataFrame:
    """Distinct calls of one procedure (exact name), with ``seq`` and the named arguments.

    ``deduped`` says the log already holds each ``seq`` once.
    """
    picked = calls.where(F.col("procedure_name") == F.lit(procedure)).select("seq", *columns)
    return picked if deduped else collapse_copies(picked, "seq")


def present_keys(called: DataFrame, column: str, table: DataFrame, table_column: str,
                 *carry: str) -> DataFrame:
    """Rows of ``table`` (its key renamed to ``column`` plus ``carry``) that some call refers to.

    The called values are reduced to distinct values first and joined with a
    size-checked broadcast, so the big table is scanned (key and carried
    columns only) but not shuffled when the calls touch few keys.
    """
    wanted = broadcast_if_small(called.where(F.col(column).isNotNull()).select(column).distinct())
    rows = table.select(F.col(table_column).alias(column), *carry)
    return rows.join(wanted, column, "left_semi").withColumn("_known", F.lit(True))


# Reference SQL: the request log with each redelivered call once.
DEDUPE_CALL_LOG_SQL = "SELECT DISTINCT * FROM procedure_call"
