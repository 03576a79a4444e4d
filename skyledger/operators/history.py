"""Every version of every order's status and total, and the order table as of any call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import MONEY
from skyledger.operators.calls import present_keys
from skyledger.operators.ranking import SEQ_SLICE, broadcast_if_small, grouped_position, seq_last_before
from skyledger.session import materialize


def order_history(orders: DataFrame, statuses: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per version of an order: what its status and total were, and which calls began and ended it.

    ``statuses`` and ``totals`` hold the values that accepted calls gave their
    orders (``seq``, ``order_id``, ``value``).  Version 1 is the stored row;
    a call that leaves both columns as they were starts no version.  Calls
    are put in order within slices of ``seq``, so an order with a large share
    of all calls is spread over many tasks.
    """
    changes = statuses.select(
        "seq", "order_id", F.struct(F.col("value").alias("status")).alias("to_status"),
        F.lit(None).cast(f"struct<total_amount:{MONEY}>").alias("to_total"))
    changes = changes.unionByName(totals.select(
        "seq", "order_id", F.lit(None).cast("struct<status:string>").alias("to_status"),
        F.struct(F.col("value").cast(MONEY).alias("total_amount")).alias("to_total")))
    stored = broadcast_if_small(present_keys(
        changes, "order_id", orders, "order_id", F.struct("status").alias("stored_status"),
        F.struct("total_amount").alias("stored_total")))
    changes = seq_last_before(changes, ["order_id"], {"to_status": "last_status", "to_total": "last_total"})
    changes = changes.join(stored, "order_id").withColumns({
        "old_status": F.coalesce("last_status", "stored_status"),
        "old_total": F.coalesce("last_total", "stored_total")})
    changes = changes.withColumns({
        "new_status": F.coalesce("to_status", "old_status"), "new_total": F.coalesce("to_total", "old_total")})
    differs = ~(F.col("new_status.status").eqNullSafe(F.col("old_status.status"))
                & F.col("new_total.total_amount").eqNullSafe(F.col("old_total.total_amount")))
    starts = changes.where(differs).select(
        "order_id", F.col("seq").alias("from_seq"), "new_status.status", "new_total.total_amount")
    starts = materialize(grouped_position(
        starts, ["order_id"], [F.floor(F.col("from_seq") / F.lit(SEQ_SLICE))], [F.asc("from_seq")], "change"))

    # An order's n-th change ends its version n and starts version n + 1.
    ends = starts.select("order_id", F.col("change").cast("int").alias("version"), F.col("from_seq").alias("to_seq"))
    versions = orders.select("order_id", F.lit(1).alias("version"), F.lit(None).cast("long").alias("from_seq"),
                             "status", "total_amount")
    versions = versions.unionByName(starts.select(
        "order_id", (F.col("change") + 1).cast("int").alias("version"), "from_seq", "status", "total_amount"))
    return (versions.join(broadcast_if_small(ends, reuse=False), ["order_id", "version"], "left")
            .select("order_id", "version", "from_seq", "to_seq", "status", "total_amount"))


def orders_as_of(orders: DataFrame, history: DataFrame, seq: int) -> DataFrame:
    """The whole order table as it stood after the call ``seq``."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= F.lit(seq))
    not_over = F.col("to_seq").isNull() | (F.col("to_seq") > F.lit(seq))
    then = history.where(begun & not_over).select("order_id", "status", "total_amount")
    return orders.drop("status", "total_amount").join(then, "order_id").select(*orders.columns)
