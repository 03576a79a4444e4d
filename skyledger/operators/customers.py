"""Merge customer rows that stand for one person, with everything that refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import broadcast_if_small


def replaced_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_customer_id) for every customer whose email a lower id has too.

    Emails compare exactly; a null email is nobody else's.  Only emails held
    more than once are joined back, so other customers aren't shuffled.
    """
    shared = (customers.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min("customer_id").alias("kept_customer_id"), F.count(F.lit(1)).alias("_holders"))
              .where("_holders > 1").drop("_holders"))
    return (customers.select("customer_id", "email").join(broadcast_if_small(shared), "email")
            .where(F.col("customer_id") > F.col("kept_customer_id")).select("customer_id", "kept_customer_id"))


def redirect(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """``rows`` with replaced customer ids exchanged for the kept ones; others stay, unknown and null ones too."""
    return (rows.join(replaced, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id")).select(rows.columns))


def merge_customers(customers: DataFrame, children: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Keep the lowest ``customer_id`` of every email and move the others' rows to it.

    ``children`` are tables with a ``customer_id``.  Returns the customers
    (under 'booking_customer') and the children as they end up, and one row per
    removed customer: customer_id, kept_customer_id and, for each child table,
    how many of its rows moved.
    """
    replaced = broadcast_if_small(replaced_customers(customers))
    tables = {"booking_customer": customers.join(replaced, "customer_id", "left_anti").select(customers.columns)}
    report = replaced
    for name, rows in children.items():
        tables[name] = redirect(rows, replaced)
        # Counted before the join: a customer with very many rows is one row by then.
        moved = rows.join(replaced, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(moved, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return tables, report
