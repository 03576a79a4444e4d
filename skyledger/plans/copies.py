"""Copies of an environment for other uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.masking import mask_customers
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.environments import RULES, Environment
from skyledger.sources.versions import TableVersions


def mask_environment(spark: SparkSession, source_root: str, out_root: str, secret: bytes) -> DataFrame:
    """Write all booking tables to ``out_root``, customers masked and the others as they are.

    Recorded rules come along.  Other committed tables, such as quarantined
    rows, may hold personal data and stay behind.  The copy appears whole or not
    at all, and the secret is written nowhere.
    """
    env = Environment(spark, source_root)
    tables = env.read_all(BOOKING_TABLES)
    tables["booking_customer"] = mask_customers(tables["booking_customer"], env.spec("booking_customer"), secret)
    if RULES in env.committed:
        tables[RULES] = env.versions.read(RULES)
    store = TableVersions(spark, out_root)
    state = store.commit(tables, sources=[path for name in BOOKING_TABLES for path in env.paths(name)], carry=False)
    return store.read("booking_customer", state)
