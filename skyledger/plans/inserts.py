"""Append caller rows to tables of an environment."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.integrity import union_all
from skyledger.operators.writes import ACCEPTED, insert_rows
from skyledger.sources.environments import Environment
from skyledger.sources.versions import Append


def append_rows(env: Environment, rows: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Insert ``rows`` (by table, ordered by ``seq``) under the rules in force; (table_name, outcome, rows).

    The accepted rows of all tables become visible together.  Refused rows are
    committed beside them as ``<table>_rejected`` (seq, reason).
    """
    changed = {}
    for name, new in rows.items():
        spec = env.spec(name)
        stored, rejected = insert_rows(spec, env.read(name), new, env.read_all({fk.parent for fk in spec.foreign_keys}), now)
        changed |= {name: Append(stored), f"{name}_rejected": rejected}
    state = env.versions.commit(changed, env.state and env.state["meta"])
    outcomes = []
    for name in rows:
        written = env.spark.read.parquet(state["tables"][name][-1])
        outcomes += [written.select(F.lit(name).alias("table_name"), F.lit(ACCEPTED).alias("outcome")),
                     env.versions.read(f"{name}_rejected", state)
                     .select(F.lit(name).alias("table_name"), F.col("reason").alias("outcome"))]
    return union_all(outcomes).groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))
