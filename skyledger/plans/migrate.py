"""Versioned schema changes applied in order to a populated environment.

The environment keeps a table of applied versions.  A run applies the versions
not yet recorded, in order, and stops at the first one that refuses; versions
after it are not attempted.  Each version commits what it creates, its rules
and its history row together: a run that stops at any point leaves whole
versions behind, and the next run goes on after them.  A refused version
writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import evolution
from skyledger.sources.catalog import SEAT_CHECK
from skyledger.sources.environments import RULES, Environment
from skyledger.sources.versions import Append

HISTORY = "schema_history"
HISTORY_SCHEMA = "version int, description string, applied_at timestamp"
STATES_SCHEMA = "version int, description string, state string"


def create_promotions(source: Environment) -> dict:
    """The promotions table, filled with the promotion rows that satisfy its rules."""
    accepted, rejected = evolution.create_promotion_table(source.read("promotion"))
    return {"promotions": accepted, "promotions_rejected": rejected}


def add_join_date(source: Environment) -> dict:
    return {RULES: evolution.rule_rows(source.spark, evolution.JOIN_DATE_RULE)}


def add_seat_check(source: Environment) -> dict | None:
    if evolution.check_violations(source.read("flight"), "flight_id", SEAT_CHECK).take(1):
        return None
    return {RULES: evolution.rule_rows(source.spark, evolution.SEAT_CHECK_RULE)}


# Version, description, and what to commit; None refuses.
VERSIONS: list[tuple[int, str, Callable[[Environment], dict | None]]] = [
    (1, "create promotion table", create_promotions),
    (2, "add customer join_date", add_join_date),
    (3, "add flight seat check", add_seat_check),
]


def applied_versions(spark: SparkSession, env_root: str) -> set[int]:
    env = Environment(spark, env_root)
    if HISTORY not in env.committed:
        return set()
    return {row["version"] for row in env.versions.read(HISTORY, env.state).select("version").collect()}


def migrate_schema(spark: SparkSession, source_root: str, env_root: str) -> DataFrame:
    """Apply pending versions in order; one row per version with 'applied', 'failed' or 'pending'.

    The tables are those of ``source_root``; changes are committed under
    ``env_root``, which may be the same folder.
    """
    done = applied_versions(spark, env_root)
    source = Environment(spark, source_root)
    states = []
    blocked = False
    for version, description, change in VERSIONS:
        if version in done:
            states.append((version, description, "applied"))
            continue
        changed = None if blocked else change(source)
        if changed is None:
            states.append((version, description, "pending" if blocked else "failed"))
            blocked = True
            continue
        applied = spark.createDataFrame([(version, description, datetime.now(timezone.utc))], HISTORY_SCHEMA)
        env = Environment(spark, env_root)
        env.versions.commit({**changed, HISTORY: Append(applied.coalesce(1))}, env.state and env.state["meta"],
                            sources=source.paths("promotion"))
        states.append((version, description, "applied"))
    return spark.createDataFrame(states, STATES_SCHEMA).orderBy(F.col("version"))
