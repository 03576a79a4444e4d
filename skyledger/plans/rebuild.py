"""Build a booking environment from nothing.

1. Create the tables empty and apply every schema change to them.
2. Load the raw tables under the resulting rules.  What breaks a rule is
   quarantined, and so is what refers to a quarantined row.
3. Replay the request log with the rules in force.

Every step commits a version under the environment's folder.  A run that
stopped is started again the same way and goes on after the last whole step.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import procedures as P
from skyledger.plans.ingest import judge, load_outputs, read_raw, row_counts
from skyledger.plans.migrate import VERSIONS, applied_versions, migrate_schema
from skyledger.plans.replay import replay_call_log
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.environments import Environment
from skyledger.sources.tables import check_destination, table_path

CREATED, LOADED = "created", "loaded"


def create_tables(spark: SparkSession, env_root: str) -> None:
    """Commit every booking table empty, unless the environment has tables already."""
    env = Environment(spark, env_root)
    if env.state is None:
        env.versions.commit({name: spark.createDataFrame([], spec.schema).coalesce(1)
                             for name, spec in BOOKING_TABLES.items()}, {"step": CREATED})


def load_tables(spark: SparkSession, source_root: str, env_root: str) -> None:
    """Commit the raw tables' acceptable rows, judged by the environment's own rules, and the quarantines."""
    env = Environment(spark, env_root)
    specs = {name: env.spec(name) for name in BOOKING_TABLES}
    outputs = load_outputs(judge(read_raw(spark, source_root, list(specs)), specs, follow=True), specs)
    # The promotions table came with a schema change; its rules are those of the raw promotions.
    outputs["promotions"] = outputs["promotion"]
    env.versions.commit(outputs, {"step": LOADED, "loaded_from": source_root},
                        sources=[table_path(source_root, name) for name in specs])


def rebuild_environment(spark: SparkSession, source_root: str, env_root: str, now: datetime) -> DataFrame:
    """Build or finish the environment; (stage, subject, outcome, row_count) of its load and its replay.

    Stage 'load' counts each table's rows as 'loaded' or 'quarantined', stage
    'replay' each procedure's calls by outcome.  What doesn't occur has no row.
    """
    check_destination(env_root, [table_path(source_root, name) for name in BOOKING_TABLES])
    create_tables(spark, env_root)
    if len(applied_versions(spark, env_root)) < len(VERSIONS):
        migrate_schema(spark, env_root, env_root)
    store = Environment(spark, env_root).versions
    if store.latest(step=LOADED) is None:
        load_tables(spark, source_root, env_root)
    replay_call_log(spark, env_root, env_root, now)

    loaded, finished = store.latest(step=LOADED), store.latest()
    frames = {("load", name, outcome): store.read(table, loaded) for name in BOOKING_TABLES
              for outcome, table in (("loaded", name), ("quarantined", f"{name}_quarantine"))}
    load = row_counts(frames, ["stage", "subject", "outcome"]).where("row_count > 0")
    if "outcomes" not in finished["tables"]:
        return load
    return load.unionByName(
        store.read("outcomes", finished).groupBy("procedure_name", "outcome").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("replay").alias("stage"), F.col("procedure_name").alias("subject"), "outcome", "row_count"))


def rejected_calls(spark: SparkSession, env_root: str) -> DataFrame:
    """seq, procedure_name and reason of every call that the environment's replay refused."""
    return (Environment(spark, env_root).versions.read("outcomes")
            .where(~F.col("outcome").isin(P.ACCEPTED, P.NO_OP))
            .select("seq", "procedure_name", F.col("outcome").alias("reason")))
