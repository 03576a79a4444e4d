"""Apply each procedure's calls as one batch that takes effect whole or not at all."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import procedures as P
from skyledger.operators.calls import dedupe_call_log
from skyledger.plans.bulk import changed_tables, run_procedure
from skyledger.plans.replay import LOOKUP_TABLES, REPLAYED_TABLES, UNKNOWN_PROCEDURE
from skyledger.session import materialize
from skyledger.sources.environments import Environment


def apply_calls_or_fail(spark: SparkSession, source_root: str, out_root: str, now: datetime,
                        calls: DataFrame | None = None) -> DataFrame:
    """Run every procedure's batch; procedure_name, calls, state, failed_seq, reason.

    ``calls`` defaults to the environment's request log.  A batch is judged
    first.  If its job would refuse a call, the batch has 'failed', and the
    lowest refused call is reported; else it is 'applied'.  The tables of all
    applied batches are committed together under ``out_root``, as the next
    version of the environment there; with none, nothing is committed.  Names of
    no known procedure fail.
    """
    source = Environment(spark, source_root)
    env = source.fork(out_root)
    calls = materialize(dedupe_call_log(source.read("procedure_call") if calls is None else calls))
    batches = calls.groupBy("procedure_name").agg(F.count(F.lit(1)).alias("calls"), F.min("seq").alias("_first"))
    known = batches.where(F.col("procedure_name").isin(*P.PROCEDURES)).select("procedure_name").collect()

    tables, changed, refusals = env.read_all([*REPLAYED_TABLES, *LOOKUP_TABLES]), {}, []
    for procedure in [name for name in P.PROCEDURES if (name,) in known]:
        result = run_procedure(tables, calls, procedure, now, env.seats_checked, deduped=True)
        refused = result.rejected.agg(F.min(F.struct("seq", "reason"))).first()[0]
        refusals.append((procedure, *(refused or (None, None))))
        if refused is None:
            changed |= changed_tables(procedure, result)
            tables["booking_order"] = changed.get("booking_order", tables["booking_order"])
    if changed:
        env.versions.commit(changed, env.state["meta"])

    judged = spark.createDataFrame(refusals, "procedure_name string, failed_seq bigint, reason string") \
        .withColumn("_known", F.lit(True))
    unknown = F.col("_known").isNull()
    seq = F.when(unknown, F.col("_first")).otherwise(F.col("failed_seq"))
    return batches.join(F.broadcast(judged), "procedure_name", "left").select(
        "procedure_name", "calls", F.when(seq.isNull(), F.lit("applied")).otherwise(F.lit("failed")).alias("state"),
        seq.alias("failed_seq"), F.when(unknown, F.lit(UNKNOWN_PROCEDURE)).otherwise(F.col("reason")).alias("reason"))
