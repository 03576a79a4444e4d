"""Replay of the procedure request log onto the booking tables.

The calls are applied in ``seq`` order, in segments of the ``seq`` range.
Each segment reads the tables of the last committed version and commits a
new version (see :mod:`skyledger.sources.versions`) that records the last
applied ``seq``.  A run that stops, for whatever reason, resumes after the
last committed segment: no call is applied twice or skipped, and the result
equals one uninterrupted run because every procedure job reproduces the
one-call-at-a-time semantics exactly.

Updated tables (orders, flights) are written whole per segment; appended
tables (maintenance log, feedback, audit log) only get their new rows as an
extra part.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import procedures as P
from skyledger.operators.calls import dedupe_call_log
from skyledger.plans.bulk import changed_tables, run_procedure
from skyledger.session import materialize
from skyledger.sources.environments import Environment
from skyledger.sources.versions import Append, TableVersions

UNKNOWN_PROCEDURE = "unknown procedure"
REPLAYED_TABLES = ["booking_order", "flight", "maintenance_log", "customer_feedback", "order_audit_log"]
LOOKUP_TABLES = ["discount_code", "booking_customer"]


class ReplayStopped(RuntimeError):
    """Raised when a replay is asked to stop after a number of segments."""


def apply_calls(tables: dict[str, DataFrame], calls: DataFrame, now: datetime, seats_checked: bool = False,
                deduped: bool = False) -> tuple[dict, DataFrame]:
    """Apply one batch of calls (lazy where possible).

    Returns the changed tables (updates as whole frames, appends as
    :class:`Append`) and the outcome of every call.  The procedures touch
    different tables or columns, so their jobs can be chained: the status
    job and the discount job both write orders, and neither reads what the
    other writes.
    """
    calls = calls if deduped else materialize(dedupe_call_log(calls))
    tables, changed = dict(tables), {}
    outcomes = (calls.where(~F.col("procedure_name").isin(*P.PROCEDURES) | F.col("procedure_name").isNull())
                .select("seq", "procedure_name", F.lit(UNKNOWN_PROCEDURE).alias("outcome")).distinct())
    for procedure in P.PROCEDURES:
        result = run_procedure(tables, calls, procedure, now, seats_checked, deduped=True)
        changed |= changed_tables(procedure, result)
        tables["booking_order"] = changed["booking_order"]
        outcomes = outcomes.unionByName(result.outcomes)
    return changed, outcomes


def call_statistics(outcomes: DataFrame) -> DataFrame:
    """Per procedure name: calls, accepted, rejected and no-op calls."""
    return (outcomes.groupBy("procedure_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("outcome") == P.ACCEPTED).alias("accepted"),
                 F.count_if(~F.col("outcome").isin(P.ACCEPTED, P.NO_OP)).alias("rejected"),
                 F.count_if(F.col("outcome") == P.NO_OP).alias("no_ops")))


def dry_run(tables: dict[str, DataFrame], calls: DataFrame, now: datetime, seats_checked: bool = False) -> DataFrame:
    """(procedure_name, outcome, calls) the log would produce, writing no table."""
    _, outcomes = apply_calls(tables, calls, now, seats_checked)
    return outcomes.groupBy("procedure_name", "outcome").agg(F.count(F.lit(1)).alias("calls"))


def replay_call_log(spark: SparkSession, source_root: str, out_root: str, now: datetime,
                    segment_width: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Replay the request log in ``source_root`` onto its tables; versions go under ``out_root``.

    ``segment_width`` splits the ``seq`` range into segments committed one by
    one (default: one segment).  ``stop_after`` stops with
    :class:`ReplayStopped` after that many segments of this run, as a crash
    would.  The rules recorded in the environment hold for every call.
    Returns per-procedure statistics of all applied calls.
    """
    env = Environment(spark, source_root).fork(out_root)
    store, state = env.versions, env.state
    calls = materialize(dedupe_call_log(env.read("procedure_call")))
    done = 0
    while True:
        last = state["meta"].get("last_seq")
        pending = calls if last is None else calls.where(F.col("seq") > F.lit(last))
        first = pending.agg(F.min("seq")).first()[0]
        if first is None:
            break
        if segment_width:
            end = (first // segment_width + 1) * segment_width
            segment = pending.where(F.col("seq") < F.lit(end))
        else:
            segment = pending
        top = segment.agg(F.max("seq")).first()[0]
        tables = {name: store.read(name, state) for name in REPLAYED_TABLES + LOOKUP_TABLES}
        changed, outcomes = apply_calls(tables, segment, now, env.seats_checked, deduped=True)
        changed["outcomes"] = Append(outcomes)
        state = store.commit(changed, {"last_seq": top, "segment": state["meta"].get("segment", 0) + 1})
        done += 1
        if stop_after is not None and done >= stop_after:
            raise ReplayStopped(f"stopped after {done} segment(s); last applied seq {top}")
    if "outcomes" not in state["tables"]:
        return call_statistics(spark.createDataFrame([], "seq bigint, procedure_name string, outcome string"))
    return call_statistics(store.read("outcomes", state))


def replayed_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The tables of the last committed replay version."""
    store = TableVersions(spark, out_root)
    state = store.latest()
    return {name: store.read(name, state) for name in REPLAYED_TABLES}
