"""Run one bulk procedure against an environment and publish its outputs together."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import procedures as P
from skyledger.sources.environments import Environment
from skyledger.sources.tables import check_destination
from skyledger.sources.versions import Append, TableVersions

# Which tables each procedure reads, and the name its main output is published under.
READS = {
    P.UPDATE_ORDER_STATUS: ["booking_order"],
    P.UPDATE_AVAILABLE_SEATS: ["flight"],
    P.APPLY_DISCOUNT: ["booking_order", "discount_code", "order_audit_log"],
    P.ADD_MAINTENANCE_LOG: ["flight", "maintenance_log"],
    P.RECORD_FEEDBACK: ["booking_customer", "customer_feedback"],
}
APPENDS = {
    P.APPLY_DISCOUNT: {"order_audit_log": "audit"},
    P.ADD_MAINTENANCE_LOG: {"maintenance_log": "maintenance_log_new_rows"},
    P.RECORD_FEEDBACK: {"customer_feedback": "customer_feedback_new_rows"},
}
PUBLISHES = {
    P.UPDATE_ORDER_STATUS: "booking_order",
    P.UPDATE_AVAILABLE_SEATS: "flight",
    P.APPLY_DISCOUNT: "booking_order",
    P.ADD_MAINTENANCE_LOG: "maintenance_log_new_rows",
    P.RECORD_FEEDBACK: "customer_feedback_new_rows",
}


def run_procedure(tables: dict[str, DataFrame], calls: DataFrame, procedure: str, now: datetime,
                  checked: bool = False, deduped: bool = False) -> P.JobResult:
    """Evaluate one procedure's calls against ``tables`` (lazy)."""
    if procedure == P.UPDATE_ORDER_STATUS:
        return P.update_order_status(tables["booking_order"], calls, deduped)
    if procedure == P.UPDATE_AVAILABLE_SEATS:
        return P.update_available_seats(tables["flight"], calls, checked, deduped)
    if procedure == P.APPLY_DISCOUNT:
        return P.apply_discount(tables["booking_order"], tables["discount_code"], calls,
                                tables["order_audit_log"], now, deduped)
    if procedure == P.ADD_MAINTENANCE_LOG:
        return P.add_maintenance_log(tables["flight"], tables["maintenance_log"], calls, now, deduped)
    if procedure == P.RECORD_FEEDBACK:
        return P.record_feedback(tables["booking_customer"], tables["customer_feedback"], calls, now, deduped)
    raise ValueError(f"unknown procedure {procedure}")


def changed_tables(procedure: str, result: P.JobResult) -> dict[str, DataFrame | Append]:
    """What a procedure's job changes in an environment: whole tables, or new rows as a part of their own."""
    if procedure in (P.ADD_MAINTENANCE_LOG, P.RECORD_FEEDBACK):
        return {name: Append(result.table) for name in APPENDS[procedure]}
    return {PUBLISHES[procedure]: result.table,
            **{name: Append(result.extra[rows]) for name, rows in APPENDS.get(procedure, {}).items()}}


def publish_procedure(spark: SparkSession, source_root: str, out_root: str, procedure: str, now: datetime,
                      checked: bool | None = None) -> dict[str, DataFrame]:
    """Run one procedure over the tables in ``source_root`` and commit its outputs under ``out_root``.

    The main table, the rejected calls (seq, reason), the accepted count and,
    for discounts, the audit rows and detailed rejections are committed as
    one version: readers see all of them or none.  Appending procedures
    also commit the appended table (the given rows plus the new part).
    Seat changes keep to the seat check where the environment has recorded it;
    ``checked`` overrides that.  Returns the committed outputs read back.
    """
    env = Environment(spark, source_root)
    checked = env.seats_checked if checked is None else checked
    result = run_procedure(env.read_all(READS[procedure]), env.read("procedure_call"), procedure, now, checked)
    outputs = {PUBLISHES[procedure]: result.table,
               "rejected_calls": result.rejected,
               "accepted_count": result.accepted_count}
    outputs.update(result.extra)
    # Appended tables: the given rows stay where they are, the new rows become a part of their own.
    for table, rows in APPENDS.get(procedure, {}).items():
        outputs[table] = Append(outputs[rows], base=env.paths(table))
    sources = [path for name in [*READS[procedure], "procedure_call"] for path in env.paths(name)]
    check_destination(out_root, sources)
    store = TableVersions(spark, out_root)
    state = store.commit(outputs, {"procedure": procedure, "checked": checked}, sources=sources)
    return {name: store.read(name, state) for name in outputs}


def accepted_total(outputs: dict[str, DataFrame]) -> int:
    return outputs["accepted_count"].select(F.sum("accepted")).first()[0] or 0
