"""Physical plans of the reports: JVM-only, no single-partition exchange, pruned scans."""

from __future__ import annotations

import pytest
from conftest import data_dir

from skyledger import jobs

REPORTS = ["customer_orders_report", "customer_orders_with_tickets", "customer_feedback_summary",
           "flight_maintenance_status", "customer_flight_history_all", "upcoming_flights",
           "upcoming_flights_by_period", "check_not_null", "check_length", "integrity_audit"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm_and_parallel(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # A single-partition exchange may only gather one partial-aggregate row per partition.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[], functions=[partial_" in lines[i + 1], lines[i + 1]


def test_history_scan_reads_only_the_needed_columns(spark):
    plan = _plan(jobs.customer_flight_history(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,1)" in plan
    assert "ticket_quantity" not in plan
