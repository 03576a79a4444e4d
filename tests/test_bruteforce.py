"""Whole-table jobs against plain Python versions of the same rules."""

from __future__ import annotations

from collections import Counter

import sequential
from conftest import data_dir

from skyledger import jobs
from skyledger.operators import procedures as P
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.tables import read_table


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_checked_seat_job_equals_sequential_replay(spark):
    root = data_dir("odd")
    flights = read_table(spark, root, "flight")
    calls = read_table(spark, root, "procedure_call")
    result = P.update_available_seats(flights, calls, checked=True)
    empty = {n: [] for n in ["booking_order", "booking_customer", "discount_code", "maintenance_log",
                             "customer_feedback", "order_audit_log"]}
    seat_calls = [c for c in _dicts(calls) if c["procedure_name"] == P.UPDATE_AVAILABLE_SEATS]
    expected = sequential.replay({**empty, "flight": _dicts(flights)}, seat_calls, None, checked=True)
    assert {r.flight_id: r.available_seats for r in result.table.collect()} == {
        k: v["available_seats"] for k, v in expected["flights"].items()}
    assert {r.seq: r.outcome for r in result.outcomes.collect()} == {k: v[1] for k, v in expected["outcomes"].items()}


def _audit_in_python(rows: dict[str, list[dict]]) -> Counter:
    out: Counter = Counter()
    for name, spec in BOOKING_TABLES.items():
        table = rows[name]
        for r in table:
            for c in spec.required:
                if r[c] is None:
                    out[(name, "not_null", c)] += 1
            for c, n in spec.lengths:
                if r[c] is not None and len(r[c].rstrip(" ")) > n:
                    out[(name, "length", c)] += 1
            for check in spec.checks:
                v = r[check.column]
                if v is not None and not (1 <= v <= 5 if check.name == "rating_range" else 0 <= v <= 100):
                    out[(name, "check", check.column)] += 1
        keys = Counter(r[spec.key] for r in table)
        for k, n in keys.items():
            if k is None or n > 1:
                out[(name, "primary_key", spec.key)] += n
        for c in spec.unique:
            values = Counter(r[c] for r in table if r[c] is not None)
            for v, n in values.items():
                if n > 1:
                    out[(name, "unique", c)] += n
        for fk in spec.foreign_keys:
            parent = {r[fk.parent_column] for r in rows[fk.parent]}
            for r in table:
                if r[fk.column] is not None and r[fk.column] not in parent:
                    out[(name, "foreign_key", fk.column)] += 1
    return out


def test_integrity_audit_equals_a_python_count(spark):
    root = data_dir("odd")
    rows = {name: _dicts(read_table(spark, root, name)) for name in BOOKING_TABLES}
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in jobs.integrity_audit(spark, root).collect()}
    assert got == dict(_audit_in_python(rows))
