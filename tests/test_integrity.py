"""Integrity checks against reference SQL, and on injected faults."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from conftest import assert_same_rows, data_dir, duck_rows, rows_of, table, ts

from skyledger import jobs
from skyledger.operators import integrity
from skyledger.sources.catalog import BOOKING_TABLES

CASES = [
    ("check_not_null", integrity.CHECK_NOT_NULL_SQL),
    ("check_primary_key", integrity.CHECK_PRIMARY_KEY_SQL),
    ("check_unique", integrity.CHECK_UNIQUE_SQL),
    ("check_foreign_key", integrity.CHECK_FOREIGN_KEY_SQL),
    ("check_predicate", integrity.CHECK_PREDICATE_SQL),
    ("check_length", integrity.CHECK_LENGTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), duck_rows(root, sql))


def test_audit_counts_agree_with_the_checks(spark):
    root = data_dir("odd")
    audit = {(r.table_name, r.rule, r.column_name): r.violations for r in jobs.integrity_audit(spark, root).collect()}
    for r in jobs.check_primary_key(spark, root).groupBy("table_name").sum("row_count").collect():
        key = BOOKING_TABLES[r.table_name].key
        assert audit[(r.table_name, "primary_key", key)] == r["sum(row_count)"]
    for r in jobs.check_unique(spark, root).groupBy("table_name", "column_name").sum("row_count").collect():
        assert audit[(r.table_name, "unique", r.column_name)] == r["sum(row_count)"]
    checks = {(r.table_name, r.check_name): 0 for r in jobs.check_predicate(spark, root).collect()}
    assert all(k[0] in {t for t, _, _ in audit} for k in checks)
    assert all(v > 0 for v in audit.values())


def test_injected_faults_are_found(spark):
    # Made-up rows, each breaking one rule.
    customers = table(spark, "booking_customer", [
        (1, "Ann", "Lee", "a@x.example", date(1990, 1, 1), "1", "x"),
        (2, None, "Lee", "A@x.example", date(1990, 1, 1), "1", "x"),
        (3, "Bo", "Lee", "a@x.example", date(1990, 1, 1), "1" * 21, "x"),
        (3, "Bo", "Lee", "b@x.example", date(1990, 1, 1), "1" + " " * 30, "x")])
    feedback = table(spark, "customer_feedback", [
        (1, 1, ts(2024, 1, 1), 6, None), (2, 9, ts(2024, 1, 1), None, None), (3, None, ts(2024, 1, 1), 0, None),
        (3, None, ts(2024, 1, 1), 0, None)])
    tables = {"booking_customer": customers, "customer_feedback": feedback}
    specs = {n: BOOKING_TABLES[n] for n in tables}
    assert rows_of(integrity.check_not_null(tables, specs)) == [("booking_customer", "first_name", 2)]
    assert sorted(rows_of(integrity.check_primary_key(tables, specs))) == [
        ("booking_customer", 3, 2), ("customer_feedback", 3, 2)]
    unique = rows_of(integrity.check_unique(tables, {"booking_customer": specs["booking_customer"]}))
    assert unique == [("booking_customer", "email", "a@x.example", 2, (1, 3))]
    fks = rows_of(integrity.check_foreign_key(tables, {"customer_feedback": specs["customer_feedback"]}))
    assert fks == [("customer_feedback", "customer_id", 2, 9)]
    preds = rows_of(integrity.check_predicate(tables, specs))
    assert preds == sorted([("customer_feedback", "rating_range", 1, Decimal("6")),
                            ("customer_feedback", "rating_range", 3, Decimal("0"))], key=repr)
    lengths = rows_of(integrity.check_length(tables, specs))
    assert lengths == [("booking_customer", "phone", 3, 21)]
    audit = {(r.table_name, r.rule, r.column_name): r.violations
             for r in integrity.integrity_audit(tables, specs).collect()}
    assert audit[("customer_feedback", "check", "rating")] == 3
    assert audit[("customer_feedback", "primary_key", "feedback_id")] == 2
    assert audit[("booking_customer", "unique", "email")] == 2
    assert audit[("customer_feedback", "foreign_key", "customer_id")] == 1
