"""Bulk procedure jobs: hand-worked seed cases and agreement with a sequential replay."""

from __future__ import annotations

from decimal import Decimal

import pytest
import sequential
from conftest import call, calls_frame, data_dir, seed_rows, table, ts
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger import jobs
from skyledger.operators import procedures as P
from skyledger.plans import replay
from skyledger.sources.tables import read_table

NOW = ts(2024, 11, 1)


def seed(spark, name, extra=()):
    return table(spark, name, seed_rows().get(name, []) + list(extra))


def empty(spark, name):
    return table(spark, name, [])


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_order_status_last_call_wins_null_allowed_unknown_ignored(spark):
    calls = calls_frame(spark, [call(1, "update_order_status", order_id=1, new_status="Paid"),
                                call(2, "update_order_status", order_id=1, new_status=None),
                                call(3, "update_order_status", order_id=99, new_status="Paid"),
                                call(3, "update_order_status", order_id=99, new_status="Paid")])
    result = P.update_order_status(seed(spark, "booking_order"), calls)
    orders = by_key(result.table, "order_id")
    assert orders[1].status is None and orders[2].status == "Pending"
    assert result.rejected.count() == 0
    assert sorted((r.seq, r.outcome) for r in result.outcomes.collect()) == [(1, "accepted"), (2, "accepted"),
                                                                             (3, "no-op")]


def test_order_status_length_rule(spark):
    calls = calls_frame(spark, [call(1, "update_order_status", order_id=1, new_status="x" * 21),
                                call(2, "update_order_status", order_id=2, new_status="Paid" + " " * 30),
                                call(3, "update_order_status", order_id=99, new_status="x" * 21)])
    result = P.update_order_status(seed(spark, "booking_order"), calls)
    orders = by_key(result.table, "order_id")
    assert orders[1].status == "Confirmed" and orders[2].status == "Paid" + " " * 16
    assert [(r.seq, r.reason) for r in result.rejected.collect()] == [(1, "status too long")]


def test_seat_changes_unchecked_and_checked(spark):
    calls = calls_frame(spark, [call(1, "update_available_seats", flight_id=1, seat_change=-149),
                                call(2, "update_available_seats", flight_id=1, seat_change=-5),
                                call(3, "update_available_seats", flight_id=1, seat_change=10),
                                call(4, "update_available_seats", flight_id=2, seat_change=None),
                                call(5, "update_available_seats", flight_id=None, seat_change=3)])
    plain = P.update_available_seats(seed(spark, "flight"), calls)
    assert by_key(plain.table, "flight_id")[1].available_seats == 6
    assert [(r.seq, r.reason) for r in plain.rejected.collect()] == [(4, "null seat change")]
    checked = P.update_available_seats(seed(spark, "flight"), calls, checked=True)
    assert by_key(checked.table, "flight_id")[1].available_seats == 11
    assert sorted((r.seq, r.reason) for r in checked.rejected.collect()) == [(2, "seat check"),
                                                                            (4, "null seat change")]


def test_seat_overflow_is_refused_and_later_calls_continue(spark):
    calls = calls_frame(spark, [call(1, "update_available_seats", flight_id=1, seat_change=2 ** 31 - 1 - 155),
                                call(2, "update_available_seats", flight_id=1, seat_change=10),
                                call(3, "update_available_seats", flight_id=1, seat_change=-60)])
    result = P.update_available_seats(seed(spark, "flight"), calls)
    assert by_key(result.table, "flight_id")[1].available_seats == 2 ** 31 - 1 - 5 - 60
    assert [(r.seq, r.reason) for r in result.rejected.collect()] == [(2, "integer overflow")]


def _discount(spark, calls, orders=None, codes=None, now=NOW):
    return P.apply_discount(orders or seed(spark, "booking_order"), codes or seed(spark, "discount_code"),
                            calls_frame(spark, calls), empty(spark, "order_audit_log"), now)


def test_discount_compounds_and_audits(spark):
    result = _discount(spark, [call(1, "apply_discount", order_id=1, discount_code="SAVE20"),
                               call(2, "apply_discount", order_id=1, discount_code="SAVE20")])
    assert by_key(result.table, "order_id")[1].total_amount == Decimal("320.00")
    audit = sorted(result.extra["audit"].collect(), key=lambda r: r.audit_id)
    assert [(r.audit_id, r.order_id, r.change_description) for r in audit] == [
        (1, 1, "Discount SAVE20 applied with 20.00% off."), (2, 1, "Discount SAVE20 applied with 20.00% off.")]


def test_discount_rounds_per_call(spark):
    orders = table(spark, "booking_order", [(1, 1, 1, NOW, "Open", Decimal("10.05"), 1)])
    codes = table(spark, "discount_code", [(1, "HALF", Decimal("50.00"), ts(2030, 1, 1))])
    one = _discount(spark, [call(1, "apply_discount", order_id=1, discount_code="HALF")], orders, codes)
    assert by_key(one.table, "order_id")[1].total_amount == Decimal("5.03")
    two = _discount(spark, [call(1, "apply_discount", order_id=1, discount_code="HALF"),
                            call(2, "apply_discount", order_id=1, discount_code="HALF")], orders, codes)
    assert by_key(two.table, "order_id")[1].total_amount == Decimal("2.52")


def test_discount_expiry_edges_and_rejections(spark):
    at_expiry = _discount(spark, [call(1, "apply_discount", order_id=1, discount_code="SAVE20")],
                          now=ts(2024, 12, 31))
    assert at_expiry.rejected.count() == 0
    late = _discount(spark, [call(1, "apply_discount", order_id=1, discount_code="SAVE20")],
                     now=ts(2024, 12, 31, 0, 0, 1))
    assert [r.reason for r in late.rejected.collect()] == ["Invalid or expired discount code."]
    codes = seed(spark, "discount_code", [(3, "NODATE", Decimal("5.00"), None), (4, "NULLPCT", None, ts(2030, 1, 1)),
                                          (5, "SAVE20", Decimal("90.00"), ts(2030, 1, 1))])
    result = _discount(spark, [call(1, "apply_discount", order_id=1, discount_code="nope"),
                               call(2, "apply_discount", order_id=1, discount_code="save20"),
                               call(3, "apply_discount", order_id=1, discount_code="NODATE"),
                               call(4, "apply_discount", order_id=99, discount_code="SAVE20"),
                               call(5, "apply_discount", order_id=None, discount_code="SAVE20"),
                               call(6, "apply_discount", order_id=2, discount_code="NULLPCT")], codes=codes)
    reasons = {r.seq: r.reason for r in result.extra["rejections"].collect()}
    assert reasons == {1: "Invalid or expired discount code.", 2: "Invalid or expired discount code.",
                       3: "Invalid or expired discount code.", 4: "unknown order"}
    orders = by_key(result.table, "order_id")
    assert orders[1].total_amount == Decimal("500.00") and orders[2].total_amount is None
    audit = {r.audit_id: (r.order_id, r.change_description) for r in result.extra["audit"].collect()}
    assert audit == {1: (None, "Discount SAVE20 applied with 20.00% off."),
                     2: (2, "Discount NULLPCT applied with % off.")}


def test_appends_number_after_existing_rows(spark):
    logs = table(spark, "maintenance_log", [(7, 1, NOW, "old", "completed")])
    calls = calls_frame(spark, [call(1, "add_maintenance_log", flight_id=1, description="check"),
                                call(2, "add_maintenance_log", flight_id=99, description="check"),
                                call(3, "add_maintenance_log", flight_id=None, description="y" * 501),
                                call(4, "add_maintenance_log", flight_id=None, description="z" + " " * 600)])
    result = P.add_maintenance_log(seed(spark, "flight"), logs, calls, NOW)
    rows = sorted(result.table.collect(), key=lambda r: r.log_id)
    assert [(r.log_id, r.flight_id, r.maintenance_status, len(r.description)) for r in rows] == [
        (8, 1, "pending", 5), (9, None, "pending", 500)]
    assert sorted((r.seq, r.reason) for r in result.rejected.collect()) == [(2, "unknown flight"),
                                                                           (3, "description too long")]
    calls = calls_frame(spark, [call(i, "record_feedback", customer_id=1, rating=v)
                                for i, v in enumerate([0, 1, 5, 6, None], start=1)])
    fb = P.record_feedback(seed(spark, "booking_customer"), empty(spark, "customer_feedback"), calls, NOW)
    assert sorted((r.feedback_id, r.rating) for r in fb.table.collect()) == [(1, 1), (2, 5), (3, None)]
    assert sorted(r.seq for r in fb.rejected.collect()) == [1, 4]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_jobs_equal_a_sequential_replay(spark, folder):
    root = data_dir(folder)
    names = ["booking_order", "flight", "booking_customer", "discount_code", "maintenance_log",
             "customer_feedback", "order_audit_log"]
    t = {n: read_table(spark, root, n) for n in names}
    calls = read_table(spark, root, "procedure_call")
    now = jobs.REPLAY_NOW
    expected = sequential.replay({n: _dicts(df) for n, df in t.items()}, _dicts(calls), now.replace(tzinfo=None))
    changed, outcomes = replay.apply_calls(t, calls, now)
    assert {r.seq: (r.procedure_name, r.outcome) for r in outcomes.collect()} == expected["outcomes"]
    orders = {r.order_id: r.asDict() for r in changed["booking_order"].collect()}
    assert orders == expected["orders"]
    flights = {r.flight_id: r.asDict() for r in changed["flight"].collect()}
    assert flights == expected["flights"]
    for name, key in [("maintenance_log", "logs"), ("customer_feedback", "feedback"), ("order_audit_log", "audit")]:
        got = sorted(_dicts(changed[name].rows), key=lambda r: list(r.values())[0])
        assert got == expected[key]


seat_calls = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]),
                                st.one_of(st.none(), st.integers(-200, 200),
                                          st.sampled_from([2 ** 31 - 1, -(2 ** 31), 2 ** 30]))),
                      min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(seat_calls, st.booleans())
def test_seat_fold_property(spark, changes, checked):
    flights = [(1, "A", "X", "Y", NOW, NOW, Decimal("1.00"), 5), (2, "B", "X", "Y", NOW, NOW, Decimal("1.00"), None),
               (3, "C", "X", "Y", NOW, NOW, Decimal("1.00"), 0)]
    calls = [call(i, "update_available_seats", flight_id=f, seat_change=c) for i, (f, c) in enumerate(changes)]
    result = P.update_available_seats(table(spark, "flight", flights), calls_frame(spark, calls), checked=checked)
    cols = ["flight_id", "airline", "departure_city", "arrival_city", "departure_time", "arrival_time", "price",
            "available_seats"]
    tables = {"booking_order": [], "booking_customer": [], "discount_code": [], "maintenance_log": [],
              "customer_feedback": [], "order_audit_log": [], "flight": [dict(zip(cols, f)) for f in flights]}
    expected = sequential.replay(tables, [dict(zip(sequential_columns(), c)) for c in calls], NOW, checked)
    assert {r.flight_id: r.available_seats for r in result.table.collect()} == {
        k: v["available_seats"] for k, v in expected["flights"].items()}
    assert {r.seq: r.outcome for r in result.outcomes.collect()} == {k: v[1] for k, v in expected["outcomes"].items()}


def sequential_columns():
    from conftest import CALL_COLUMNS
    return CALL_COLUMNS
