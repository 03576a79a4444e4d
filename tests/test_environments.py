"""Building, merging and changing whole environments, and their SQL views.

Customers, flights and calls are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal
from threading import Barrier

import pytest
from conftest import call, data_dir, rows_of, seed_rows, ts, write_tables
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import evolution, integrity
from skyledger.operators import procedures as P
from skyledger.plans import batches, bulk, rebuild, replay
from skyledger.session import BATCH_BYTES, share_package, side_by_side
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.environments import Environment

NOW = ts(2024, 11, 1)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="environment-test-")


# ----------------------------------------------------------------------------- rebuild

def chained_rows() -> dict[str, list[tuple]]:
    """A customer without a name, whose order has an audit note; a full flight; a sound order."""
    rows = seed_rows()
    rows["booking_customer"].append((3, None, "Three", "three@example.com", None, None, None))
    rows["flight"].append((3, "Air C", "A", "B", ts(2024, 12, 1), ts(2024, 12, 2), Decimal("1.00"), 0))
    rows["booking_order"] += [(3, 3, 1, NOW, "Pending", Decimal("1.00"), 1), (4, 1, 3, NOW, "Pending", Decimal("1.00"), 1),
                              (5, None, None, NOW, None, None, None)]
    rows["order_audit_log"] = [(1, 3, NOW, "of the nameless customer's order"), (2, 1, NOW, "kept"), (3, 4, NOW, "full"),
                               (4, None, NOW, "of no order")]
    rows["maintenance_log"] = [(1, 3, NOW, "x", "completed"), (2, 1, NOW, "x", "completed"), (2, 1, NOW, "x", "completed")]
    rows["procedure_call"] = [
        call(1, P.UPDATE_AVAILABLE_SEATS, flight_id=1, seat_change=-150), call(2, P.UPDATE_AVAILABLE_SEATS, flight_id=3, seat_change=9),
        call(3, P.UPDATE_AVAILABLE_SEATS, flight_id=1, seat_change=-149), call(4, P.UPDATE_ORDER_STATUS, order_id=3, new_status="x"),
        call(5, P.UPDATE_ORDER_STATUS, order_id=1, new_status="Paid"), call(6, "drop_everything")]
    return rows


def test_rebuild_quarantines_along_references_and_replays_under_the_rules(spark):
    source, out = write_tables(spark, _scratch(), chained_rows()), _scratch()
    got = {tuple(row)[:3]: row.row_count for row in rebuild.rebuild_environment(spark, source, out, NOW).collect()}
    env = Environment(spark, out)
    assert {name: sorted(row[0] for row in env.read(name).collect()) for name in
            ("booking_customer", "flight", "booking_order", "order_audit_log", "maintenance_log")} == {
        "booking_customer": [1, 2], "flight": [1, 2], "booking_order": [1, 2, 5], "order_audit_log": [2, 4],
        "maintenance_log": [2]}
    assert got[("load", "booking_order", "quarantined")] == 2 and got[("load", "order_audit_log", "quarantined")] == 2
    assert {key[1:]: n for key, n in got.items() if key[0] == "replay"} == {
        (P.UPDATE_AVAILABLE_SEATS, "seat check"): 1, (P.UPDATE_AVAILABLE_SEATS, "no-op"): 1,
        (P.UPDATE_AVAILABLE_SEATS, "accepted"): 1, (P.UPDATE_ORDER_STATUS, "no-op"): 1,
        (P.UPDATE_ORDER_STATUS, "accepted"): 1, ("drop_everything", "unknown procedure"): 1}
    assert {row.flight_id: row.available_seats for row in env.read("flight").collect()} == {1: 1, 2: 200}
    assert rows_of(rebuild.rejected_calls(spark, out)) == [
        (1, P.UPDATE_AVAILABLE_SEATS, "seat check"), (6, "drop_everything", "unknown procedure")]
    broken = env.versions.read("order_audit_log_quarantine").select("row.audit_id", "broken_rules").collect()
    assert {row.audit_id: [tuple(x) for x in row.broken_rules] for row in broken} == {
        1: [("foreign_key", "order_id")], 3: [("foreign_key", "order_id")]}


def test_a_rebuilt_environment_breaks_no_rule_and_a_stopped_build_goes_on(spark, monkeypatch):
    root, out = data_dir("odd"), _scratch()
    with monkeypatch.context() as patch:  # stop after two of three schema changes, then before the load
        patch.setattr(rebuild, "migrate_schema", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            rebuild.rebuild_environment(spark, root, out, jobs.REPLAY_NOW)
    with monkeypatch.context() as patch:
        patch.setattr(rebuild, "replay_call_log", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            rebuild.rebuild_environment(spark, root, out, jobs.REPLAY_NOW)
    resumed = rows_of(rebuild.rebuild_environment(spark, root, out, jobs.REPLAY_NOW))
    assert rows_of(rebuild.rebuild_environment(spark, root, out, jobs.REPLAY_NOW)) == resumed

    env = Environment(spark, out)
    specs = {name: env.spec(name) for name in BOOKING_TABLES}
    assert env.seats_checked and integrity.integrity_audit(env.read_all(specs), specs).count() == 0
    assert env.read("booking_customer").columns[-1] == "join_date"
    for name in BOOKING_TABLES:
        rows = sum(n for stage, subject, _, n in resumed if (stage, subject) == ("load", name))
        assert rows == Environment(spark, root).read(name).distinct().count(), name
    calls = {subject: 0 for stage, subject, _, _ in resumed if stage == "replay"}
    for stage, subject, _, n in resumed:
        calls |= {subject: calls[subject] + n} if stage == "replay" else {}
    assert sum(calls.values()) == env.read("procedure_call").count()


# ----------------------------------------------------------------------------- recorded rules

def test_a_recorded_seat_check_holds_for_every_writer(spark):
    rows = seed_rows() | {"procedure_call": [call(1, P.UPDATE_AVAILABLE_SEATS, flight_id=1, seat_change=-150)]}
    root = write_tables(spark, _scratch(), rows)
    seats = lambda tables: {row.flight_id: row.available_seats for row in tables["flight"].collect()}
    assert seats(bulk.publish_procedure(spark, root, _scratch(), P.UPDATE_AVAILABLE_SEATS, NOW))[1] == 0
    assert evolution.add_seat_check(spark, root, Environment(spark, root).read("flight")).count() == 0
    assert seats(bulk.publish_procedure(spark, root, _scratch(), P.UPDATE_AVAILABLE_SEATS, NOW))[1] == 150
    out = _scratch()
    replay.replay_call_log(spark, root, out, NOW)
    assert seats(replay.replayed_tables(spark, out))[1] == 150
    assert rows_of(jobs.dry_run_calls(spark, root)) == [(P.UPDATE_AVAILABLE_SEATS, "seat check", 1)]


# ----------------------------------------------------------------------------- merged customers

def test_merging_customers_keeps_its_laws(spark):
    root, out = data_dir("sf0.01"), _scratch()
    report = jobs.merge_duplicate_customers(spark, root, out).collect()
    before, after = Environment(spark, root), Environment(spark, out)
    unique = {"booking_customer": BOOKING_TABLES["booking_customer"]}
    assert report and integrity.check_unique(after.read_all(unique), unique).count() == 0
    specs = {name: BOOKING_TABLES[name] for name in ("booking_order", "customer_feedback")}
    tables = [*specs, "booking_customer", "flight"]
    assert rows_of(integrity.check_foreign_key(after.read_all(tables), specs)) == \
        rows_of(integrity.check_foreign_key(before.read_all(tables), specs))
    kept = {row.customer_id: row.kept_customer_id for row in report}
    for name, column in (("booking_order", "orders_moved"), ("customer_feedback", "feedback_moved")):
        old, new = ({row[0]: row.asDict() for row in env.read(name).collect()} for env in (before, after))
        moved = [row for row in old.values() if row["customer_id"] in kept]
        assert new == {key: row | {"customer_id": kept.get(row["customer_id"], row["customer_id"])} for key, row in old.items()}
        assert len(moved) == sum(row[column] for row in report)
    assert jobs.merge_duplicate_customers(spark, out, _scratch()).count() == 0


def test_emails_compare_exactly_and_null_emails_are_nobody(spark):
    rows = seed_rows()
    person = ("A", "B")
    rows["booking_customer"] = [(i, *person, email, None, None, None) for i, email in
                                enumerate(["x", "X", "x ", None, None, "x", "x"], 1)]
    rows["booking_order"] = [(i, customer, 1, NOW, "s", None, 1) for i, customer in enumerate([6, 6, 7, 2, None, 99], 1)]
    root, out = write_tables(spark, _scratch(), rows), _scratch()
    assert rows_of(jobs.merge_duplicate_customers(spark, root, out)) == [(6, 1, 2, 0), (7, 1, 1, 0)]
    orders = Environment(spark, out).read("booking_order").collect()
    assert {row.order_id: row.customer_id for row in orders} == {1: 1, 2: 1, 3: 1, 4: 2, 5: None, 6: 99}


# ----------------------------------------------------------------------------- all or nothing

def test_a_batch_is_applied_whole_or_not_at_all(spark):
    root, out = data_dir("odd"), _scratch()
    source = Environment(spark, root)
    calls = source.read("procedure_call")
    states = {row.procedure_name: row for row in batches.apply_calls_or_fail(spark, root, out, jobs.REPLAY_NOW).collect()}
    refused = {}
    for procedure in P.PROCEDURES:
        result = bulk.run_procedure(source.read_all(bulk.READS[procedure]), calls, procedure, jobs.REPLAY_NOW)
        refused[procedure] = result.rejected.collect()
        first = min(((row.seq, row.reason) for row in refused[procedure]), default=(None, None))
        assert (states[procedure].failed_seq, states[procedure].reason) == first
        assert states[procedure].state == ("failed" if refused[procedure] else "applied")
    for name in replay.REPLAYED_TABLES:  # every batch of this log has a refused call
        assert rows_of(Environment(spark, out).read(name)) == rows_of(source.read(name))

    accepted = calls.where(~F.col("seq").isin([row.seq for rows in refused.values() for row in rows]))
    again = batches.apply_calls_or_fail(spark, out, out, jobs.REPLAY_NOW, accepted)
    assert {row.state for row in again.collect() if row.procedure_name in P.PROCEDURES} == {"applied"}
    whole = _scratch()
    replay.replay_call_log(spark, root, whole, jobs.REPLAY_NOW)
    for name in replay.REPLAYED_TABLES:
        assert rows_of(Environment(spark, out).read(name)) == rows_of(Environment(spark, whole).read(name)), name


def test_a_failed_batch_leaves_the_others_alone(spark):
    rows = seed_rows() | {"procedure_call": [
        call(3, P.UPDATE_ORDER_STATUS, order_id=1, new_status="x" * 21), call(1, P.UPDATE_ORDER_STATUS, order_id=1, new_status="Paid"),
        call(2, P.APPLY_DISCOUNT, order_id=1, discount_code="SAVE20"), call(4, "no_such"), call(4, "no_such")]}
    root, out = write_tables(spark, _scratch(), rows), _scratch()
    assert rows_of(batches.apply_calls_or_fail(spark, root, out, NOW)) == [
        (P.APPLY_DISCOUNT, 1, "applied", None, None), ("no_such", 1, "failed", 4, "unknown procedure"),
        (P.UPDATE_ORDER_STATUS, 2, "failed", 3, "status too long")]
    order = Environment(spark, out).read("booking_order").where("order_id = 1").first()
    assert (order.status, order.total_amount) == ("Confirmed", Decimal("400.00"))


# ----------------------------------------------------------------------------- SQL users

def test_sql_users_get_the_views_and_functions(spark):
    root = data_dir("odd")
    overview = jobs.customer_overview(spark, root).collect()
    assert sum(row.orders for row in overview) == jobs.customer_orders_report(spark, root).count()
    assert len(overview) == Environment(spark, root).read("booking_customer").count()
    for view, job in (("customer_orders_view", jobs.customer_orders_report),
                      ("customer_feedback_summary", jobs.customer_feedback_summary),
                      ("flight_maintenance_status", jobs.flight_maintenance_status)):
        assert rows_of(spark.sql(f"SELECT * FROM {view}")) == rows_of(job(spark, root))
    assert rows_of(spark.sql("SELECT * FROM get_customer_flight_history(1)")) == rows_of(jobs.customer_flight_history(spark, root))
    march = "TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-03-31 23:59:59.999999'"
    assert rows_of(spark.sql(f"SELECT * FROM get_upcoming_flights({march})")) == rows_of(jobs.upcoming_flights(spark, root))
    assert spark.sql("SELECT * FROM get_upcoming_flights(NULL, NULL)").count() == 0
    each = spark.sql("SELECT c.customer_id, h.order_id FROM booking_customer c, "
                     "LATERAL get_customer_flight_history(c.customer_id) h")
    assert rows_of(each) == rows_of(jobs.customer_flight_history_all(spark, root).select("customer_id", "order_id"))


def test_overview_of_customers_without_orders(spark):
    rows = seed_rows()
    rows["booking_customer"].append((3, "Kim", "Three", "k@example.com", date(2000, 1, 1), None, None))
    rows["booking_order"].append((3, 1, None, None, None, None, None))
    root = write_tables(spark, _scratch(), rows)
    got = {row.customer_id: (row.orders, row.total_ordered, row.feedback_count) for row in jobs.customer_overview(spark, root).collect()}
    assert got == {1: (2, Decimal("500.00"), 0), 2: (1, Decimal("1600.00"), 0), 3: (0, Decimal("0.00"), 0)}


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    together = Barrier(2)

    def count(n):
        together.wait(60)
        return spark.range(n).count()

    assert side_by_side(spark, count, [3, 5]) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda n: 1 // n, [1, 0])


def test_long_texts_reach_python_in_bounded_batches(spark):
    share_package(spark)
    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = texts.mapInPandas(lambda parts: (part.assign(n=len(part))[["n"]][:1] for part in parts), "n long").collect()
    assert sum(row.n for row in sizes) == 400 and max(row.n for row in sizes) * 100_000 <= 2 * BATCH_BYTES
