"""Schema changes, migrations, ingest, and generic inserts and updates."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from conftest import data_dir, rows_of, seed_rows, table, ts, write_tables
from pyspark.sql import functions as F

from skyledger.operators import evolution, writes
from skyledger.plans import ingest, migrate
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.tables import SchemaMismatch, read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="evolution-test-")


def test_seat_check_is_recorded_only_without_violations(spark):
    env = _scratch()
    flights = table(spark, "flight", seed_rows()["flight"])
    assert evolution.add_seat_check(spark, env, flights).count() == 0
    assert any(c.name == "seat_check" for c in evolution.effective_spec(spark, env, "flight").checks)
    env2 = _scratch()
    zero = table(spark, "flight", seed_rows()["flight"] + [(3, "C", "X", "Y", None, None, None, 0)])
    assert rows_of(evolution.add_seat_check(spark, env2, zero)) == [(3, 0)]
    assert not evolution.effective_spec(spark, env2, "flight").checks


def test_join_date_reads_old_and_new_files_together(spark):
    env = _scratch()
    customers = table(spark, "booking_customer", seed_rows()["booking_customer"])
    widened = evolution.add_join_date_column(spark, env, customers)
    assert widened.columns[-1] == "join_date" and all(r.join_date is None for r in widened.collect())
    old = os.path.join(env, "old")
    customers.write.parquet(old)
    spec = evolution.effective_spec(spark, env, "booking_customer")
    new = os.path.join(env, "new")
    spark.createDataFrame([(3, "Kim", "Three", "k@x.example", None, None, None, date(2025, 1, 2))],
                          spec.schema).write.parquet(new)
    both = {r.customer_id: r.join_date for r in evolution.read_widened(spark, [old, new], spec).collect()}
    assert both == {1: None, 2: None, 3: date(2025, 1, 2)}


def test_promotion_table_rules(spark):
    rows = [(1, "Spring", date(2024, 3, 1), date(2024, 2, 1), Decimal("5.00")),
            (2, None, date(2024, 3, 1), date(2024, 4, 1), None),
            (3, "x" * 51, date(2024, 3, 1), date(2024, 4, 1), None),
            (4, "y" * 50 + "   ", date(2024, 3, 1), date(2024, 4, 1), None),
            (5, "Dup", date(2024, 3, 1), date(2024, 4, 1), None),
            (5, "Dup", date(2024, 3, 1), date(2024, 4, 1), None)]
    accepted, rejected = evolution.create_promotion_table(table(spark, "promotion", rows))
    assert sorted(r.promotion_id for r in accepted.collect()) == [1, 4]
    assert sorted(r.promotion_id for r in rejected.collect()) == [2, 3, 5, 5]


def test_migration_stops_at_a_refused_version_and_reruns_the_same(spark):
    root = data_dir("sf0.01")
    env = _scratch()
    first = rows_of(migrate.migrate_schema(spark, root, env))
    assert first == [(1, "create promotion table", "applied"), (2, "add customer join_date", "applied"),
                     (3, "add flight seat check", "failed")]
    assert rows_of(migrate.migrate_schema(spark, root, env)) == first
    assert migrate.applied_versions(spark, env) == {1, 2}
    clean = _scratch()
    write_tables(spark, clean, seed_rows())
    env2 = _scratch()
    assert [r[2] for r in rows_of(migrate.migrate_schema(spark, clean, env2))] == ["applied"] * 3


def test_ingest_law_and_quarantine(spark):
    root = data_dir("odd")
    out = _scratch()
    counts = {r.table_name: r for r in ingest.ingest_booking_tables(spark, root, out).collect()}
    for name, r in counts.items():
        distinct = read_table(spark, root, name).distinct().count()
        assert r.rows_written + r.rows_quarantined == distinct, name
    clean = ingest.loaded_tables(spark, out)["booking_customer"]
    assert clean.where(F.col("first_name").isNull()).count() == 0
    assert clean.groupBy("email").count().where("count > 1 and email is not null").count() == 0
    again = {r.table_name: r for r in ingest.ingest_booking_tables(spark, root, out).collect()}
    assert again == counts


def test_ingest_refuses_a_file_with_other_types(spark):
    bad = _scratch()
    write_tables(spark, bad, seed_rows())
    path = os.path.join(bad, "flight.parquet")
    spark.read.parquet(path).withColumn("available_seats", F.col("available_seats").cast("string")) \
        .write.mode("overwrite").parquet(os.path.join(bad, "flight_tmp.parquet"))
    spark.read.parquet(os.path.join(bad, "flight_tmp.parquet")).write.mode("overwrite").parquet(path)
    out = _scratch()
    with pytest.raises(SchemaMismatch):
        ingest.ingest_booking_tables(spark, bad, out)
    assert os.listdir(out) == []


def test_insert_rows_fills_defaults_assigns_ids_and_refuses_bad_rows(spark):
    seed = seed_rows()
    orders = table(spark, "booking_order", seed["booking_order"])
    parents = {"booking_customer": table(spark, "booking_customer", seed["booking_customer"]),
               "flight": table(spark, "flight", seed["flight"])}
    rows = spark.createDataFrame(
        [(10, 1, 1, Decimal("10.00")), (11, 99, 1, Decimal("1.00")), (12, None, None, None)],
        "seq long, customer_id long, flight_id long, total_amount decimal(10,2)")
    stored, rejected = writes.insert_rows(BOOKING_TABLES["booking_order"], orders, rows, parents, ts(2024, 11, 1))
    got = sorted(stored.collect(), key=lambda r: r.order_id)
    assert [(r.order_id, r.status, r.customer_id) for r in got] == [(3, "Pending", 1), (4, "Pending", None)]
    assert rows_of(rejected) == [(11, "foreign_key:customer_id")]
    explicit = spark.createDataFrame([(1, None)], "seq long, status string")
    stored, _ = writes.insert_rows(BOOKING_TABLES["booking_order"], orders, explicit, parents, ts(2024, 11, 1))
    assert stored.first().status is None
    customers = parents["booking_customer"]
    new = spark.createDataFrame([(1, "A", "B", "one@example.com"), (2, "C", "D", "ONE@example.com"),
                                 (3, "E", "F", "new@example.com"), (4, "G", "H", "new@example.com")],
                                "seq long, first_name string, last_name string, email string")
    stored, rejected = writes.insert_rows(BOOKING_TABLES["booking_customer"], customers, new, {}, ts(2024, 11, 1))
    assert sorted(r.email for r in stored.collect()) == ["ONE@example.com", "new@example.com"]
    assert rows_of(rejected) == [(1, "unique:email"), (4, "unique:email")]


def test_update_rows_enforces_rules_on_new_values(spark):
    seed = seed_rows()
    orders = table(spark, "booking_order", seed["booking_order"])
    parents = {"booking_customer": table(spark, "booking_customer", seed["booking_customer"]),
               "flight": table(spark, "flight", seed["flight"])}
    new, rejected = writes.update_rows(BOOKING_TABLES["booking_order"], orders, F.col("order_id") == 1,
                                       {"status": F.lit("Paid")}, parents)
    assert {r.order_id: r.status for r in new.collect()} == {1: "Paid", 2: "Pending"}
    new, rejected = writes.update_rows(BOOKING_TABLES["booking_order"], orders, "order_id = 2",
                                       {"customer_id": F.lit(99), "total_amount": F.lit(Decimal("1e9"))}, parents)
    assert {r.order_id: r.customer_id for r in new.collect()} == {1: 1, 2: 2}
    assert rows_of(rejected) == [(2, "numeric_range:total_amount")]
    nothing, _ = writes.update_rows(BOOKING_TABLES["booking_order"], orders, F.lit(False), {"status": "'x'"}, parents)
    assert rows_of(nothing) == rows_of(orders)


def test_recorded_changes_hold_for_later_reads_and_writes(spark):
    env = write_tables(spark, _scratch(), seed_rows())
    flights, _ = evolution.read_current(spark, env, "flight")
    assert evolution.add_seat_check(spark, env, flights).count() == 0
    flights, spec = evolution.read_current(spark, env, "flight")
    kept, refused = writes.update_rows(spec, flights, "flight_id = 1", {"available_seats": F.lit(0)}, {})
    assert rows_of(refused) == [(1, "check:seat_check")] and kept.where("available_seats = 0").count() == 0
    rows = flights.limit(1).drop("flight_id").withColumn("seq", F.lit(1)).withColumn("available_seats", F.lit(0))
    assert rows_of(writes.insert_rows(spec, flights, rows, {}, ts(2024, 1, 1))[1]) == [(1, "check:seat_check")]

    customers, _ = evolution.read_current(spark, env, "booking_customer")
    evolution.add_join_date_column(spark, env, customers)
    _, spec = evolution.read_current(spark, env, "booking_customer")
    spark.createDataFrame([(3, "Kim", "Three", "k@x.example", None, None, None, date(2025, 1, 2))], spec.schema) \
        .write.mode("append").parquet(os.path.join(env, "booking_customer.parquet"))
    both = {r.customer_id: r.join_date for r in evolution.read_current(spark, env, "booking_customer")[0].collect()}
    assert both == {1: None, 2: None, 3: date(2025, 1, 2)}


def test_updates_never_leave_a_unique_value_twice(spark):
    rng = random.Random(3)
    spec = BOOKING_TABLES["booking_customer"]
    cases = [{1: "y", 2: "z"}, {1: "y", 2: "x"}, {1: "y", 2: "z", 3: "x"}, {1: "w", 2: "w"}, {1: "x", 2: "v"}]
    cases += [{i: rng.choice("xyzvw") for i in rng.sample([1, 2, 3], 2)} for _ in range(4)]
    customers = table(spark, "booking_customer", [(i, "A", "B", mail, None, None, None) for i, mail in enumerate("xyz", 1)])
    for case in cases:
        value = F.create_map(*[F.lit(x) for pair in case.items() for x in pair])[F.col("customer_id")]
        new, refused = writes.update_rows(spec, customers, F.col("customer_id").isin(*case), {"email": value}, {})
        mails = {r.customer_id: r.email for r in new.collect()}
        lost = {r.row_id for r in refused.collect()}
        assert len(set(mails.values())) == 3, case
        assert all(mails[i] == mail for i, mail in case.items() if i not in lost)


@pytest.mark.parametrize("change", ["missing", "extra", "type"])
def test_ingest_checks_every_part_file(spark, change):
    bad = write_tables(spark, _scratch(), seed_rows())
    part = table(spark, "flight", seed_rows()["flight"])
    part = {"missing": part.drop("airline"), "extra": part.withColumn("gate", F.lit("A1")),
            "type": part.withColumn("available_seats", F.col("available_seats").cast("string"))}[change]
    part.write.mode("append").parquet(os.path.join(bad, "flight.parquet"))
    out = _scratch()
    with pytest.raises(SchemaMismatch):
        ingest.ingest_booking_tables(spark, bad, out)
    assert os.listdir(out) == []
