"""Reports against their reference SQL, on the generated tables and on the odd copy."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from conftest import assert_same_rows, data_dir, duck_rows, rows_of, seed_rows, table, ts
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators import reports

CASES = [
    ("customer_orders_report", reports.CUSTOMER_ORDERS_SQL),
    ("customer_orders_with_tickets", reports.CUSTOMER_ORDERS_WITH_TICKETS_SQL),
    ("customer_feedback_summary", reports.CUSTOMER_FEEDBACK_SUMMARY_SQL),
    ("flight_maintenance_status", reports.FLIGHT_MAINTENANCE_STATUS_SQL),
    ("customer_flight_history", reports.CUSTOMER_FLIGHT_HISTORY_SQL),
    ("customer_flight_history_all", reports.CUSTOMER_FLIGHT_HISTORY_ALL_SQL),
    ("upcoming_flights", reports.UPCOMING_FLIGHTS_SQL),
    ("upcoming_flights_by_period", reports.UPCOMING_FLIGHTS_BY_PERIOD_SQL),
    ("flight_load_report", reports.FLIGHT_LOAD_SQL),
    ("route_distance_report", reports.ROUTE_DISTANCES_SQL),
    ("customer_retention", reports.CUSTOMER_RETENTION_SQL),
    ("monthly_sales_report", reports.MONTHLY_SALES_SQL),
    ("discount_usage_report", reports.DISCOUNT_USAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), duck_rows(root, sql))


def test_history_is_ordered_oldest_first_with_null_dates_last(spark):
    orders = table(spark, "booking_order", [
        (1, 1, 1, ts(2024, 11, 1), "Confirmed", None, 1),
        (2, 2, 2, ts(2024, 11, 1), "Pending", None, 2),
        (3, 1, 2, None, "Open", None, 1),
        (4, 1, 2, ts(2024, 10, 1), "Open", None, 1),
        (5, 1, 99, ts(2024, 9, 1), "Open", None, 1),
        (6, 1, None, ts(2024, 9, 1), "Open", None, 1)])
    flights = table(spark, "flight", seed_rows()["flight"])
    got = [r.order_id for r in reports.customer_flight_history(orders, flights, 1).collect()]
    assert got == [4, 1, 3]
    assert reports.customer_flight_history(orders, flights, None).count() == 0
    assert reports.customer_flight_history(orders, flights, 42).count() == 0


def test_history_positions_survive_small_slices(spark):
    # Many orders of one customer spread over many slices must number 1..n.
    orders = spark.range(1, 501).select(
        F.col("id").alias("order_id"), F.lit(1).cast("long").alias("customer_id"),
        (F.col("id") % 2 + 1).alias("flight_id"),
        F.when(F.col("id") % 7 == 0, None).otherwise(
            F.timestamp_seconds(F.lit(1_700_000_000) + (F.col("id") * 7919) % 100_000 * 3600)).alias("order_date"),
        F.lit("Open").alias("status"), F.lit(None).cast("decimal(10,2)").alias("total_amount"),
        F.lit(1).alias("ticket_quantity"))
    customers = table(spark, "booking_customer", seed_rows()["booking_customer"])
    flights = table(spark, "flight", seed_rows()["flight"])
    got = reports.customer_flight_history_all(customers, orders, flights).orderBy("position").collect()
    expected = reports.customer_flight_history(orders, flights, 1).collect()
    assert [r.position for r in got] == list(range(1, 501))
    assert [r.order_id for r in got] == [r.order_id for r in expected]


def test_seed_views(spark):
    seed = seed_rows()
    customers = table(spark, "booking_customer", seed["booking_customer"])
    orders = table(spark, "booking_order", seed["booking_order"] + [(3, None, 1, ts(2024, 11, 1), "Open", None, 1)])
    assert reports.customer_orders(customers, orders).count() == 2
    assert sorted(r.ticket_quantity for r in reports.customer_orders_with_tickets(customers, orders).collect()) == [1, 2]
    feedback = table(spark, "customer_feedback", [(1, 1, ts(2024, 1, 1), 5, None), (2, 1, ts(2024, 1, 1), 4, None),
                                                  (3, 1, ts(2024, 1, 1), None, "x")])
    summary = {r.customer_id: (r.average_rating, r.feedback_count)
               for r in reports.customer_feedback_summary(customers, feedback).collect()}
    assert summary[1][0] == 4.5 and summary[1][1] == 3
    assert summary[2] == (None, 0)
    flights = table(spark, "flight", seed["flight"])
    logs = table(spark, "maintenance_log", [(i, 1, ts(2024, 1, 1), "x", s) for i, s in
                                            enumerate(["completed", "Completed", "pending", None], start=1)]
                 + [(1, 1, ts(2024, 1, 1), "x", "completed")])
    status = {r.flight_id: (r.maintenance_count, r.completed_maintenance)
              for r in reports.flight_maintenance_status(flights, logs).collect()}
    assert status == {1: (4, 1), 2: (0, 0)}


def test_upcoming_range_edges(spark):
    flights = table(spark, "flight", seed_rows()["flight"])
    both = reports.upcoming_flights(flights, ts(2024, 11, 20, 10), ts(2024, 12, 1, 16))
    assert sorted(r.flight_id for r in both.collect()) == [1, 2]
    assert reports.upcoming_flights(flights, ts(2024, 12, 1, 16), ts(2024, 11, 20, 10)).count() == 0
    assert reports.upcoming_flights(flights, None, ts(2024, 12, 1)).count() == 0


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2, 3), (-2, 3), (1, 3), (7, 6), (0, 0)], "s long, n long")
    from skyledger.functions.numbers import exact_mean
    got = [r[0] for r in df.select(exact_mean("s", "n")).collect()]
    assert [str(v) if v is not None else None for v in got] == [
        "0.6666666666666667", "-0.6666666666666667", "0.3333333333333333", "1.1666666666666667", None]


def test_summary_filters_reach_the_scan(spark, sf):
    plan = jobs.upcoming_flights(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "departure_time" in plan
    assert rows_of(jobs.upcoming_flights(spark, sf))


def test_flights_by_period_equals_the_single_report_for_any_range(spark):
    rng = random.Random(5)
    day = lambda: ts(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 120))
    flights = table(spark, "flight", [(i, "A", "X", "Y", day() if i % 9 else None, None, None, i) for i in range(60)])
    ranges = list({(day(), day()) for _ in range(12)}) + [(None, day()), (day(), None)]
    found = reports.flights_by_period(flights, spark.createDataFrame(ranges, "range_start timestamp, range_end timestamp"))
    expected = [(start, end, f.flight_id) for start, end in ranges
                for f in reports.upcoming_flights(flights, start, end).collect()]
    assert rows_of(found.select("range_start", "range_end", "flight_id")) == rows_of(
        spark.createDataFrame(expected, "range_start timestamp, range_end timestamp, flight_id long"))
