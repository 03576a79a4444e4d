"""Reporting views and table functions over the booking tables.

Every function takes DataFrames and returns a lazy DataFrame, so Catalyst
pushes the filters into the parquet scans and prunes unused columns.  The
per-customer and per-flight summaries aggregate the child table before the
join: partial aggregation collapses hot keys (the agency customer, busy
flights) on the map side, and the join then sees one row per key.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import exact_mean
from skyledger.operators.ranking import grouped_position

ORDER_COLUMNS = ["order_id", "order_date", "status", "total_amount"]


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order of a known customer with the customer's name.

    Inner equi-join on ``customer_id``; null and unknown customers drop out.
    A customer that holds a large share of all orders is a skewed join key;
    adaptive execution splits its partition (skew join), so no salting is
    needed on this side.
    """
    c = customers.select("customer_id", "first_name", "last_name")
    o = orders.select("customer_id", *ORDER_COLUMNS)
    return c.join(o, "customer_id", "inner").select("customer_id", "first_name", "last_name", *ORDER_COLUMNS)


def customer_orders_with_tickets(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The customer order listing with each order's ticket quantity as the last column."""
    c = customers.select("customer_id", "first_name", "last_name")
    o = orders.select("customer_id", *ORDER_COLUMNS, "ticket_quantity")
    return c.join(o, "customer_id", "inner").select(
        "customer_id", "first_name", "last_name", *ORDER_COLUMNS, "ticket_quantity")


def feedback_totals(feedback: DataFrame) -> DataFrame:
    """Per customer: number of feedback rows, number of ratings and their sum."""
    return (feedback.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("feedback_count"),
                 F.count("rating").alias("rated"),
                 F.sum(F.col("rating").cast("long")).alias("rating_sum")))


def summarize_feedback(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Join per-customer totals to every customer and finish the averages."""
    c = customers.select("customer_id", "first_name", "last_name")
    return (c.join(totals, "customer_id", "left")
            .select("customer_id", "first_name", "last_name",
                    exact_mean("rating_sum", "rated").alias("average_rating"),
                    F.coalesce(F.col("feedback_count"), F.lit(0).cast("long")).alias("feedback_count")))


def customer_feedback_summary(customers: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per customer: mean of the non-null ratings (exact, 16 places) and number of feedback rows.

    Customers without feedback get a null average and a count of 0; feedback
    with a null or unknown customer is ignored.
    """
    return summarize_feedback(customers, feedback_totals(feedback))


def maintenance_totals(logs: DataFrame) -> DataFrame:
    """Per flight: distinct log entries and how many of them are exactly 'completed'.

    Re-sent copies share their ``log_id``; the first aggregation collapses
    them (map-side), the second counts per flight.
    """
    entries = (logs.where(F.col("flight_id").isNotNull())
               .groupBy("flight_id", "log_id")
               .agg(F.max((F.col("maintenance_status") == F.lit("completed")).cast("int")).alias("done")))
    return entries.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("maintenance_count"),
        F.sum(F.coalesce(F.col("done"), F.lit(0))).cast("long").alias("completed_maintenance"))


def summarize_maintenance(flights: DataFrame, totals: DataFrame) -> DataFrame:
    f = flights.select("flight_id", "airline", "departure_city", "arrival_city")
    return (f.join(totals, "flight_id", "left")
            .select("flight_id", "airline", "departure_city", "arrival_city",
                    F.coalesce(F.col("maintenance_count"), F.lit(0).cast("long")).alias("maintenance_count"),
                    F.coalesce(F.col("completed_maintenance"), F.lit(0).cast("long"))
                    .alias("completed_maintenance")))


def flight_maintenance_status(flights: DataFrame, logs: DataFrame) -> DataFrame:
    """Per flight: number of maintenance entries and of completed ones (0 and 0 without entries).

    Only the exact status ``'completed'`` counts; case and spaces matter.
    """
    return summarize_maintenance(flights, maintenance_totals(logs))


def _history_rows(orders: DataFrame, flights: DataFrame) -> DataFrame:
    f = flights.select("flight_id", "airline", "departure_city", "arrival_city")
    return orders.join(f, "flight_id", "inner")


HISTORY_COLUMNS = ["order_id", "airline", "departure_city", "arrival_city", "order_date", "status", "total_amount"]


def customer_flight_history(orders: DataFrame, flights: DataFrame, p_customer_id: int | None) -> DataFrame:
    """Orders of one customer with the booked flight, oldest first (null dates last, then by id).

    Orders with a null or unknown flight drop out; a null customer id gives no rows.
    """
    if p_customer_id is None:
        return _history_rows(orders.where(F.lit(False)), flights).select(*HISTORY_COLUMNS)
    mine = orders.where(F.col("customer_id") == F.lit(p_customer_id)).select(
        "order_id", "flight_id", "order_date", "status", "total_amount")
    return (_history_rows(mine, flights)
            .select(*HISTORY_COLUMNS)
            .orderBy(F.asc_nulls_last("order_date"), F.asc("order_id")))


# Width of the order-date slices used to number a customer's orders in parallel.  An hour keeps
# both the rows of the busiest customer in one slice and that customer's slice count small.
HISTORY_SLICE_SECONDS = 3600
NULL_DATE_SLICE = 1 << 40


def customer_flight_history_all(customers: DataFrame, orders: DataFrame, flights: DataFrame) -> DataFrame:
    """Flight history of every customer, with each order's 1-based position in it.

    The position follows ``order_date`` ascending (nulls last), then
    ``order_id``.  It is computed by :func:`grouped_position` over hourly
    date slices, so a customer holding a large share of all orders is
    numbered by many tasks instead of one.
    """
    o = (orders.join(customers.select("customer_id"), "customer_id", "left_semi")
         .select("customer_id", "order_id", "flight_id", "order_date", "status", "total_amount"))
    rows = _history_rows(o, flights)
    seconds = F.unix_micros(F.col("order_date")) / F.lit(1_000_000)
    date_slice = F.coalesce(F.floor(seconds / F.lit(HISTORY_SLICE_SECONDS)), F.lit(NULL_DATE_SLICE))
    # Null dates sort last by order id; slice them by id range instead of date.
    id_slice = F.when(F.col("order_date").isNull(), F.floor(F.col("order_id") / F.lit(1 << 20))).otherwise(F.lit(0))
    ranked = grouped_position(
        rows, by=["customer_id"], slices=[date_slice, id_slice],
        order=[F.asc_nulls_last("order_date"), F.asc("order_id")], out="position")
    return ranked.select("customer_id", F.col("position").cast("int").alias("position"), *HISTORY_COLUMNS)


FLIGHT_COLUMNS = ["flight_id", "airline", "departure_city", "arrival_city", "departure_time", "arrival_time",
                  "price", "available_seats"]


def upcoming_flights(flights: DataFrame, p_start: datetime | None, p_end: datetime | None) -> DataFrame:
    """Flights departing in the closed range ``[p_start, p_end]``; the clock plays no part.

    A null bound or ``p_start > p_end`` gives no rows.  The range predicate is
    a plain comparison on the stored column, so it reaches the parquet scan
    as pushed filters.
    """
    if p_start is None or p_end is None or p_start > p_end:
        return flights.where(F.lit(False)).select(*FLIGHT_COLUMNS)
    return flights.where(F.col("departure_time").between(F.lit(p_start), F.lit(p_end))).select(*FLIGHT_COLUMNS)


def calendar_ranges(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every calendar month and quarter of the years, as closed UTC ranges.

    ``range_end`` is the last microsecond of the period.  The table has
    16 rows per year, a size fixed by its parameters.
    """
    rows = []
    last_us = timedelta(microseconds=1)
    for year in range(first_year, last_year + 1):
        for month in range(1, 13):
            start = datetime(year, month, 1, tzinfo=timezone.utc)
            days = calendar.monthrange(year, month)[1]
            rows.append((start, start + timedelta(days=days) - last_us))
        for q in range(4):
            start = datetime(year, 3 * q + 1, 1, tzinfo=timezone.utc)
            end = datetime(year + (q == 3), (3 * q + 3) % 12 + 1, 1, tzinfo=timezone.utc) - last_us
            rows.append((start, end))
    return spark.createDataFrame(rows, "range_start timestamp, range_end timestamp")


def flights_by_period(flights: DataFrame, ranges: DataFrame) -> DataFrame:
    """Set form of :func:`upcoming_flights`: one row per (range, flight departing in it).

    Ranges may overlap and begin at any time.  Each is split into the calendar
    months that it touches, so flights and ranges meet by month before the
    exact bounds are compared, never every flight with every range.  Ranges
    with a null bound or a start after their end match nothing.
    """
    def month(time: str) -> Column:
        return F.year(time) * 12 + F.month(time)

    f = flights.where(F.col("departure_time").isNotNull()).select(
        "flight_id", "departure_time", "price", "available_seats", month("departure_time").alias("month"))
    r = (ranges.where("range_start <= range_end").select("range_start", "range_end")
         .withColumn("month", F.explode(F.sequence(month("range_start"), month("range_end")))))
    return (f.join(r, "month").where(F.col("departure_time").between(F.col("range_start"), F.col("range_end")))
            .select("range_start", "range_end", "flight_id", "departure_time", "price", "available_seats"))


def flight_load(flights: DataFrame, orders: DataFrame) -> DataFrame:
    """Tickets booked per flight against its seats; overbooked is null where the seats are unknown.

    Every order counts as stored.  Orders are summed up per flight before the
    join, so a busy flight is one row.
    """
    booked = (orders.where(F.col("flight_id").isNotNull()).groupBy("flight_id")
              .agg(F.sum(F.col("ticket_quantity").cast("long")).alias("booked")))
    tickets = F.coalesce("booked", F.lit(0)).cast("long")
    return (flights.select("flight_id", "departure_time", "available_seats").join(booked, "flight_id", "left")
            .select("flight_id", "departure_time", tickets.alias("tickets_booked"), "available_seats",
                    (tickets > F.col("available_seats")).alias("overbooked")))


def route_distances(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Every flight's distance by its pair of cities, whatever their case and outer spaces.

    Of several listed distances the one with the lowest route id is used;
    ``distances_listed`` tells how many different ones there are.
    """
    def city(column: str) -> Column:
        return F.lower(F.trim(column))

    listed = (routes.where("distance > 0 and departure_city is not null and arrival_city is not null")
              .groupBy(city("departure_city").alias("from_city"), city("arrival_city").alias("to_city"))
              .agg(F.min(F.struct("routeid", "distance")).alias("route"), F.countDistinct("distance").alias("distances")))
    fits = (city("departure_city") == F.col("from_city")) & (city("arrival_city") == F.col("to_city"))
    return (flights.select("flight_id", "departure_city", "arrival_city").join(listed, fits, "left")
            .select("flight_id", "departure_city", "arrival_city", "route.routeid", "route.distance",
                    F.coalesce("distances", F.lit(0)).cast("long").alias("distances_listed")))


def monthly_sales(orders: DataFrame, flights: DataFrame) -> DataFrame:
    """Orders, tickets and revenue per calendar month (UTC) and airline; null is a group of its own.

    Orders are summed up per month and flight before the flights' airlines are
    joined.
    """
    per_flight = (orders.groupBy(F.trunc(F.col("order_date").cast("date"), "month").alias("month"), "flight_id")
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("ticket_quantity").cast("long")).alias("tickets"),
                       F.sum("total_amount").alias("revenue")))
    return (per_flight.join(flights.select("flight_id", F.trim("airline").alias("airline")), "flight_id", "left")
            .groupBy("month", "airline")
            .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("tickets"), F.lit(0)).cast("long").alias("tickets"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))


def customer_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue per month of a customer's first order and months since (UTC).

    Orders without a date or a known customer are left out.  They are summed
    up per customer and month first, so the window that finds a customer's
    first month holds no more rows than there are months.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    monthly = (orders.where("order_date is not null and customer_id is not null")
               .groupBy("customer_id", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
               .join(customers.select("customer_id"), "customer_id", "left_semi")
               .withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id"))))
    months_later = ((F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month"))
    return (monthly.groupBy("first_month", months_later.cast("int").alias("months_later"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))


DISCOUNT_NOTE = r"(?s)\ADiscount (.*) applied with (?:-?[0-9]+\.[0-9]{2})?% off\.\z"


def discount_usage(audit_log: DataFrame, codes: DataFrame) -> DataFrame:
    """Redemptions per discount code by the audit log, with unused codes and codes no longer listed."""
    note = F.col("change_description")
    used = (audit_log.where(note.rlike(DISCOUNT_NOTE)).select(F.regexp_extract(note, DISCOUNT_NOTE, 1).alias("code"),
                                                             "order_id", "change_date")
            .groupBy("code").agg(F.count(F.lit(1)).alias("redemptions"), F.countDistinct("order_id").alias("orders"),
                                 F.min("change_date").alias("first_used"), F.max("change_date").alias("last_used")))
    listed = codes.select("code").where("code is not null").distinct().withColumn("listed", F.lit(True))
    return used.join(listed, "code", "full").select(
        "code", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("redemptions", F.lit(0)).cast("long").alias("redemptions"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "first_used", "last_used")


# ----------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the reports over tables registered under their own
# names, used by the tests as an independent statement of each result.

CUSTOMER_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.status, o.total_amount
FROM booking_customer c JOIN booking_order o ON c.customer_id = o.customer_id
"""

CUSTOMER_ORDERS_WITH_TICKETS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.status, o.total_amount,
       o.ticket_quantity
FROM booking_customer c JOIN booking_order o ON c.customer_id = o.customer_id
"""

CUSTOMER_FEEDBACK_SUMMARY_SQL = """
WITH t AS (
  SELECT customer_id, count(*) AS n, count(rating) AS rated, sum(rating)::HUGEINT AS s
  FROM customer_feedback WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name,
       CASE WHEN t.rated > 0 THEN CAST(sign(t.s) * (
         (abs(t.s) * 20000000000000000 + t.rated) // (2 * t.rated))::DECIMAL(38,0) * 0.0000000000000001
         AS DECIMAL(26,16)) END AS average_rating,
       coalesce(t.n, 0)::BIGINT AS feedback_count
FROM booking_customer c LEFT JOIN t ON c.customer_id = t.customer_id
"""

FLIGHT_MAINTENANCE_STATUS_SQL = """
WITH e AS (SELECT DISTINCT log_id, flight_id, maintenance_status FROM maintenance_log WHERE flight_id IS NOT NULL),
t AS (SELECT flight_id, count(*) AS n, count(*) FILTER (WHERE maintenance_status = 'completed') AS done
      FROM e GROUP BY flight_id)
SELECT f.flight_id, f.airline, f.departure_city, f.arrival_city,
       coalesce(t.n, 0)::BIGINT AS maintenance_count, coalesce(t.done, 0)::BIGINT AS completed_maintenance
FROM flight f LEFT JOIN t ON f.flight_id = t.flight_id
"""

CUSTOMER_FLIGHT_HISTORY_SQL = """
SELECT o.order_id, f.airline, f.departure_city, f.arrival_city, o.order_date, o.status, o.total_amount
FROM booking_order o JOIN flight f ON o.flight_id = f.flight_id
WHERE o.customer_id = 1
ORDER BY o.order_date ASC NULLS LAST, o.order_id
"""

CUSTOMER_FLIGHT_HISTORY_ALL_SQL = """
SELECT o.customer_id,
       CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date ASC NULLS LAST, o.order_id)
            AS INTEGER) AS position,
       o.order_id, f.airline, f.departure_city, f.arrival_city, o.order_date, o.status, o.total_amount
FROM booking_order o
JOIN flight f ON o.flight_id = f.flight_id
WHERE o.customer_id IN (SELECT customer_id FROM booking_customer)
"""

UPCOMING_FLIGHTS_SQL = """
SELECT flight_id, airline, departure_city, arrival_city, departure_time, arrival_time, price, available_seats
FROM flight
WHERE departure_time BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
"""

UPCOMING_FLIGHTS_BY_PERIOD_SQL = """
WITH months AS (
  SELECT (TIMESTAMPTZ '2023-01-01 00:00:00+00' + to_months(i)) AS s, 1 AS len FROM range(36) r(i)),
quarters AS (
  SELECT (TIMESTAMPTZ '2023-01-01 00:00:00+00' + to_months(3 * i)) AS s, 3 AS len FROM range(12) r(i)),
ranges AS (
  SELECT s AS range_start, s + to_months(len) - INTERVAL 1 MICROSECOND AS range_end
  FROM (SELECT * FROM months UNION ALL SELECT * FROM quarters))
SELECT r.range_start, r.range_end, f.flight_id, f.departure_time, f.price, f.available_seats
FROM ranges r JOIN flight f ON f.departure_time BETWEEN r.range_start AND r.range_end
"""

FLIGHT_LOAD_SQL = """
SELECT f.flight_id, f.departure_time, CAST(coalesce(sum(o.ticket_quantity), 0) AS BIGINT) AS tickets_booked,
       f.available_seats, coalesce(sum(o.ticket_quantity), 0) > f.available_seats AS overbooked
FROM flight f LEFT JOIN booking_order o ON o.flight_id = f.flight_id
GROUP BY f.flight_id, f.departure_time, f.available_seats
"""

ROUTE_DISTANCES_SQL = """
SELECT f.flight_id, f.departure_city, f.arrival_city, min(r.routeid) AS routeid,
       arg_min(r.distance, r.routeid) AS distance, count(DISTINCT r.distance) AS distances_listed
FROM flight f LEFT JOIN flight_route r
  ON r.distance > 0 AND lower(trim(r.departure_city, ' ')) = lower(trim(f.departure_city, ' '))
 AND lower(trim(r.arrival_city, ' ')) = lower(trim(f.arrival_city, ' '))
GROUP BY f.flight_id, f.departure_city, f.arrival_city
"""

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, trim(f.airline, ' ') AS airline, count(*) AS orders,
       CAST(coalesce(sum(o.ticket_quantity), 0) AS BIGINT) AS tickets,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM booking_order o LEFT JOIN flight f ON f.flight_id = o.flight_id
GROUP BY ALL
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount,
         min(CAST(date_trunc('month', order_date) AS DATE)) OVER (PARTITION BY customer_id) AS first_month
  FROM booking_order SEMI JOIN booking_customer USING (customer_id) WHERE order_date IS NOT NULL)
SELECT first_month, CAST(datediff('month', first_month, month) AS INTEGER) AS months_later,
       count(DISTINCT customer_id) AS customers, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM o GROUP BY ALL
"""

DISCOUNT_USAGE_SQL = r"""
WITH used AS (
  SELECT regexp_extract(change_description, '^Discount (.*) applied with (-?[0-9]+\.[0-9][0-9])?% off\.$', 1, 's') AS code,
         order_id, change_date
  FROM order_audit_log
  WHERE regexp_full_match(change_description, 'Discount .* applied with (-?[0-9]+\.[0-9][0-9])?% off\.', 's')),
codes AS (SELECT code FROM used UNION SELECT code FROM discount_code WHERE code IS NOT NULL)
SELECT c.code, c.code IN (SELECT code FROM discount_code) AS listed, count(u.code) AS redemptions,
       count(DISTINCT u.order_id) AS orders, min(u.change_date) AS first_used, max(u.change_date) AS last_used
FROM codes c LEFT JOIN used u ON u.code = c.code GROUP BY c.code
"""
