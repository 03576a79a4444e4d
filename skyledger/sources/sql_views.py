"""The booking tables, views and table functions for users of Spark SQL.

``publish`` registers them in the session.  The functions are SQL themselves,
so a call is planned together with the query around it, also for every row of
another table::

    SELECT * FROM get_upcoming_flights(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-31');
    SELECT c.last_name, h.* FROM booking_customer c, LATERAL get_customer_flight_history(c.customer_id) h;
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.operators import reports
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.environments import Environment

CUSTOMER_FLIGHT_HISTORY = """
CREATE OR REPLACE TEMPORARY FUNCTION get_customer_flight_history(wanted_customer_id BIGINT)
RETURNS TABLE (order_id BIGINT, airline STRING, departure_city STRING, arrival_city STRING, order_date TIMESTAMP,
               status STRING, total_amount DECIMAL(10,2))
RETURN SELECT o.order_id, f.airline, f.departure_city, f.arrival_city, o.order_date, o.status, o.total_amount
       FROM booking_order o JOIN flight f ON o.flight_id = f.flight_id
       WHERE o.customer_id = wanted_customer_id
"""

UPCOMING_FLIGHTS = """
CREATE OR REPLACE TEMPORARY FUNCTION get_upcoming_flights(first_departure TIMESTAMP, last_departure TIMESTAMP)
RETURNS TABLE (flight_id BIGINT, airline STRING, departure_city STRING, arrival_city STRING, departure_time TIMESTAMP,
               arrival_time TIMESTAMP, price DECIMAL(10,2), available_seats INT)
RETURN SELECT flight_id, airline, departure_city, arrival_city, departure_time, arrival_time, price, available_seats
       FROM flight WHERE departure_time BETWEEN first_departure AND last_departure
"""

CUSTOMER_OVERVIEW = """
SELECT c.customer_id, c.first_name, c.last_name, coalesce(o.orders, 0) AS orders,
       CAST(coalesce(o.total_ordered, 0) AS DECIMAL(20,2)) AS total_ordered, o.last_order_date,
       c.average_rating, c.feedback_count
FROM customer_feedback_summary c
LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(total_amount) AS total_ordered, max(order_date) AS last_order_date
           FROM booking_order GROUP BY customer_id) o ON c.customer_id = o.customer_id
"""


def publish(spark: SparkSession, root: str) -> None:
    """Register the environment's tables, the three views and the two table functions in this session.

    Names that are taken in the session are replaced.  Views read the tables
    as they are committed now; publish again to see later versions.
    """
    tables = Environment(spark, root).read_all(BOOKING_TABLES)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    customers, flights = tables["booking_customer"], tables["flight"]
    reports.customer_orders(customers, tables["booking_order"]).createOrReplaceTempView("customer_orders_view")
    reports.customer_feedback_summary(customers, tables["customer_feedback"]) \
        .createOrReplaceTempView("customer_feedback_summary")
    reports.flight_maintenance_status(flights, tables["maintenance_log"]).createOrReplaceTempView("flight_maintenance_status")
    spark.sql(CUSTOMER_FLIGHT_HISTORY)
    spark.sql(UPCOMING_FLIGHTS)
