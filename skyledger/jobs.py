"""Ready-to-run jobs over an environment folder of booking tables.

Each job takes a session and the folder of an environment (``<table>.parquet``
files, or versions committed there by earlier jobs) and returns the job's result
as a DataFrame.  Jobs that write commit their tables under ``out``, where they
can be read back (:class:`skyledger.sources.environments.Environment`) and a
stopped job can be resumed.  Without ``out`` they take a fresh folder under the
session's checkpoint root (``spark.checkpoint.dir``).  They never change their
inputs.  Fixed parameters of the jobs (the replay clock, the report
customer, the report month) are module constants so that reruns agree.
"""

from __future__ import annotations

import secrets
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import calls, compare, customers, evolution, history, integrity, reports, trips, writes
from skyledger.operators import procedures as P
from skyledger.plans import batches, bulk, copies, ingest, migrate, preview, rebuild, replay
from skyledger.session import new_run_dir, saved, use_utc
from skyledger.sources import sql_views, text_files
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.environments import Environment
from skyledger.sources.tables import stream_path, table_path, write_table
from skyledger.sources.versions import TableVersions
from skyledger.streaming import calls as stream_calls
from skyledger.streaming import summaries

# Clock used by the bulk procedures when they stamp rows and test expiry dates.
REPLAY_NOW = datetime(2025, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

# Parameters of the one-customer history report and the one-month flight report.
HISTORY_CUSTOMER = 1
UPCOMING_START = datetime(2025, 3, 1, 0, 0, 0, tzinfo=timezone.utc)
UPCOMING_END = datetime(2025, 3, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)

# Years covered by the month and quarter flight report.
PERIOD_YEARS = (2023, 2025)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Environment(spark, root).read(name)


def customer_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Every order of a known customer, with the customer's name."""
    use_utc(spark)
    return reports.customer_orders(_t(spark, root, "booking_customer"), _t(spark, root, "booking_order"))


def customer_orders_with_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The customer order listing with ticket quantities."""
    use_utc(spark)
    return reports.customer_orders_with_tickets(_t(spark, root, "booking_customer"),
                                                _t(spark, root, "booking_order"))


def customer_feedback_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average rating and feedback count of every customer."""
    use_utc(spark)
    return reports.customer_feedback_summary(_t(spark, root, "booking_customer"),
                                             _t(spark, root, "customer_feedback"))


def flight_maintenance_status(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance entries and completed entries of every flight."""
    use_utc(spark)
    return reports.flight_maintenance_status(_t(spark, root, "flight"), _t(spark, root, "maintenance_log"))


def customer_flight_history(spark: SparkSession, root: str) -> DataFrame:
    """Flight history of the agency customer, oldest order first."""
    use_utc(spark)
    return reports.customer_flight_history(_t(spark, root, "booking_order"), _t(spark, root, "flight"),
                                           HISTORY_CUSTOMER)


def customer_flight_history_all(spark: SparkSession, root: str) -> DataFrame:
    """Flight history of every customer with positions."""
    use_utc(spark)
    return reports.customer_flight_history_all(_t(spark, root, "booking_customer"),
                                               _t(spark, root, "booking_order"), _t(spark, root, "flight"))


def upcoming_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights departing in March 2025."""
    use_utc(spark)
    return reports.upcoming_flights(_t(spark, root, "flight"), UPCOMING_START, UPCOMING_END)


def upcoming_flights_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Flights departing in each month and quarter of 2023-2025."""
    use_utc(spark)
    ranges = reports.calendar_ranges(spark, *PERIOD_YEARS)
    return reports.flights_by_period(_t(spark, root, "flight"), ranges)


def flight_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Tickets booked per flight against its seats, flagging overbooked flights."""
    return reports.flight_load(_t(spark, root, "flight"), _t(spark, root, "booking_order"))


def route_distance_report(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every flight by the route list, showing missing and contrary entries."""
    return reports.route_distances(_t(spark, root, "flight"), _t(spark, root, "flight_route"))


def monthly_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders, tickets and revenue per calendar month and airline."""
    use_utc(spark)
    return reports.monthly_sales(_t(spark, root, "booking_order"), _t(spark, root, "flight"))


def discount_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """How often and when each discount code was redeemed."""
    return reports.discount_usage(_t(spark, root, "order_audit_log"), _t(spark, root, "discount_code"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month ordered again in later months, and for how much."""
    use_utc(spark)
    return reports.customer_retention(_t(spark, root, "booking_customer"), _t(spark, root, "booking_order"))


def cheapest_trips(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest way to fly between every two cities in each month, changing flights where that helps."""
    use_utc(spark)
    return trips.cheapest_trips(_t(spark, root, "flight"))


# ----------------------------------------------------------------------------- integrity

ALL_TABLES = list(BOOKING_TABLES)
DATA_TABLES = [n for n in ALL_TABLES if n != "procedure_call"]


def _specs(names) -> dict:
    return {n: BOOKING_TABLES[n] for n in names}


def _tables(spark: SparkSession, root: str, names) -> dict:
    return Environment(spark, root).read_all(names)


def _with_required(specs: dict) -> dict:
    return {n: s for n, s in specs.items() if s.required}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Required columns left empty, per table, column and row id."""
    use_utc(spark)
    specs = _with_required(_specs(DATA_TABLES))
    return integrity.check_not_null(_tables(spark, root, specs), specs)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Keys that are null or repeated, in every table."""
    use_utc(spark)
    specs = _specs(ALL_TABLES)
    return integrity.check_primary_key(_tables(spark, root, specs), specs)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Emails and discount codes used by more than one row."""
    use_utc(spark)
    specs = {n: s for n, s in _specs(DATA_TABLES).items() if s.unique}
    return integrity.check_unique(_tables(spark, root, specs), specs)


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """References to customers, flights and orders that do not exist."""
    use_utc(spark)
    specs = {n: s for n, s in _specs(DATA_TABLES).items() if s.foreign_keys}
    parents = {fk.parent for s in specs.values() for fk in s.foreign_keys}
    return integrity.check_foreign_key(_tables(spark, root, set(specs) | parents), specs)


def check_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Ratings outside 1-5 and discount percentages outside 0-100."""
    use_utc(spark)
    specs = {n: s for n, s in _specs(DATA_TABLES).items() if s.checks}
    return integrity.check_predicate(_tables(spark, root, specs), specs)


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Text values over their column's character limit."""
    use_utc(spark)
    specs = {n: s for n, s in _specs(DATA_TABLES).items() if s.lengths}
    return integrity.check_length(_tables(spark, root, specs), specs)


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every rule over every booking table."""
    use_utc(spark)
    specs = _specs(ALL_TABLES)
    return integrity.integrity_audit(_tables(spark, root, specs), specs)


# ----------------------------------------------------------------------------- bulk procedures

def _publish(spark: SparkSession, root: str, procedure: str, out: str | None, checked: bool | None = None) -> dict:
    use_utc(spark)
    return bulk.publish_procedure(spark, root, out or new_run_dir(spark, procedure), procedure, REPLAY_NOW, checked)


def update_order_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders after every status-change call of the request log."""
    return _publish(spark, root, P.UPDATE_ORDER_STATUS, out)["booking_order"]


def update_available_seats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flights after every seat-change call; no lower limit unless the environment has the seat check."""
    return _publish(spark, root, P.UPDATE_AVAILABLE_SEATS, out)["flight"]


def update_available_seats_checked(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flights after every seat-change call, refusing calls that leave 0 seats or fewer."""
    return _publish(spark, root, P.UPDATE_AVAILABLE_SEATS, out, checked=True)["flight"]


def apply_discount(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders after every discount call, compounding and rounding per call."""
    return _publish(spark, root, P.APPLY_DISCOUNT, out)["booking_order"]


def discount_audit_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit rows written by the discount job."""
    return _publish(spark, root, P.APPLY_DISCOUNT, out)["audit"]


def discount_rejections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Discount calls that were refused, with the reason."""
    return _publish(spark, root, P.APPLY_DISCOUNT, out)["rejections"]


def add_maintenance_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintenance entries appended by the maintenance requests."""
    return _publish(spark, root, P.ADD_MAINTENANCE_LOG, out)["maintenance_log_new_rows"]


def record_feedback(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feedback entries appended by the feedback calls."""
    return _publish(spark, root, P.RECORD_FEEDBACK, out)["customer_feedback_new_rows"]


# ----------------------------------------------------------------------------- log replay and comparison

def dedupe_call_log(spark: SparkSession, root: str) -> DataFrame:
    """The request log with each redelivered call kept once, written to a new folder."""
    use_utc(spark)
    out = new_run_dir(spark, "dedupe_call_log")
    path = write_table(calls.dedupe_call_log(_t(spark, root, "procedure_call")), out, "procedure_call",
                       sources=[table_path(root, "procedure_call")])
    return spark.read.parquet(path)


def replay_call_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the whole request log onto the booking tables; per-procedure call statistics."""
    use_utc(spark)
    return replay.replay_call_log(spark, root, out or new_run_dir(spark, "replay_call_log"), REPLAY_NOW)


def order_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of every order's status and total, as the request log made them."""
    use_utc(spark)
    env = Environment(spark, root)
    store = TableVersions(spark, out or new_run_dir(spark, "order_history"))
    orders, log = env.read("booking_order"), env.read("procedure_call")
    statuses = P.update_order_status(orders, log).changes
    totals = P.apply_discount(orders, env.read("discount_code"), log, env.read("order_audit_log"), REPLAY_NOW).changes
    store.commit({"order_history": history.order_history(orders, statuses, totals)}, sources=env.paths("booking_order"))
    return store.read("order_history")


def orders_as_of(spark: SparkSession, root: str, out: str, seq: int) -> DataFrame:
    """The whole order table as it stood after call ``seq``, from the history written under ``out``."""
    use_utc(spark)
    return history.orders_as_of(_t(spark, root, "booking_order"), TableVersions(spark, out).read("order_history"), seq)


def dry_run_calls(spark: SparkSession, root: str) -> DataFrame:
    """What each procedure's calls would do, and why calls would be refused; writes nothing."""
    use_utc(spark)
    tables = _tables(spark, root, replay.REPLAYED_TABLES + replay.LOOKUP_TABLES)
    return replay.dry_run(tables, _t(spark, root, "procedure_call"), REPLAY_NOW, Environment(spark, root).seats_checked)


def _discounted_orders(spark: SparkSession, root: str) -> DataFrame:
    return P.apply_discount(_t(spark, root, "booking_order"), _t(spark, root, "discount_code"),
                            _t(spark, root, "procedure_call"), _t(spark, root, "order_audit_log"),
                            REPLAY_NOW).table


def table_drift(spark: SparkSession, root: str) -> DataFrame:
    """Orders added, removed or changed by the discount job, with both row images."""
    use_utc(spark)
    return compare.table_drift(_t(spark, root, "booking_order"), _discounted_orders(spark, root), "order_id")


def undo_changes(spark: SparkSession, root: str) -> DataFrame:
    """Restore the order table from its discounted version and the recorded drift."""
    use_utc(spark)
    out = new_run_dir(spark, "undo_changes")
    orders = _t(spark, root, "booking_order")
    sources = [table_path(root, "booking_order")]
    after_path = write_table(_discounted_orders(spark, root), out, "booking_order_after", sources=sources)
    after = spark.read.parquet(after_path)
    diff_path = write_table(compare.table_drift(orders, after, "order_id"), out, "booking_order_drift",
                            sources=sources)
    return compare.undo_changes(after, spark.read.parquet(diff_path), "order_id")


def change_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and values the replay of the request log changes, per table and column."""
    use_utc(spark)
    out = new_run_dir(spark, "change_report")
    replay.replay_call_log(spark, root, out, REPLAY_NOW)
    before = _tables(spark, root, replay.REPLAYED_TABLES)
    return compare.change_report(before, replay.replayed_tables(spark, out))


# ----------------------------------------------------------------------------- schema changes and loading

def create_promotion_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the promotions table from the promotion rows that satisfy its rules."""
    use_utc(spark)
    versions = Environment(spark, new_run_dir(spark, "create_promotion_table")).versions
    versions.commit(migrate.create_promotions(Environment(spark, root)))
    return versions.read("promotions")


def add_join_date_column(spark: SparkSession, root: str) -> DataFrame:
    """The customer table under the schema widened by an optional join date."""
    use_utc(spark)
    env = new_run_dir(spark, "add_join_date_column")
    return evolution.add_join_date_column(spark, env, _t(spark, root, "booking_customer"))


def add_seat_check(spark: SparkSession, root: str) -> DataFrame:
    """Flights that keep the seat check from being added (the check is recorded when none do)."""
    use_utc(spark)
    env = new_run_dir(spark, "add_seat_check")
    return evolution.add_seat_check(spark, env, _t(spark, root, "flight"))


def migrate_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the versioned schema changes in order; the state of every version."""
    use_utc(spark)
    return migrate.migrate_schema(spark, root, out or new_run_dir(spark, "migrate_schema"))


def dry_run_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which existing rows and logged calls each schema change would refuse; writes nothing."""
    use_utc(spark)
    return preview.preview_schema_changes(Environment(spark, root)).summary


def load_order_text(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load a text export of the orders, times as 'yyyy-MM-dd HH:mm' in UTC.

    Commits the readable rows as the order table and the others as its
    quarantine; returns every row with what could not be read.
    """
    use_utc(spark)
    store = TableVersions(spark, out or new_run_dir(spark, "load_order_text"))
    loaded = saved(text_files.read_text(spark, path, BOOKING_TABLES["booking_order"], {"order_date": "yyyy-MM-dd HH:mm"}),
                   "parsed_orders")
    readable, unreadable = text_files.split_readable(loaded)
    store.commit({"booking_order": readable, "booking_order_quarantine": unreadable}, {"loaded_from": path}, sources=[path])
    return loaded


def ingest_booking_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw booking files into clean typed tables with a quarantine."""
    use_utc(spark)
    return ingest.ingest_booking_tables(spark, root, out or new_run_dir(spark, "ingest_booking_tables"))


def rebuild_environment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build an environment from nothing: schema changes, checked load, replay; what became of every row and call."""
    use_utc(spark)
    return rebuild.rebuild_environment(spark, root, out or new_run_dir(spark, "rebuild_environment"), REPLAY_NOW)


def merge_duplicate_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge customers who share an email; the removed ones with the orders and feedback that moved."""
    use_utc(spark)
    source = Environment(spark, root)
    env = source.fork(out or new_run_dir(spark, "merge_duplicate_customers"))
    tables, report = customers.merge_customers(
        source.read("booking_customer"), source.read_all(["booking_order", "customer_feedback"]))
    env.versions.commit(tables, env.state["meta"])
    return report.withColumnsRenamed({"booking_order": "orders_moved", "customer_feedback": "feedback_moved"})


def mask_environment(spark: SparkSession, root: str, out: str | None = None,
                     secret: bytes | None = None) -> DataFrame:
    """Copy an environment for testing with customers' personal data replaced; the copy's customers.

    The same ``secret`` always gives the same replacements.  Without one, a
    random secret is used once and forgotten.
    """
    use_utc(spark)
    return copies.mask_environment(spark, root, out or new_run_dir(spark, "mask_environment"),
                                   secret or secrets.token_bytes(32))


def apply_calls_or_fail(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply each procedure's calls as a batch that fails as a whole; the state of every batch."""
    use_utc(spark)
    return batches.apply_calls_or_fail(spark, root, out or new_run_dir(spark, "apply_calls_or_fail"), REPLAY_NOW)


def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's orders, spending and feedback, from the views published to SQL users."""
    use_utc(spark)
    sql_views.publish(spark, root)
    return spark.sql(sql_views.CUSTOMER_OVERVIEW)


# ----------------------------------------------------------------------------- streams

def _schema(name: str):
    return BOOKING_TABLES[name].schema


def feedback_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """Feedback summary kept current from the feedback stream, after consuming it."""
    use_utc(spark)
    return summaries.feedback_summary_stream(
        spark, _t(spark, root, "booking_customer"), stream_path(root, "customer_feedback"),
        _schema("customer_feedback"), new_run_dir(spark, "feedback_summary_stream"))


def maintenance_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance status kept current from the maintenance-log stream, after consuming it."""
    use_utc(spark)
    return summaries.maintenance_status_stream(
        spark, _t(spark, root, "flight"), stream_path(root, "maintenance_log"), _schema("maintenance_log"),
        new_run_dir(spark, "maintenance_status_stream"))


def customer_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Customer order listing emitted from the order stream, after consuming it."""
    use_utc(spark)
    return summaries.customer_orders_stream(
        spark, _t(spark, root, "booking_customer"), stream_path(root, "booking_order"), _schema("booking_order"),
        new_run_dir(spark, "customer_orders_stream"))


def call_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    """Call statistics after applying the call stream to the booking tables."""
    use_utc(spark)
    return stream_calls.call_stream_apply(
        spark, root, stream_path(root, "procedure_call"), _schema("procedure_call"),
        new_run_dir(spark, "call_stream_apply"), REPLAY_NOW)


# ----------------------------------------------------------------------------- generic rewrites

def _update_summary(name: str, before: DataFrame, after: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    changed = compare.table_drift(before, after, key).where(F.col("change") == "changed")
    return (after.agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows",
                    changed.select(F.count(F.lit(1))).scalar().alias("rows_updated"),
                    rejected.select(F.count(F.lit(1))).scalar().alias("rows_rejected")))


def normalize_booking_text(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite variant spellings in place, with the tables' rules enforced.

    Order statuses become trimmed and capitalised ('  PENDING ' to
    'Pending'); airline and city names lose surrounding spaces.  The new
    tables are written to a fresh folder; the result counts rows, updated
    rows and refused rows per table.
    """
    use_utc(spark)
    out = new_run_dir(spark, "normalize_booking_text")
    orders, order_spec = evolution.read_current(spark, root, "booking_order")
    flights, flight_spec = evolution.read_current(spark, root, "flight")
    parents = {"booking_customer": evolution.read_current(spark, root, "booking_customer")[0], "flight": flights}
    status = F.initcap(F.trim(F.col("status")))
    new_orders, rejected_orders = writes.update_rows(
        order_spec, orders, ~F.col("status").eqNullSafe(status), {"status": status}, parents)
    names = ["airline", "departure_city", "arrival_city"]
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.trim(F.col(c))) for c in names])
    new_flights, rejected_flights = writes.update_rows(
        flight_spec, flights, differs, {c: F.trim(F.col(c)) for c in names}, parents)
    sources = [table_path(root, n) for n in ["booking_order", "flight", "booking_customer"]]
    orders_path = write_table(new_orders, out, "booking_order", sources=sources)
    flights_path = write_table(new_flights, out, "flight", sources=sources)
    return _update_summary("booking_order", orders, spark.read.parquet(orders_path), rejected_orders, "order_id") \
        .unionByName(_update_summary("flight", flights, spark.read.parquet(flights_path), rejected_flights,
                                     "flight_id"))
