"""The five write procedures of the booking system as bulk jobs over call logs.

Each job takes the tables it reads and the request log, and returns what
running the calls one at a time in ``seq`` order would leave behind: the
updated table (or the appended rows) and one outcome per call.  A call is
``accepted``, a ``no-op`` (it names no existing row, which the procedure
silently ignores) or rejected with a reason; a rejected call changes nothing.

Only the calls whose effects interact are folded in order (see
:mod:`skyledger.operators.folds`): seat changes on flights whose running
total can break a rule, and discounts on orders with more than one valid
call.  All other calls are settled with joins, running sums and
aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import MONEY, money_overflows, percent_off_exact, round_money
from skyledger.functions.text import exceeds_limit, fit_to_limit
from skyledger.operators.calls import calls_of, present_keys
from skyledger.operators.folds import ordered_fold
from skyledger.operators.ranking import broadcast_if_small, seq_position, seq_running_total
from skyledger.session import materialize

ACCEPTED = "accepted"
NO_OP = "no-op"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

UPDATE_ORDER_STATUS = "update_order_status"
UPDATE_AVAILABLE_SEATS = "update_available_seats"
APPLY_DISCOUNT = "apply_discount"
ADD_MAINTENANCE_LOG = "add_maintenance_log"
RECORD_FEEDBACK = "record_feedback"
PROCEDURES = (UPDATE_ORDER_STATUS, UPDATE_AVAILABLE_SEATS, APPLY_DISCOUNT, ADD_MAINTENANCE_LOG, RECORD_FEEDBACK)

# Rejection reasons, as reported to callers.
STATUS_TOO_LONG = "status too long"
NULL_SEAT_CHANGE = "null seat change"
NULL_SEATS = "null seats"
INTEGER_OVERFLOW = "integer overflow"
SEAT_CHECK_FAILED = "seat check"
INVALID_CODE = "Invalid or expired discount code."
UNKNOWN_ORDER = "unknown order"
NUMERIC_OVERFLOW = "numeric overflow"
UNKNOWN_FLIGHT = "unknown flight"
DESCRIPTION_TOO_LONG = "description too long"
UNKNOWN_CUSTOMER = "unknown customer"
RATING_OUT_OF_RANGE = "rating out of range"
COMMENTS_TOO_LONG = "comments too long"


@dataclass
class JobResult:
    """Result of one bulk job.

    ``table``: the table as it ends up (updates) or the new rows (appends).
    ``outcomes``: (seq, procedure_name, outcome) for every distinct call.
    ``extra``: further outputs, such as the discount audit rows.
    ``changes``: (seq, order_id, value) each accepted call on an order gave it.
    """

    table: DataFrame
    outcomes: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)
    changes: DataFrame | None = None

    @property
    def rejected(self) -> DataFrame:
        return (self.outcomes.where(~F.col("outcome").isin(ACCEPTED, NO_OP))
                .select("seq", F.col("outcome").alias("reason")))

    @property
    def accepted_count(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == ACCEPTED).agg(F.count(F.lit(1)).alias("accepted"))


def _outcomes(df: DataFrame, procedure: str, outcome: Column | str = "outcome") -> DataFrame:
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return df.select("seq", F.lit(procedure).alias("procedure_name"), o.alias("outcome"))


def _now(now: datetime) -> Column:
    return F.lit(now).cast("timestamp")


def _next_ids(accepted: DataFrame, existing: DataFrame, id_column: str) -> Column:
    """Largest existing id plus the call's 1-based rank among accepted calls."""
    top = existing.select(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).scalar()
    return top + F.col("_rank")


# ----------------------------------------------------------------------------- order status

def update_order_status(orders: DataFrame, calls: DataFrame, deduped: bool = False) -> JobResult:
    """Set order statuses; the last accepted call of an order wins.

    Unknown or null orders are no-ops.  A status longer than 20 characters
    (trailing spaces aside) is refused; null is a valid status.
    """
    c = calls_of(calls, UPDATE_ORDER_STATUS, "order_id", "new_status", deduped=deduped)
    known = broadcast_if_small(present_keys(c, "order_id", orders, "order_id"))
    j = c.join(known, "order_id", "left")
    j = j.withColumn("outcome", F.when(F.col("_known").isNull(), F.lit(NO_OP))
                     .when(exceeds_limit("new_status", 20), F.lit(STATUS_TOO_LONG))
                     .otherwise(F.lit(ACCEPTED)))
    j = materialize(j.select("seq", "order_id", "new_status", "outcome"))
    last = (j.where(F.col("outcome") == ACCEPTED)
            .groupBy("order_id")
            .agg(F.max(F.struct("seq", fit_to_limit("new_status", 20).alias("status"))).alias("_last")))
    last = broadcast_if_small(last)
    table = (orders.join(last, "order_id", "left")
             .withColumn("status", F.when(F.col("_last").isNotNull(), F.col("_last.status"))
                         .otherwise(F.col("status")))
             .select(*orders.columns))
    changes = (j.where(F.col("outcome") == ACCEPTED)
               .select("seq", "order_id", fit_to_limit("new_status", 20).alias("value")))
    return JobResult(table, _outcomes(j, UPDATE_ORDER_STATUS), changes=changes)


# ----------------------------------------------------------------------------- seats

def _seat_start(row) -> int:
    return int(row.before)


def _seat_step(checked: bool):
    def step(value: int, row):
        change = int(row.seat_change)
        after = value + change
        if after < INT_MIN or after > INT_MAX:
            outcome = INTEGER_OVERFLOW
        elif checked and after <= 0:
            outcome = SEAT_CHECK_FAILED
        else:
            outcome, value = ACCEPTED, after
        return value, {"seq": int(row.seq), "flight_id": int(row.flight_id), "outcome": outcome, "value": value}
    return step


def update_available_seats(flights: DataFrame, calls: DataFrame, checked: bool = False,
                           deduped: bool = False) -> JobResult:
    """Add signed seat changes to flights in call order.

    Refused: a null change, a flight whose seats are null, a result outside
    the 32-bit range and, when ``checked`` (the seat check is in force), a
    result of 0 or less.  Null or unknown flights are no-ops.

    Running totals per flight are computed in parallel slices of ``seq``.
    Calls before a flight's first possible refusal are accepted outright;
    only the calls from that point on are folded one by one.
    """
    c = calls_of(calls, UPDATE_AVAILABLE_SEATS, "flight_id", "seat_change", deduped=deduped)
    known = broadcast_if_small(present_keys(c, "flight_id", flights, "flight_id",
                                            F.col("available_seats").alias("stored")))
    j = c.join(known, "flight_id", "left")
    j = j.withColumn("outcome", F.when(F.col("_known").isNull(), F.lit(NO_OP))
                     .when(F.col("seat_change").isNull(), F.lit(NULL_SEAT_CHANGE))
                     .when(F.col("stored").isNull(), F.lit(NULL_SEATS)))
    j = materialize(j.select("seq", "flight_id", "seat_change", "stored", "outcome"))
    settled = j.where(F.col("outcome").isNotNull())
    live = j.where(F.col("outcome").isNull()).select("seq", "flight_id", "seat_change", "stored")

    run = seq_running_total(live, ["flight_id"], F.col("seat_change").cast("long"), "_run")
    run = run.withColumn("after", F.col("stored").cast("long") + F.col("_run"))
    breaks = (F.col("after") < F.lit(INT_MIN)) | (F.col("after") > F.lit(INT_MAX))
    if checked:
        breaks = breaks | (F.col("after") <= F.lit(0))
    first = broadcast_if_small(run.where(breaks).groupBy("flight_id").agg(F.min("seq").alias("_first")))
    run = run.join(first, "flight_id", "left")
    easy = (run.where(F.col("_first").isNull() | (F.col("seq") < F.col("_first")))
            .select("seq", "flight_id", F.lit(ACCEPTED).alias("outcome"), F.col("after").cast("int").alias("value")))
    hard = (run.where(F.col("seq") >= F.col("_first"))
            .select("seq", "flight_id", "seat_change", (F.col("after") - F.col("seat_change")).alias("before")))
    folded = ordered_fold(hard, "flight_id", "seq", _seat_start, _seat_step(checked),
                          "seq bigint, flight_id bigint, outcome string, value int")
    applied = materialize(easy.unionByName(folded))

    final = broadcast_if_small(applied.groupBy("flight_id").agg(F.max_by("value", "seq").alias("_seats")))
    table = (flights.join(final, "flight_id", "left")
             .withColumn("available_seats", F.coalesce(F.col("_seats"), F.col("available_seats")))
             .select(*flights.columns))
    outcomes = _outcomes(settled, UPDATE_AVAILABLE_SEATS).unionByName(_outcomes(applied, UPDATE_AVAILABLE_SEATS))
    return JobResult(table, outcomes)


# ----------------------------------------------------------------------------- discounts

def _discount_start(row):
    return row.total_amount


def _missing(value) -> bool:
    """Arrow hands a null decimal to pandas as None, or as NaN in an all-null batch column."""
    return value is None or isinstance(value, float)


def _discount_step(value, row):
    pct = row.pct
    if _missing(value) or _missing(pct):
        # A null total or percentage makes the total null; null never overflows.
        return None, {"seq": int(row.seq), "order_id": int(row.order_id), "outcome": ACCEPTED, "value": None}
    with localcontext() as ctx:
        ctx.prec = 60
        new = (value * (Decimal(100) - pct) / Decimal(100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(new) > Decimal("99999999.99"):
        return value, {"seq": int(row.seq), "order_id": int(row.order_id), "outcome": NUMERIC_OVERFLOW,
                       "value": value}
    return new, {"seq": int(row.seq), "order_id": int(row.order_id), "outcome": ACCEPTED, "value": new}


def discount_codes_in_force(codes: DataFrame) -> DataFrame:
    """One row per code: the percentage and expiry of its lowest ``discount_id``."""
    return (codes.groupBy("code")
            .agg(F.min_by(F.struct("discount_percentage", "expiry_date"), "discount_id").alias("_d"))
            .select("code", F.col("_d.discount_percentage").alias("pct"), F.col("_d.expiry_date").alias("expiry")))


def apply_discount(orders: DataFrame, codes: DataFrame, calls: DataFrame, audit_log: DataFrame,
                   now: datetime, deduped: bool = False) -> JobResult:
    """Apply discount codes to order totals in call order, with an audit row per accepted call.

    A code must match exactly, with a non-null expiry not before ``now``; an
    order id must be null (audit only) or name an order.  The total becomes
    ``total * (100 - pct) / 100`` rounded half away from zero to cents, call
    after call; a result beyond ``decimal(10,2)`` is refused.

    ``extra``: ``audit`` (new audit rows), ``rejections`` (seq, order_id,
    discount_code, reason).
    """
    c = calls_of(calls, APPLY_DISCOUNT, "order_id", "discount_code", deduped=deduped)
    in_force = broadcast_if_small(discount_codes_in_force(codes))
    j = c.join(in_force, c["discount_code"] == in_force["code"], "left").drop("code")
    valid_code = F.col("expiry").isNotNull() & (F.col("expiry") >= _now(now))
    known = broadcast_if_small(present_keys(c, "order_id", orders, "order_id", "total_amount"))
    j = j.join(known, "order_id", "left")
    j = j.withColumn("outcome", F.when(~F.coalesce(valid_code, F.lit(False)), F.lit(INVALID_CODE))
                     .when(F.col("order_id").isNotNull() & F.col("_known").isNull(), F.lit(UNKNOWN_ORDER)))
    j = materialize(j.select("seq", "order_id", "discount_code", "pct", "total_amount", "outcome"))
    settled = j.where(F.col("outcome").isNotNull())
    no_order = j.where(F.col("outcome").isNull() & F.col("order_id").isNull()).withColumn("outcome", F.lit(ACCEPTED))
    live = j.where(F.col("outcome").isNull() & F.col("order_id").isNotNull()).select(
        "seq", "order_id", "discount_code", "pct", "total_amount")

    per_order = live.groupBy("order_id").agg(F.count(F.lit(1)).alias("_calls"))
    live = live.join(per_order, "order_id", "inner")
    single = live.where(F.col("_calls") == 1)
    exact = round_money(percent_off_exact(F.col("total_amount"), F.col("pct")))
    single = single.select(
        "seq", "order_id",
        F.when(money_overflows(exact), F.lit(NUMERIC_OVERFLOW)).otherwise(F.lit(ACCEPTED)).alias("outcome"),
        F.when(money_overflows(exact), F.col("total_amount")).otherwise(exact.cast(MONEY)).alias("value"))
    multi = live.where(F.col("_calls") > 1).select("seq", "order_id", "pct", "total_amount")
    folded = ordered_fold(multi, "order_id", "seq", _discount_start, _discount_step,
                          "seq bigint, order_id bigint, outcome string, value decimal(10,2)")
    applied = materialize(single.unionByName(folded))

    final = broadcast_if_small(applied.groupBy("order_id").agg(F.max_by("value", "seq").alias("_total"),
                                                              F.lit(True).alias("_touched")))
    table = (orders.join(final, "order_id", "left")
             .withColumn("total_amount", F.when(F.col("_touched"), F.col("_total")).otherwise(F.col("total_amount")))
             .select(*orders.columns))

    outcomes = (_outcomes(settled, APPLY_DISCOUNT)
                .unionByName(_outcomes(no_order, APPLY_DISCOUNT))
                .unionByName(_outcomes(applied, APPLY_DISCOUNT)))
    accepted = (outcomes.where(F.col("outcome") == ACCEPTED).select("seq")
                .join(j.select("seq", "order_id", "discount_code", "pct"), "seq", "inner"))
    ranked = seq_position(accepted, out="_rank")
    audit = ranked.select(
        _next_ids(ranked, audit_log, "audit_id").alias("audit_id"),
        "order_id",
        _now(now).alias("change_date"),
        F.concat(F.lit("Discount "), F.col("discount_code"), F.lit(" applied with "),
                 F.coalesce(F.col("pct").cast("string"), F.lit("")), F.lit("% off.")).alias("change_description"))
    rejections = (outcomes.where(F.col("outcome") != ACCEPTED).select("seq", F.col("outcome").alias("reason"))
                  .join(j.select("seq", "order_id", "discount_code"), "seq", "inner")
                  .select("seq", "order_id", "discount_code", "reason"))
    changes = applied.where(F.col("outcome") == ACCEPTED).select("seq", "order_id", "value")
    return JobResult(table, outcomes, {"audit": audit, "rejections": rejections}, changes)


# ----------------------------------------------------------------------------- appends

def add_maintenance_log(flights: DataFrame, logs: DataFrame, calls: DataFrame, now: datetime,
                        deduped: bool = False) -> JobResult:
    """Append one 'pending' maintenance entry per valid call, numbered after the existing log.

    Refused: a non-null unknown flight, then a description over 500
    characters (trailing spaces aside).  ``table`` holds the new rows.
    """
    c = calls_of(calls, ADD_MAINTENANCE_LOG, "flight_id", "description", deduped=deduped)
    known = broadcast_if_small(present_keys(c, "flight_id", flights, "flight_id"))
    j = c.join(known, "flight_id", "left")
    j = j.withColumn("outcome", F.when(F.col("flight_id").isNotNull() & F.col("_known").isNull(),
                                       F.lit(UNKNOWN_FLIGHT))
                     .when(exceeds_limit("description", 500), F.lit(DESCRIPTION_TOO_LONG))
                     .otherwise(F.lit(ACCEPTED)))
    j = materialize(j.select("seq", "flight_id", "description", "outcome"))
    ranked = seq_position(j.where(F.col("outcome") == ACCEPTED), out="_rank")
    rows = ranked.select(
        _next_ids(ranked, logs, "log_id").alias("log_id"),
        "flight_id",
        _now(now).alias("maintenance_date"),
        fit_to_limit("description", 500).alias("description"),
        F.lit("pending").alias("maintenance_status"))
    return JobResult(rows, _outcomes(j, ADD_MAINTENANCE_LOG))


def record_feedback(customers: DataFrame, feedback: DataFrame, calls: DataFrame, now: datetime,
                    deduped: bool = False) -> JobResult:
    """Append one feedback entry per valid call, numbered after the existing feedback.

    Refused, first reason first: a non-null unknown customer, a non-null
    rating outside 1-5, comments over 500 characters.  ``table`` holds the
    new rows.
    """
    c = calls_of(calls, RECORD_FEEDBACK, "customer_id", "rating", "comments", deduped=deduped)
    known = broadcast_if_small(present_keys(c, "customer_id", customers, "customer_id"))
    j = c.join(known, "customer_id", "left")
    j = j.withColumn("outcome", F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(),
                                       F.lit(UNKNOWN_CUSTOMER))
                     .when(~F.coalesce(F.col("rating").between(1, 5), F.lit(True)), F.lit(RATING_OUT_OF_RANGE))
                     .when(exceeds_limit("comments", 500), F.lit(COMMENTS_TOO_LONG))
                     .otherwise(F.lit(ACCEPTED)))
    j = materialize(j.select("seq", "customer_id", "rating", "comments", "outcome"))
    ranked = seq_position(j.where(F.col("outcome") == ACCEPTED), out="_rank")
    rows = ranked.select(
        _next_ids(ranked, feedback, "feedback_id").alias("feedback_id"),
        "customer_id",
        _now(now).alias("feedback_date"),
        F.col("rating").cast("int").alias("rating"),
        fit_to_limit("comments", 500).alias("comments"))
    return JobResult(rows, _outcomes(j, RECORD_FEEDBACK))


# ----------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the jobs whose calls never interact, over tables
# registered under their own names, with the clock at 2025-07-01 00:00 UTC.

UPDATE_ORDER_STATUS_SQL = """
WITH c AS (SELECT DISTINCT seq, order_id, new_status FROM procedure_call
           WHERE procedure_name = 'update_order_status'),
ok AS (SELECT c.*, row_number() OVER (PARTITION BY c.order_id ORDER BY c.seq DESC) AS rn FROM c
       WHERE c.order_id IN (SELECT order_id FROM booking_order)
         AND (c.new_status IS NULL OR length(rtrim(c.new_status, ' ')) <= 20))
SELECT o.order_id, o.customer_id, o.flight_id, o.order_date,
       CASE WHEN ok.order_id IS NOT NULL THEN left(ok.new_status, 20) ELSE o.status END AS status,
       o.total_amount, o.ticket_quantity
FROM booking_order o LEFT JOIN ok ON o.order_id = ok.order_id AND ok.rn = 1
"""

ADD_MAINTENANCE_LOG_SQL = """
WITH c AS (SELECT DISTINCT seq, flight_id, description FROM procedure_call
           WHERE procedure_name = 'add_maintenance_log'),
ok AS (SELECT * FROM c
       WHERE (flight_id IS NULL OR flight_id IN (SELECT flight_id FROM flight))
         AND (description IS NULL OR length(rtrim(description, ' ')) <= 500))
SELECT (SELECT coalesce(max(log_id), 0) FROM maintenance_log) + row_number() OVER (ORDER BY seq) AS log_id,
       flight_id, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS maintenance_date, left(description, 500) AS description,
       'pending' AS maintenance_status
FROM ok
"""

RECORD_FEEDBACK_SQL = """
WITH c AS (SELECT DISTINCT seq, customer_id, rating, comments FROM procedure_call
           WHERE procedure_name = 'record_feedback'),
ok AS (SELECT * FROM c
       WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM booking_customer))
         AND (rating IS NULL OR rating BETWEEN 1 AND 5)
         AND (comments IS NULL OR length(rtrim(comments, ' ')) <= 500))
SELECT (SELECT coalesce(max(feedback_id), 0) FROM customer_feedback) + row_number() OVER (ORDER BY seq)
         AS feedback_id,
       customer_id, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS feedback_date, rating, left(comments, 500) AS comments
FROM ok
"""
