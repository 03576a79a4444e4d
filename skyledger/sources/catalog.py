"""Declared model of the booking tables: columns, keys, references and rules.

Parquet stores none of these rules, so every check in the library reads them
from a :class:`TableSpec`.  The specs mirror the operational database the
booking data is exported from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must be null or equal some ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Check:
    """A row rule; ``sql`` is a boolean SQL expression.  Only FALSE fails, NULL passes."""

    name: str
    column: str
    sql: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    defaults: tuple[tuple[str, str], ...] = field(default=())

    @property
    def key(self) -> str:
        """The primary key is the first column."""
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, _parse_datatype_string(t), True) for c, t in self.columns])

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def with_check(self, check: Check) -> "TableSpec":
        if any(c.name == check.name for c in self.checks):
            return self
        return replace(self, checks=self.checks + (check,))

    def with_column(self, column: str, type_: str) -> "TableSpec":
        if column in self.column_names:
            return self
        return replace(self, columns=self.columns + ((column, type_),))


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    parts = re.split(r",\s*(?![^()]*\))", text)
    return tuple(tuple(part.split()) for part in parts)


NOW_SQL = "current_timestamp()"

BOOKING_CUSTOMER = TableSpec(
    "booking_customer",
    _cols("customer_id bigint, first_name string, last_name string, email string, date_of_birth date, "
          "phone string, address string"),
    required=("first_name", "last_name", "email"),
    unique=("email",),
    lengths=(("first_name", 50), ("last_name", 50), ("email", 100), ("phone", 20), ("address", 200)),
)

FLIGHT = TableSpec(
    "flight",
    _cols("flight_id bigint, airline string, departure_city string, arrival_city string, "
          "departure_time timestamp, arrival_time timestamp, price decimal(10,2), available_seats int"),
    required=("airline", "departure_city", "arrival_city", "departure_time", "arrival_time", "price",
              "available_seats"),
    lengths=(("airline", 50), ("departure_city", 50), ("arrival_city", 50)),
)

FLIGHT_ROUTE = TableSpec(
    "flight_route",
    _cols("routeid bigint, departure_city string, arrival_city string, distance int"),
    required=("departure_city", "arrival_city", "distance"),
    lengths=(("departure_city", 50), ("arrival_city", 50)),
)

LOYALTY_PROGRAM = TableSpec(
    "loyalty_program",
    _cols("program_id bigint, program_name string, points_multiplier decimal(3,2)"),
    required=("program_name",),
    lengths=(("program_name", 50),),
    defaults=(("points_multiplier", "CAST(1.0 AS DECIMAL(3,2))"),),
)

PROMOTION = TableSpec(
    "promotion",
    _cols("promotion_id bigint, name string, start_date date, end_date date, discount_percentage decimal(4,2)"),
    required=("name", "start_date", "end_date"),
    lengths=(("name", 50),),
)

DISCOUNT_CODE = TableSpec(
    "discount_code",
    _cols("discount_id bigint, code string, discount_percentage decimal(4,2), expiry_date timestamp"),
    required=("code",),
    unique=("code",),
    checks=(Check("percentage_range", "discount_percentage", "discount_percentage BETWEEN 0 AND 100"),),
    lengths=(("code", 20),),
)

BOOKING_ORDER = TableSpec(
    "booking_order",
    _cols("order_id bigint, customer_id bigint, flight_id bigint, order_date timestamp, status string, "
          "total_amount decimal(10,2), ticket_quantity int"),
    foreign_keys=(ForeignKey("customer_id", "booking_customer", "customer_id"),
                  ForeignKey("flight_id", "flight", "flight_id")),
    lengths=(("status", 20),),
    defaults=(("order_date", NOW_SQL), ("status", "'Pending'")),
)

ORDER_AUDIT_LOG = TableSpec(
    "order_audit_log",
    _cols("audit_id bigint, order_id bigint, change_date timestamp, change_description string"),
    foreign_keys=(ForeignKey("order_id", "booking_order", "order_id"),),
    lengths=(("change_description", 500),),
    defaults=(("change_date", NOW_SQL),),
)

MAINTENANCE_LOG = TableSpec(
    "maintenance_log",
    _cols("log_id bigint, flight_id bigint, maintenance_date timestamp, description string, "
          "maintenance_status string"),
    foreign_keys=(ForeignKey("flight_id", "flight", "flight_id"),),
    lengths=(("description", 500), ("maintenance_status", 20)),
    defaults=(("maintenance_date", NOW_SQL), ("maintenance_status", "'Pending'")),
)

CUSTOMER_FEEDBACK = TableSpec(
    "customer_feedback",
    _cols("feedback_id bigint, customer_id bigint, feedback_date timestamp, rating int, comments string"),
    foreign_keys=(ForeignKey("customer_id", "booking_customer", "customer_id"),),
    checks=(Check("rating_range", "rating", "rating BETWEEN 1 AND 5"),),
    lengths=(("comments", 500),),
    defaults=(("feedback_date", NOW_SQL),),
)

PROCEDURE_CALL = TableSpec(
    "procedure_call",
    _cols("seq bigint, called_at timestamp, procedure_name string, order_id bigint, flight_id bigint, "
          "customer_id bigint, new_status string, seat_change int, discount_code string, description string, "
          "rating int, comments string"),
)

BOOKING_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (BOOKING_CUSTOMER, FLIGHT, FLIGHT_ROUTE, LOYALTY_PROGRAM, PROMOTION, DISCOUNT_CODE,
                 BOOKING_ORDER, ORDER_AUDIT_LOG, MAINTENANCE_LOG, CUSTOMER_FEEDBACK, PROCEDURE_CALL)
}

# Rule added by the seat-check schema change: a flight keeps more than zero seats.
SEAT_CHECK = Check("seat_check", "available_seats", "available_seats > 0")

# Optional column added by the join-date schema change.
JOIN_DATE = ("join_date", "date")
