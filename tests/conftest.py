"""Shared fixtures: one local Spark session, test-data folders, DuckDB references."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from skyledger.session import build_session
from skyledger.sources.catalog import BOOKING_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="skyledger-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BOOKING_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, expected: list[tuple]):
    got = rows_of(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    missing = list((Counter(expected) - Counter(got)).elements())
    assert not missing, f"first missing rows: {missing[:3]}; first got: {got[:3]}"


UTC = timezone.utc


def ts(*parts) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def write_tables(spark, root: str, rows: dict[str, list[tuple]]) -> str:
    """Write small booking tables (declared schemas) under ``root``; unnamed tables are empty."""
    for name, spec in BOOKING_TABLES.items():
        spark.createDataFrame(rows.get(name, []), spec.schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def seed_rows() -> dict[str, list[tuple]]:
    """The seed environment: two customers, two flights, two orders, three programs, two codes.

    Names, addresses and codes are made up for the tests.
    """
    now = ts(2024, 11, 1)
    return {
        "booking_customer": [
            (1, "Alex", "One", "one@example.com", date(2000, 1, 1), "555-0101", "1 First St"),
            (2, "Sam", "Two", "two@example.com", date(1970, 1, 1), "555-0102", "2 Second St")],
        "flight": [
            (1, "Air A", "New York", "London", ts(2024, 11, 20, 10), ts(2024, 11, 20, 20), Decimal("500.00"), 150),
            (2, "Air B", "Los Angeles", "Tokyo", ts(2024, 12, 1, 16), ts(2024, 12, 2, 8), Decimal("800.00"), 200)],
        "booking_order": [
            (1, 1, 1, now, "Confirmed", Decimal("500.00"), 1),
            (2, 2, 2, now, "Pending", Decimal("1600.00"), 2)],
        "loyalty_program": [(1, "Silver", Decimal("1.00")), (2, "Gold", Decimal("1.50")),
                            (3, "Platinum", Decimal("2.00"))],
        "discount_code": [(1, "SAVE20", Decimal("20.00"), ts(2024, 12, 31)),
                          (2, "SAVE10", Decimal("10.00"), ts(2025, 1, 4))],
    }


CALL_COLUMNS = ["seq", "called_at", "procedure_name", "order_id", "flight_id", "customer_id", "new_status",
                "seat_change", "discount_code", "description", "rating", "comments"]


def call(seq: int, procedure: str, **args) -> tuple:
    """One request-log row; unnamed arguments are null."""
    values = {"seq": seq, "called_at": ts(2024, 11, 1), "procedure_name": procedure, **args}
    return tuple(values.get(c) for c in CALL_COLUMNS)


def calls_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, BOOKING_TABLES["procedure_call"].schema)


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, BOOKING_TABLES[name].schema)
