"""Text exports, previews of schema changes, and rows appended to an environment.

The rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal

from conftest import call, data_dir, rows_of, seed_rows, table, ts, write_tables

from skyledger import jobs
from skyledger.operators import procedures as P
from skyledger.plans.inserts import append_rows
from skyledger.plans.migrate import migrate_schema
from skyledger.plans.preview import preview_schema_changes
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.environments import Environment
from skyledger.sources.text_files import NO_DATE, NO_NUMBER, OUT_OF_RANGE, read_text, write_text


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="text-test-")


def test_text_comes_back_exactly(spark):
    texts = [None, "", " ", "\\", "\\N", "\\\\n", "\n\\", "a\tb\r\nc", "\\t\t\\", '"quoted", text', "É 漢\u2028", "\\\\", "n\\"]
    rows = [(i, None, None, None, text, None, None) for i, text in enumerate(texts)]
    path = f"{_scratch()}/orders"
    write_text(table(spark, "booking_order", rows), path)
    assert spark.read.option("lineSep", "\n").text(path).count() == len(texts)
    got = {row.order_id: (row.status, row.unreadable) for row in read_text(spark, path, BOOKING_TABLES["booking_order"]).collect()}
    assert got == {i: (text, []) for i, text in enumerate(texts)}


def test_unreadable_fields_are_kept_with_the_reason(spark):
    export = spark.createDataFrame([
        ("1", "2", "3", "2024-02-29 10:05", "ok", "-0.125", "1"), ("2", None, "x", "2023-02-29 10:05", "", "1,50", None),
        ("3", None, None, None, None, "99999999.995", "2.5e9"), ("4", None, None, None, None, "99999999.994", "-7")],
        "a string, b string, c string, d string, e string, f string, g string")
    path, out = f"{_scratch()}/orders", _scratch()
    write_text(export, path)
    got = {row.order_id: row for row in jobs.load_order_text(spark, path, out).collect()}
    assert (got[1].order_date.isoformat(), got[1].total_amount) == ("2024-02-29T10:05:00", Decimal("-0.13"))
    assert [tuple(x) for x in got[2].unreadable] == [
        ("flight_id", "x", NO_NUMBER), ("order_date", "2023-02-29 10:05", NO_DATE), ("total_amount", "1,50", NO_NUMBER)]
    assert [tuple(x) for x in got[3].unreadable] == [
        ("total_amount", "99999999.995", OUT_OF_RANGE), ("ticket_quantity", "2.5e9", OUT_OF_RANGE)]
    env = Environment(spark, out)
    assert sorted(row.order_id for row in env.read("booking_order").collect()) == [1, 4]
    assert sorted(row.order_id for row in env.versions.read("booking_order_quarantine").collect()) == [2, 3]


def test_an_export_is_parsed_once(spark):
    path = f"{_scratch()}/orders"
    write_text(spark.createDataFrame([("1", "2", "3", "2024-02-29 10:05", "ok", "1", "1")],
                                     "a string, b string, c string, d string, e string, f string, g string"), path)
    loaded = jobs.load_order_text(spark, path, _scratch())
    assert "Scan text" not in loaded._jdf.queryExecution().executedPlan().toString() and loaded.count() == 1


def test_a_preview_agrees_with_the_jobs_and_records_nothing(spark):
    root = data_dir("odd")
    preview = preview_schema_changes(Environment(spark, root))
    summary = {row.version: row for row in preview.summary.collect()}
    full = jobs.add_seat_check(spark, root).count()
    assert (summary[3].rows_refused, summary[3].applicable) == (full, False)
    assert summary[3].rows_accepted + full == Environment(spark, root).read("flight").count()
    assert summary[1].rows_accepted == jobs.create_promotion_table(spark, root).count()
    assert preview.calls.count() == summary[3].calls_refused > 0
    assert preview.rows.where("version = 3").count() == full

    rows = seed_rows() | {
        "promotion": [(1, None, date(2024, 1, 1), date(2024, 2, 1), None), (2, "Spring", date(2024, 1, 1), date(2024, 2, 1), None)],
        "procedure_call": [call(1, P.UPDATE_AVAILABLE_SEATS, flight_id=1, seat_change=-150)] * 2}
    clean = write_tables(spark, _scratch(), rows)
    preview = preview_schema_changes(Environment(spark, clean))
    assert rows_of(preview.summary) == [
        (1, "create promotion table", 1, 1, 0, True), (2, "add customer join_date", 2, 0, 0, True),
        (3, "add flight seat check", 2, 0, 1, True)]
    assert rows_of(preview.rows) == [(1, "promotion", 1, "not_null:name")]
    env = Environment(spark, clean)
    assert env.state is None and not env.seats_checked


def test_appended_rows_are_read_back_with_ids_and_defaults(spark):
    source = Environment(spark, write_tables(spark, _scratch(), seed_rows()))
    env = source.fork(_scratch())
    new = {"booking_order": spark.createDataFrame([(5, 1, 1), (6, 99, 1), (7, None, 2)], "seq long, customer_id long, flight_id long"),
           "booking_customer": spark.createDataFrame([(1, "Kim", None, "k@example.com"), (2, "Kim", "K", "k@example.com")],
                                                     "seq long, first_name string, last_name string, email string")}
    report = append_rows(env, new, ts(2025, 1, 1))
    assert rows_of(report) == [("booking_customer", "accepted", 1), ("booking_customer", "not_null:last_name", 1),
                               ("booking_order", "accepted", 2), ("booking_order", "foreign_key:customer_id", 1)]
    after = Environment(spark, env.root)
    orders = {row.order_id: row for row in after.read("booking_order").collect()}
    assert sorted(orders) == [1, 2, 3, 4] and (orders[3].customer_id, orders[4].flight_id) == (1, 2)
    assert orders[3].status == "Pending" and orders[3].order_date.isoformat() == "2025-01-01T00:00:00"
    assert after.read("booking_customer").count() == 3 and source.read("booking_order").count() == 2


def test_a_migration_stopped_between_versions_goes_on(spark, monkeypatch):
    from skyledger.plans import migrate
    root, env = write_tables(spark, _scratch(), seed_rows()), _scratch()
    with monkeypatch.context() as patch:  # the second version dies before its commit
        patch.setattr(migrate, "VERSIONS", [migrate.VERSIONS[0], (2, "add customer join_date", lambda _: 1 / 0)])
        try:
            migrate_schema(spark, root, env)
        except ZeroDivisionError:
            pass
    assert migrate.applied_versions(spark, env) == {1}
    assert [row.state for row in migrate_schema(spark, root, env).collect()] == ["applied"] * 3
    assert Environment(spark, env).seats_checked
