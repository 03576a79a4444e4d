"""Replay with resume, dry run, drift, undo and the change report."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import data_dir, rows_of

from skyledger import jobs
from skyledger.operators import compare
from skyledger.operators import procedures as P
from skyledger.plans import replay
from skyledger.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="replay-test-")


def test_stopped_and_resumed_replay_equals_one_run(spark):
    root = data_dir("odd")
    whole = _scratch()
    stats_whole = replay.replay_call_log(spark, root, whole, jobs.REPLAY_NOW)
    parts = _scratch()
    with pytest.raises(replay.ReplayStopped):
        replay.replay_call_log(spark, root, parts, jobs.REPLAY_NOW, segment_width=1000, stop_after=2)
    with pytest.raises(replay.ReplayStopped):
        replay.replay_call_log(spark, root, parts, jobs.REPLAY_NOW, segment_width=1000, stop_after=1)
    stats_parts = replay.replay_call_log(spark, root, parts, jobs.REPLAY_NOW, segment_width=1000)
    assert rows_of(stats_parts) == rows_of(stats_whole)
    a, b = replay.replayed_tables(spark, whole), replay.replayed_tables(spark, parts)
    for name in replay.REPLAYED_TABLES:
        assert rows_of(a[name]) == rows_of(b[name]), name
    # A finished replay has nothing left to apply.
    again = replay.replay_call_log(spark, root, parts, jobs.REPLAY_NOW, segment_width=1000)
    assert rows_of(again) == rows_of(stats_whole)
    stats = {r.procedure_name: r for r in stats_whole.collect()}
    assert all(r.calls == r.accepted + r.rejected + r.no_ops for r in stats.values())


def test_dry_run_agrees_with_replay(spark):
    root = data_dir("sf0.01")
    dry = jobs.dry_run_calls(spark, root).collect()
    stats = {r.procedure_name: r for r in replay.replay_call_log(spark, root, _scratch(), jobs.REPLAY_NOW).collect()}
    for name, r in stats.items():
        mine = [d for d in dry if d.procedure_name == name]
        assert sum(d.calls for d in mine) == r.calls
        assert sum(d.calls for d in mine if d.outcome == P.ACCEPTED) == r.accepted
        assert sum(d.calls for d in mine if d.outcome == P.NO_OP) == r.no_ops


def test_replay_refuses_to_write_into_its_input(spark):
    root = data_dir("sf0.001")
    with pytest.raises(ValueError):
        replay.replay_call_log(spark, root, os.path.join(root, "booking_order.parquet"), jobs.REPLAY_NOW)


def test_drift_and_undo_round_trip(spark):
    root = data_dir("odd")
    before = read_table(spark, root, "booking_order")
    diff = jobs.table_drift(spark, root)
    assert {r.change for r in diff.collect()} <= {"changed", "added", "removed"}
    assert rows_of(jobs.undo_changes(spark, root)) == rows_of(before)


def test_drift_classifies_added_removed_changed_null_safely(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (3, "y"), (4, None)], "k long, v string")
    b = spark.createDataFrame([(1, "x"), (2, "z"), (4, None), (5, "new")], "k long, v string")
    diff = compare.table_drift(a, b, "k")
    got = {r.k: r.change for r in diff.collect()}
    assert got == {2: "changed", 3: "removed", 5: "added"}
    assert rows_of(compare.undo_changes(b, diff, "k")) == rows_of(a)


def test_change_report_counts(spark):
    root = data_dir("sf0.01")
    report = {(r.table_name, r.column_name): r for r in jobs.change_report(spark, root).collect()}
    stats = {r.procedure_name: r for r in jobs.replay_call_log(spark, root).collect()}
    assert report[("maintenance_log", "*")].rows_added == stats["add_maintenance_log"].accepted
    assert report[("customer_feedback", "*")].rows_added == stats["record_feedback"].accepted
    assert report[("order_audit_log", "*")].rows_added == stats["apply_discount"].accepted
    assert report[("booking_order", "*")].rows_removed == 0
    assert ("booking_order", "customer_id") not in report


def test_only_buckets_with_differences_are_compared(spark):
    schema = "id long, a string, b string"
    old = [(i, "x", None) for i in range(1000)] + [(7, "x", None), (2000, None, None), (None, "n", "n")]
    new = [(i, "x", None) for i in range(1000) if i not in (3, 5)] + [
        (7, "x", None), (3, None, "x"), (2000, None, None), (None, "n", "n"), (3000, "new", "row")]
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    left, right = compare.in_changed_buckets(before, after)
    # A value that moves to the next column is a difference; the repeated row 7 is none.
    assert rows_of(left) == [(3, "x", None), (5, "x", None)]
    assert rows_of(right) == [(3, None, "x"), (3000, "new", "row")]
    assert rows_of(compare.change_counts(before, after, "t")) == [
        ("t", "*", 1, 1, 1), ("t", "a", 0, 0, 1), ("t", "b", 0, 0, 1)]
    assert rows_of(compare.change_counts(before, before, "t")) == [("t", "*", 0, 0, 0)]
