"""Streaming jobs consume any split of their input and end where the batch jobs do."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import replay
from skyledger.sources.catalog import BOOKING_TABLES
from skyledger.sources.tables import read_table
from skyledger.streaming import calls as stream_calls
from skyledger.streaming import summaries


def split_into_files(spark, df, parts: int, order) -> str:
    """Write ``df`` as ``parts`` files, in the given order of arrival."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    rows = df.withColumn("_part", F.floor(F.rand(7) * parts))
    for i in range(parts):
        rows.where(F.col("_part") == i).drop("_part").orderBy(order).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}"))
    return folder + "/*"


def test_feedback_and_maintenance_streams_equal_the_reports(spark):
    root = data_dir("odd")
    feedback = split_into_files(spark, read_table(spark, root, "customer_feedback"), 4, "feedback_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = summaries.feedback_summary_stream(spark, read_table(spark, root, "booking_customer"), feedback,
                                            BOOKING_TABLES["customer_feedback"].schema, out, max_files=1)
    assert rows_of(got) == rows_of(jobs.customer_feedback_summary(spark, root))
    # Re-sent log rows land in different files and batches; each log_id counts once.
    logs = split_into_files(spark, read_table(spark, root, "maintenance_log"), 5, "log_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = summaries.maintenance_status_stream(spark, read_table(spark, root, "flight"), logs,
                                              BOOKING_TABLES["maintenance_log"].schema, out, max_files=1)
    assert rows_of(got) == rows_of(jobs.flight_maintenance_status(spark, root))


def test_order_stream_emits_each_order_once_across_restarts(spark):
    root = data_dir("sf0.01")
    orders = split_into_files(spark, read_table(spark, root, "booking_order"), 3, "order_id")
    out = tempfile.mkdtemp(prefix="stream-out-")
    customers = read_table(spark, root, "booking_customer")
    schema = BOOKING_TABLES["booking_order"].schema
    summaries.customer_orders_stream(spark, customers, orders, schema, out, max_files=1)
    got = summaries.customer_orders_stream(spark, customers, orders, schema, out, max_files=1)
    assert rows_of(got) == rows_of(jobs.customer_orders_report(spark, root))


def test_call_stream_with_late_calls_ends_like_the_replay(spark):
    root = data_dir("odd")
    calls = read_table(spark, root, "procedure_call")
    # Files in random arrival order, so that lower seqs arrive after higher ones.
    stream_in = split_into_files(spark, calls, 3, F.rand(3))
    out = tempfile.mkdtemp(prefix="stream-out-")
    stats = stream_calls.call_stream_apply(spark, root, stream_in, BOOKING_TABLES["procedure_call"].schema, out,
                                           jobs.REPLAY_NOW, max_files=1)
    whole = tempfile.mkdtemp(prefix="replay-")
    expected = replay.replay_call_log(spark, root, whole, jobs.REPLAY_NOW)
    assert rows_of(stats) == rows_of(expected)
    mine, theirs = stream_calls.maintained_tables(spark, out), replay.replayed_tables(spark, whole)
    for name in replay.REPLAYED_TABLES:
        assert rows_of(mine[name]) == rows_of(theirs[name]), name
