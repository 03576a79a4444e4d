"""Streaming maintenance of the booking reports.

Each job reads a booking table as an append-only file stream and keeps a
report current.  Progress and aggregation state live in the query's
checkpoint, so a restarted query neither loses nor repeats input rows.

Aggregating reports publish, per micro-batch, the keys whose totals changed
(update mode) to ``changes/batch_id=<n>/attempt=<id>``.  A batch replayed
after a failure writes the same totals again under a new attempt; the
totals are absolute, not increments, so a repeated batch cannot double
count, and nothing is overwritten.  The
current report takes the newest totals of every key and joins them to the
static dimension table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators import reports


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run_update_stream(totals: DataFrame, out_root: str) -> None:
    changes = f"{out_root}/changes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{changes}/batch_id={batch_id}/attempt={attempt}")

    query = (totals.writeStream.outputMode("update")
             .foreachBatch(publish)
             .option("checkpointLocation", f"{out_root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _latest_totals(spark: SparkSession, out_root: str, key: str, empty_schema: str) -> DataFrame:
    try:
        changes = spark.read.parquet(f"{out_root}/changes")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], empty_schema)
        raise
    values = [c for c in changes.columns if c not in (key, "batch_id", "attempt")]
    return (changes.groupBy(key)
            .agg(F.max_by(F.struct(*values), "batch_id").alias("_t"))
            .select(key, *[F.col(f"_t.{c}").alias(c) for c in values]))


FEEDBACK_TOTALS = "customer_id bigint, feedback_count bigint, rated bigint, rating_sum bigint"
MAINTENANCE_TOTALS = "flight_id bigint, maintenance_count bigint, completed_maintenance bigint"


def feedback_summary_stream(spark: SparkSession, customers: DataFrame, feedback_path: str, schema: StructType,
                            out_root: str, max_files: int | None = None) -> DataFrame:
    """Consume the feedback stream to its current end; the up-to-date feedback summary."""
    feedback = _source(spark, feedback_path, schema, max_files)
    _run_update_stream(reports.feedback_totals(feedback), out_root)
    return current_feedback_summary(spark, customers, out_root)


def current_feedback_summary(spark: SparkSession, customers: DataFrame, out_root: str) -> DataFrame:
    return reports.summarize_feedback(customers, _latest_totals(spark, out_root, "customer_id", FEEDBACK_TOTALS))


def maintenance_status_stream(spark: SparkSession, flights: DataFrame, logs_path: str, schema: StructType,
                              out_root: str, max_files: int | None = None) -> DataFrame:
    """Consume the maintenance-log stream; re-sent entries (same ``log_id``) count once.

    The streaming deduplication keeps every seen ``log_id`` in the state
    store, so a copy arriving many batches later is still recognised.
    """
    logs = _source(spark, logs_path, schema, max_files)
    entries = (logs.where(F.col("flight_id").isNotNull())
               .dropDuplicates(["log_id"])
               .select("flight_id", (F.col("maintenance_status") == F.lit("completed")).cast("long").alias("done")))
    totals = entries.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("maintenance_count"),
        F.sum(F.coalesce(F.col("done"), F.lit(0).cast("long"))).alias("completed_maintenance"))
    _run_update_stream(totals, out_root)
    return current_maintenance_status(spark, flights, out_root)


def current_maintenance_status(spark: SparkSession, flights: DataFrame, out_root: str) -> DataFrame:
    return reports.summarize_maintenance(flights, _latest_totals(spark, out_root, "flight_id", MAINTENANCE_TOTALS))


def customer_orders_stream(spark: SparkSession, customers: DataFrame, orders_path: str, schema: StructType,
                           out_root: str, max_files: int | None = None) -> DataFrame:
    """Append every order of a known customer to the listing table as orders arrive.

    A stream-static join against the customer table; the file sink's commit
    log makes the output exactly-once.  Late rows (old order dates) are
    ordinary rows here: nothing is windowed.
    """
    orders = _source(spark, orders_path, schema, max_files)
    listing = reports.customer_orders(customers, orders)
    query = (listing.writeStream.format("parquet")
             .option("path", f"{out_root}/customer_orders")
             .option("checkpointLocation", f"{out_root}/checkpoint")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_root}/customer_orders")
