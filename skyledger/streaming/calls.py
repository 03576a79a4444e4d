"""Apply procedure calls to the booking tables as they arrive on a stream.

Each micro-batch commits a new version of the maintained tables
(:class:`~skyledger.sources.versions.TableVersions`), readable between
batches.  Redelivered calls are dropped by streaming deduplication on
``seq``.  Calls are meant to take effect in ``seq`` order: when a batch
holds only calls after the last applied ``seq`` it is applied on top of the
current version; when a call arrives late (below the last applied ``seq``)
the tables are recomputed from the base tables over every call received so
far, since a late call can change the outcome and numbering of every later
call.  Each version records the micro-batch it applied, so a batch replayed
after a restart is recognised and skipped.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.plans.replay import LOOKUP_TABLES, REPLAYED_TABLES, apply_calls, call_statistics
from skyledger.sources.environments import Environment
from skyledger.sources.tables import check_destination
from skyledger.sources.versions import Append, TableVersions

APPENDED = ("maintenance_log", "customer_feedback", "order_audit_log")


def call_stream_apply(spark: SparkSession, source_root: str, calls_path: str, schema: StructType, out_root: str,
                      now: datetime, max_files: int | None = None) -> DataFrame:
    """Consume the call stream to its current end; per-procedure call statistics."""
    env = Environment(spark, source_root)
    base = {name: env.paths(name) for name in REPLAYED_TABLES + LOOKUP_TABLES}
    check_destination(out_root, [p for paths in base.values() for p in paths] + [calls_path])
    store = TableVersions(spark, f"{out_root}/tables")
    received = f"{out_root}/received"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        state = store.latest()
        if state is None:
            state = store.commit(base, {"last_seq": None, "batch_id": -1}, carry=False)
        if state["meta"]["batch_id"] >= batch_id:
            return
        folder = f"{received}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(folder)
        new = spark.read.parquet(folder)
        first, top = new.agg(F.min("seq"), F.max("seq")).first()
        last = state["meta"]["last_seq"]
        if first is None:
            store.commit({}, {"last_seq": last, "batch_id": batch_id})
        elif last is None or first > last:
            tables = {name: store.read(name, state) for name in REPLAYED_TABLES + LOOKUP_TABLES}
            changed, outcomes = apply_calls(tables, new, now, env.seats_checked)
            changed["outcomes"] = Append(outcomes)
            store.commit(changed, {"last_seq": top if last is None else max(top, last), "batch_id": batch_id})
        else:
            # Attempts of a replayed batch hold the same calls; the replay collapses repeats of a seq.
            every = (spark.read.parquet(received).where(F.col("batch_id") <= F.lit(batch_id))
                     .drop("batch_id", "attempt"))
            tables = {name: spark.read.parquet(*paths) for name, paths in base.items()}
            changed, outcomes = apply_calls(tables, every, now, env.seats_checked)
            for name in APPENDED:
                changed[name] = Append(changed[name].rows, base=base[name])
            changed["outcomes"] = Append(outcomes, base=[])
            changed.update({name: base[name] for name in LOOKUP_TABLES})
            store.commit(changed, {"last_seq": max(top, last), "batch_id": batch_id}, carry=False)

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    calls = reader.parquet(calls_path).dropDuplicates(["seq"])
    query = (calls.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", f"{out_root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    state = store.latest()
    if state is None or "outcomes" not in state["tables"]:
        return call_statistics(spark.createDataFrame([], "seq bigint, procedure_name string, outcome string"))
    return call_statistics(store.read("outcomes", state))


def maintained_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The booking tables as of the last applied micro-batch."""
    store = TableVersions(spark, f"{out_root}/tables")
    state = store.latest()
    return {name: store.read(name, state) for name in REPLAYED_TABLES}
