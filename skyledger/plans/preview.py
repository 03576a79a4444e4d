"""What pending schema changes would refuse, judged without recording or writing anything."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import evolution
from skyledger.operators import procedures as P
from skyledger.plans.bulk import run_procedure
from skyledger.plans.ingest import counted
from skyledger.plans.migrate import VERSIONS
from skyledger.sources.catalog import SEAT_CHECK
from skyledger.sources.environments import Environment

SEAT_CHECK_VERSION = 3


@dataclass
class Preview:
    """``summary``: one row per version.  ``rows``: version, table_name, row_id, reason.  ``calls``: version, seq, reason."""

    summary: DataFrame
    rows: DataFrame
    calls: DataFrame


def preview_schema_changes(env: Environment) -> Preview:
    """Judge every schema version on the tables as they are, whether or not the others would succeed.

    The new rules are laid over the environment in memory, so that logged calls
    are judged as they would be after the release.
    """
    promotions, rejected = evolution.create_promotion_table(env.read("promotion"))
    flights, customers = env.read("flight"), env.read("booking_customer")
    released = env.with_rules(evolution.JOIN_DATE_RULE, evolution.SEAT_CHECK_RULE)
    full = evolution.check_violations(flights, "flight_id", SEAT_CHECK)
    seats = run_procedure({"flight": flights}, env.read("procedure_call"), P.UPDATE_AVAILABLE_SEATS, None,
                          released.seats_checked)
    calls = seats.rejected.where(F.col("reason") == P.SEAT_CHECK_FAILED).select(
        F.lit(SEAT_CHECK_VERSION).alias("version"), "seq", "reason")

    refused = "rows_refused"
    counts = counted({
        (1, "rows_accepted"): promotions, (1, refused): rejected, (2, "rows_accepted"): customers,
        (3, "rows_accepted"): flights.where(F.coalesce(F.expr(SEAT_CHECK.sql), F.lit(True))), (3, refused): full,
        (3, "calls_refused"): calls}, "version", ["rows_accepted", refused, "calls_refused"])
    versions = env.spark.createDataFrame([version[:2] for version in VERSIONS], "version int, description string")
    applicable = (F.col("version") != SEAT_CHECK_VERSION) | (F.col(refused) == 0)
    rows = rejected.select(F.lit(1).alias("version"), F.lit("promotion").alias("table_name"),
                           F.col("promotion_id").alias("row_id"), "reason").unionByName(
        full.select(F.lit(SEAT_CHECK_VERSION).alias("version"), F.lit("flight").alias("table_name"),
                    F.col("flight_id").alias("row_id"), F.lit(f"check:{SEAT_CHECK.name}").alias("reason")))
    summary = F.broadcast(versions).join(counts, "version").select(
        "version", "description", "rows_accepted", refused, "calls_refused", applicable.alias("applicable"))
    return Preview(summary, rows, calls)
