"""Load raw booking exports into clean typed tables, quarantining rows that break rules.

1. Every file is checked against its declared columns and types before
   anything is written; one mismatch fails the whole load.
2. Rows identical in every column (redeliveries) collapse to one.
3. Each remaining row is judged by every rule of the integrity audit:
   repeated keys and unique values within the collapsed table (every row
   sharing the value goes), references against the parent keys as read.
4. On request, rows that refer to a quarantined row are quarantined as well,
   and so on along the references.
5. Accepted rows are written per table in declared types; quarantined rows
   go to ``<table>_quarantine`` with the rules they break.

All tables of one load are committed together as a version under the
output folder (see :mod:`skyledger.sources.versions`); a rerun on the same
input commits a new version with the same tables and leaves earlier
versions in place.
"""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.calls import collapse_copies_with_repeats
from skyledger.operators.evolution import widen
from skyledger.operators.integrity import BROKEN, flag_broken_rows, union_all
from skyledger.operators.ranking import broadcast_if_small
from skyledger.session import side_by_side
from skyledger.sources.catalog import BOOKING_TABLES, TableSpec
from skyledger.sources.tables import check_destination, check_part_files, read_table, table_path
from skyledger.sources.versions import TableVersions


def read_raw(spark: SparkSession, source_root: str, names: list[str]) -> dict[str, DataFrame]:
    """The raw tables; every part file's schema is checked first."""
    for name in names:
        check_part_files(spark, source_root, name)
    return {name: read_table(spark, source_root, name) for name in names}


def judge(raw: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], follow: bool = False) -> dict[str, DataFrame]:
    """Each table with repeats collapsed and ``broken_rules`` for every row.

    With ``follow``, a reference to a quarantined row breaks the reference's
    rule too.  Parents are judged before their children, so that one pass
    reaches the rows that refer to them through any number of tables.  Tables
    that don't wait for each other are judged side by side.
    """
    order = TopologicalSorter({name: {fk.parent for fk in spec.foreign_keys} for name, spec in specs.items()})
    judged: dict[str, DataFrame] = {}

    def judge_table(name: str) -> DataFrame:
        spec = specs[name]
        collapsed, repeated = collapse_copies_with_repeats(raw[name], spec.key)
        flagged = flag_broken_rows(raw, spec, collapsed, repeated)
        for fk in spec.foreign_keys if follow else []:
            gone = (judged[fk.parent].where((F.size(BROKEN) > 0) & F.col(fk.parent_column).isNotNull())
                    .select(F.col(fk.parent_column).cast("long").alias("_gone")).distinct())
            flagged = (flagged.join(broadcast_if_small(gone), F.col(fk.column).cast("long") == F.col("_gone"), "left")
                       .withColumn(BROKEN, F.when(F.col("_gone").isNotNull(), F.array_append(BROKEN, F.struct(
                           F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column_name"))))
                           .otherwise(F.col(BROKEN)))
                       .drop("_gone"))
        return flagged

    order.prepare()
    while order.is_active():
        ready = order.get_ready()
        judged.update(zip(ready, side_by_side(raw[ready[0]].sparkSession, judge_table, ready)))
        order.done(*ready)
    return judged


def load_outputs(judged: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> dict[str, DataFrame]:
    """The clean tables in declared types, and a quarantine for each: table, broken rules, row."""
    outputs = {}
    for name, flagged in judged.items():
        outputs[name] = widen(flagged.where(F.size(BROKEN) == 0), specs[name])
        outputs[f"{name}_quarantine"] = flagged.where(F.size(BROKEN) > 0).select(
            F.lit(name).alias("table_name"), BROKEN, F.struct(*[c for c in flagged.columns if c != BROKEN]).alias("row"))
    return outputs


def row_counts(frames: Mapping[tuple, DataFrame], names: list[str]) -> DataFrame:
    """The number of rows of each frame beside its key's values, as columns ``names``; one job for all."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(*[F.lit(value).alias(name) for name, value in zip(names, key)], "row_count")
                      for key, df in frames.items()])


def counted(frames: Mapping[tuple, DataFrame], key: str, columns: list[str]) -> DataFrame:
    """The numbers of rows of ``frames``, by (key value, column), as one row per key value; 0 where none is given."""
    counts = row_counts(frames, [key, "_column"])
    return counts.groupBy(key).agg(*[
        F.coalesce(F.sum(F.when(F.col("_column") == column, F.col("row_count"))), F.lit(0)).alias(column)
        for column in columns])


def ingest_booking_tables(spark: SparkSession, source_root: str, out_root: str,
                          names: list[str] | None = None) -> DataFrame:
    """Run the load; one row per table: rows_read, rows_written, rows_quarantined."""
    names = names or list(BOOKING_TABLES)
    raw = read_raw(spark, source_root, names)
    sources = [table_path(source_root, name) for name in names]
    check_destination(out_root, sources)
    specs = {name: BOOKING_TABLES[name] for name in names}
    store = TableVersions(spark, out_root)
    state = store.commit(load_outputs(judge(raw, specs), specs), {"loaded_from": source_root}, sources=sources,
                         carry=False)
    return counted({(name, column): df for name in names for column, df in (
        ("rows_read", raw[name]), ("rows_written", store.read(name, state)),
        ("rows_quarantined", store.read(f"{name}_quarantine", state)))},
        "table_name", ["rows_read", "rows_written", "rows_quarantined"])


def loaded_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """Clean tables (and quarantines) of the last committed load."""
    store = TableVersions(spark, out_root)
    state = store.latest()
    return {name: store.read(name, state) for name in state["tables"]}
