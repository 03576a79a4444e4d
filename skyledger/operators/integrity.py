"""Integrity rules of the booking tables as distributed checks.

Parquet enforces no keys, references or checks, so each rule is an operator
that returns the rows breaking it.  Every check reads a table once with the
columns it needs (filters reach the parquet scan where they can) and never
shuffles the whole table:

* key and unique-value checks aggregate the key column with map-side partial
  aggregation and keep only repeated values;
* reference checks first reduce the child column to its distinct values, so a
  parent referenced by a third of all rows is one row before any shuffle, and
  only the (usually tiny) set of missing values is joined back to the rows.

The ``*_violations`` functions keep repeated rows (for counting); the
``check_*`` functions return one row per violating row id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import exceeds_limit
from skyledger.operators.ranking import broadcast_if_small
from skyledger.sources.catalog import TableSpec


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _row_id(spec: TableSpec) -> Column:
    return F.col(spec.key).cast("long").alias("row_id")


# ----------------------------------------------------------------------------- not null

def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, column_name, row_id) for every required column left null, repeats kept."""
    if not spec.required:
        return None
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))
    return (df.where(_any([F.col(c).isNull() for c in spec.required]))
            .select(F.lit(spec.name).alias("table_name"), F.explode(nulls).alias("column_name"), _row_id(spec)))


def check_not_null(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    parts = [v for name, spec in specs.items() if (v := not_null_violations(tables[name], spec)) is not None]
    return union_all(parts).distinct()


# ----------------------------------------------------------------------------- primary key

def repeated_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(key_value, row_count) for keys that are null or carried by more than one row."""
    return (df.groupBy(F.col(spec.key).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1)))


def check_primary_key(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    return union_all([
        repeated_keys(tables[name], spec).select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, spec in specs.items()])


# ----------------------------------------------------------------------------- unique

def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """(value, row_count) for non-null values of ``column`` carried by more than one row."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def unique_violations(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """One row per repeated value with its row count and the sorted ids of its rows."""
    repeated = broadcast_if_small(repeated_values(df, column).select("value"), reuse=True)
    rows = df.select(F.col(column).alias("value"), F.col(spec.key).cast("long").alias("row_id"))
    return (rows.join(repeated, "value", "left_semi")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("row_id")).alias("row_ids"))
            .select(F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "row_count", "row_ids"))


def check_unique(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    return union_all([unique_violations(tables[name], spec, column)
                      for name, spec in specs.items() for column in spec.unique])


# ----------------------------------------------------------------------------- foreign key

def missing_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(missing_id, row_count): non-null values of ``child.column`` absent from the parent key.

    The child column is reduced to distinct values before the anti join, so
    the heaviest referenced parent costs one row.
    """
    refs = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("long").alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_column).cast("long").alias("missing_id"))
    return refs.join(keys, "missing_id", "left_anti")


def foreign_key_violations(tables: Mapping[str, DataFrame], spec: TableSpec) -> list[DataFrame]:
    out = []
    for fk in spec.foreign_keys:
        child = tables[spec.name]
        missing = broadcast_if_small(
            missing_references(child, fk.column, tables[fk.parent], fk.parent_column).select("missing_id"),
            reuse=True)
        rows = child.select(_row_id(spec), F.col(fk.column).cast("long").alias("missing_id"))
        out.append(rows.join(missing, "missing_id", "left_semi")
                   .select(F.lit(spec.name).alias("table_name"), F.lit(fk.column).alias("column_name"),
                           "row_id", "missing_id"))
    return out


def check_foreign_key(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    parts = [v for spec in specs.values() for v in foreign_key_violations(tables, spec)]
    return union_all(parts).distinct()


# ----------------------------------------------------------------------------- checks

def check_failures(df: DataFrame, spec: TableSpec) -> list[DataFrame]:
    """Rows whose check evaluates to FALSE (NULL passes), with the checked value."""
    return [df.where(~F.coalesce(F.expr(check.sql), F.lit(True)))
            .select(F.lit(spec.name).alias("table_name"), F.lit(check.name).alias("check_name"), _row_id(spec),
                    F.col(check.column).cast("decimal(12,2)").alias("value"))
            for check in spec.checks]


def check_predicate(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    return union_all([v for name, spec in specs.items() for v in check_failures(tables[name], spec)]).distinct()


# ----------------------------------------------------------------------------- lengths

def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, column_name, row_id, length) for values over their character limit, repeats kept."""
    if not spec.lengths:
        return None
    too_long = F.array_compact(F.array(*[
        F.when(exceeds_limit(c, n), F.struct(F.lit(c).alias("column_name"),
                                             F.char_length(F.col(c)).cast("int").alias("length")))
        for c, n in spec.lengths]))
    return (df.where(_any([exceeds_limit(c, n) for c, n in spec.lengths]))
            .select(_row_id(spec), F.explode(too_long).alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "v.column_name", "row_id", "v.length"))


def check_length(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    parts = [v for name, spec in specs.items() if (v := length_violations(tables[name], spec)) is not None]
    return union_all(parts).distinct()


# ----------------------------------------------------------------------------- audit

def _row_rule_counts(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """Not-null, check and length violations of one table, counted in a single scan."""
    rules = ([("not_null", c, F.col(c).isNull()) for c in spec.required]
             + [("check", chk.column, ~F.coalesce(F.expr(chk.sql), F.lit(True))) for chk in spec.checks]
             + [("length", c, exceeds_limit(c, n)) for c, n in spec.lengths])
    if not rules:
        return None
    counts = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)])
    cells = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                               F.col(f"_r{i}").alias("violations"))
                      for i, (rule, column, _) in enumerate(rules)])
    return (counts.select(F.explode(cells).alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "v.rule", "v.column_name", "v.violations"))


def integrity_audit(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Violations per (table, rule, column) over all declared rules; repeated rows each count.

    Built from aggregates only: row-local rules are conditional counts of
    one scan per table, key and value repeats sum their row counts, missing
    references sum the per-value counts of the child column.
    """
    parts: list[DataFrame] = []
    for name, spec in specs.items():
        df = tables[name]
        local = _row_rule_counts(df, spec)
        if local is not None:
            parts.append(local)
        parts.append(repeated_keys(df, spec).agg(F.sum("row_count").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                             F.lit(spec.key).alias("column_name"), "violations"))
        for column in spec.unique:
            parts.append(repeated_values(df, column).agg(F.sum("row_count").alias("violations"))
                         .select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                                 F.lit(column).alias("column_name"), "violations"))
        for fk in spec.foreign_keys:
            parts.append(missing_references(df, fk.column, tables[fk.parent], fk.parent_column)
                         .agg(F.sum("row_count").alias("violations"))
                         .select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                 F.lit(fk.column).alias("column_name"), "violations"))
    return (union_all(parts)
            .where(F.col("violations") > 0)
            .select("table_name", "rule", "column_name", F.col("violations").cast("long").alias("violations")))


# ----------------------------------------------------------------------------- row flags

BROKEN = "broken_rules"


def flag_broken_rows(tables: Mapping[str, DataFrame], spec: TableSpec, df: DataFrame | None = None,
                     repeated: DataFrame | None = None) -> DataFrame:
    """``df`` (default: the table itself) with ``broken_rules``: array<struct<rule, column_name>>.

    Key and unique repeats are judged within ``df``; references against the
    parent tables in ``tables``.  Repeated and missing value sets are joined
    back with a size-checked broadcast.  ``repeated`` may give the non-null
    keys repeated in ``df`` when they are already known.
    """
    df = tables[spec.name] if df is None else df
    flags: list[Column] = []
    out = df
    for c in spec.required:
        flags.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"))))
    if repeated is None:
        repeated = repeated_keys(df, spec).where(F.col("key_value").isNotNull()).select("key_value")
    dup_keys = broadcast_if_small(repeated.select(F.col(repeated.columns[0]).cast("long").alias("_pk"),
                                                  F.lit(True).alias("_pk_dup")), reuse=True)
    out = out.join(dup_keys, F.col(spec.key).cast("long") == F.col("_pk"), "left").drop("_pk")
    flags.append(F.when(F.col(spec.key).isNull() | F.col("_pk_dup").isNotNull(),
                        F.struct(F.lit("primary_key").alias("rule"), F.lit(spec.key).alias("column_name"))))
    drop = ["_pk_dup"]
    for i, column in enumerate(spec.unique):
        rep = broadcast_if_small(repeated_values(df, column)
                                 .select(F.col("value").alias(f"_u{i}"), F.lit(True).alias(f"_u{i}_dup")), reuse=True)
        out = out.join(rep, F.col(column) == F.col(f"_u{i}"), "left").drop(f"_u{i}")
        flags.append(F.when(F.col(f"_u{i}_dup").isNotNull(),
                            F.struct(F.lit("unique").alias("rule"), F.lit(column).alias("column_name"))))
        drop.append(f"_u{i}_dup")
    for i, fk in enumerate(spec.foreign_keys):
        miss = broadcast_if_small(missing_references(df, fk.column, tables[fk.parent], fk.parent_column)
                                  .select(F.col("missing_id").alias(f"_f{i}"), F.lit(True).alias(f"_f{i}_miss")),
                                  reuse=True)
        out = out.join(miss, F.col(fk.column).cast("long") == F.col(f"_f{i}"), "left").drop(f"_f{i}")
        flags.append(F.when(F.col(f"_f{i}_miss").isNotNull(),
                            F.struct(F.lit("foreign_key").alias("rule"), F.lit(fk.column).alias("column_name"))))
        drop.append(f"_f{i}_miss")
    for check in spec.checks:
        flags.append(F.when(~F.coalesce(F.expr(check.sql), F.lit(True)),
                            F.struct(F.lit("check").alias("rule"), F.lit(check.column).alias("column_name"))))
    for c, n in spec.lengths:
        flags.append(F.when(exceeds_limit(c, n),
                            F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column_name"))))
    return out.withColumn(BROKEN, F.array_compact(F.array(*flags))).drop(*drop)


# ----------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the checks over tables registered under their own
# names, used by the tests as an independent statement of each result.

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT table_name, column_name, row_id FROM (
  SELECT 'booking_customer' AS table_name, c AS column_name, customer_id AS row_id FROM booking_customer,
    LATERAL (SELECT unnest([CASE WHEN first_name IS NULL THEN 'first_name' END,
                            CASE WHEN last_name IS NULL THEN 'last_name' END,
                            CASE WHEN email IS NULL THEN 'email' END]) AS c)
  UNION ALL
  SELECT 'flight', c, flight_id FROM flight,
    LATERAL (SELECT unnest([CASE WHEN airline IS NULL THEN 'airline' END,
                            CASE WHEN departure_city IS NULL THEN 'departure_city' END,
                            CASE WHEN arrival_city IS NULL THEN 'arrival_city' END,
                            CASE WHEN departure_time IS NULL THEN 'departure_time' END,
                            CASE WHEN arrival_time IS NULL THEN 'arrival_time' END,
                            CASE WHEN price IS NULL THEN 'price' END,
                            CASE WHEN available_seats IS NULL THEN 'available_seats' END]) AS c)
  UNION ALL
  SELECT 'flight_route', c, routeid FROM flight_route,
    LATERAL (SELECT unnest([CASE WHEN departure_city IS NULL THEN 'departure_city' END,
                            CASE WHEN arrival_city IS NULL THEN 'arrival_city' END,
                            CASE WHEN distance IS NULL THEN 'distance' END]) AS c)
  UNION ALL
  SELECT 'loyalty_program', 'program_name', program_id FROM loyalty_program WHERE program_name IS NULL
  UNION ALL
  SELECT 'promotion', c, promotion_id FROM promotion,
    LATERAL (SELECT unnest([CASE WHEN name IS NULL THEN 'name' END,
                            CASE WHEN start_date IS NULL THEN 'start_date' END,
                            CASE WHEN end_date IS NULL THEN 'end_date' END]) AS c)
  UNION ALL
  SELECT 'discount_code', 'code', discount_id FROM discount_code WHERE code IS NULL
) WHERE column_name IS NOT NULL
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT table_name, key_value, row_count FROM (
  SELECT 'booking_customer' AS table_name, customer_id AS key_value, count(*) AS row_count FROM booking_customer GROUP BY 2
  UNION ALL SELECT 'flight', flight_id, count(*) FROM flight GROUP BY 2
  UNION ALL SELECT 'flight_route', routeid, count(*) FROM flight_route GROUP BY 2
  UNION ALL SELECT 'loyalty_program', program_id, count(*) FROM loyalty_program GROUP BY 2
  UNION ALL SELECT 'promotion', promotion_id, count(*) FROM promotion GROUP BY 2
  UNION ALL SELECT 'discount_code', discount_id, count(*) FROM discount_code GROUP BY 2
  UNION ALL SELECT 'booking_order', order_id, count(*) FROM booking_order GROUP BY 2
  UNION ALL SELECT 'order_audit_log', audit_id, count(*) FROM order_audit_log GROUP BY 2
  UNION ALL SELECT 'maintenance_log', log_id, count(*) FROM maintenance_log GROUP BY 2
  UNION ALL SELECT 'customer_feedback', feedback_id, count(*) FROM customer_feedback GROUP BY 2
  UNION ALL SELECT 'procedure_call', seq, count(*) FROM procedure_call GROUP BY 2
) WHERE key_value IS NULL OR row_count > 1
"""

CHECK_UNIQUE_SQL = """
SELECT 'booking_customer' AS table_name, 'email' AS column_name, email AS value, count(*) AS row_count,
       list_sort(list(customer_id)) AS row_ids
FROM booking_customer WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'discount_code', 'code', code, count(*), list_sort(list(discount_id))
FROM discount_code WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'booking_order' AS table_name, 'customer_id' AS column_name, order_id AS row_id, customer_id AS missing_id
  FROM booking_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM booking_customer WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'booking_order', 'flight_id', order_id, flight_id
  FROM booking_order WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flight WHERE flight_id IS NOT NULL)
  UNION ALL
  SELECT 'customer_feedback', 'customer_id', feedback_id, customer_id
  FROM customer_feedback WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM booking_customer WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'maintenance_log', 'flight_id', log_id, flight_id
  FROM maintenance_log WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flight WHERE flight_id IS NOT NULL)
  UNION ALL
  SELECT 'order_audit_log', 'order_id', audit_id, order_id
  FROM order_audit_log WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM booking_order WHERE order_id IS NOT NULL)
)
"""

CHECK_PREDICATE_SQL = """
SELECT 'customer_feedback' AS table_name, 'rating_range' AS check_name, feedback_id AS row_id,
       CAST(rating AS DECIMAL(12,2)) AS value
FROM customer_feedback WHERE NOT (rating BETWEEN 1 AND 5)
UNION ALL
SELECT 'discount_code', 'percentage_range', discount_id, CAST(discount_percentage AS DECIMAL(12,2))
FROM discount_code WHERE NOT (discount_percentage BETWEEN 0 AND 100)
"""


def _length_sql(table: str, key: str, limits: list[tuple[str, int]]) -> str:
    return "\n  UNION ALL\n".join(
        f"  SELECT '{table}' AS table_name, '{c}' AS column_name, {key} AS row_id, length({c})::INTEGER AS length "
        f"FROM {table} WHERE length(rtrim({c}, ' ')) > {n}"
        for c, n in limits)


CHECK_LENGTH_SQL = "SELECT DISTINCT * FROM (\n" + "\n  UNION ALL\n".join([
    _length_sql("booking_customer", "customer_id",
                [("first_name", 50), ("last_name", 50), ("email", 100), ("phone", 20), ("address", 200)]),
    _length_sql("flight", "flight_id", [("airline", 50), ("departure_city", 50), ("arrival_city", 50)]),
    _length_sql("flight_route", "routeid", [("departure_city", 50), ("arrival_city", 50)]),
    _length_sql("loyalty_program", "program_id", [("program_name", 50)]),
    _length_sql("promotion", "promotion_id", [("name", 50)]),
    _length_sql("discount_code", "discount_id", [("code", 20)]),
    _length_sql("booking_order", "order_id", [("status", 20)]),
    _length_sql("order_audit_log", "audit_id", [("change_description", 500)]),
    _length_sql("maintenance_log", "log_id", [("description", 500), ("maintenance_status", 20)]),
    _length_sql("customer_feedback", "feedback_id", [("comments", 500)]),
]) + "\n)"
