"""Generic appends and rewrites that enforce a table's declared rules.

``insert_rows`` is ``INSERT INTO table (columns) ...``: omitted columns get
their defaults (an explicit null stays null), ids are generated, and every
declared rule is checked; bad rows are refused with a reason instead of
failing the batch.  ``update_rows`` is ``UPDATE table SET ... WHERE ...``
with the same rules applied to the new values; a row whose new values break
a rule keeps its old values.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from skyledger.functions.text import exceeds_limit, fit_to_limit
from skyledger.operators.ranking import broadcast_if_small, seq_position
from skyledger.sources.catalog import NOW_SQL, TableSpec

ACCEPTED = "accepted"


def _expr(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _default(sql: str, now: datetime) -> Column:
    return F.lit(now).cast("timestamp") if sql == NOW_SQL else F.expr(sql)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or 'accepted'."""
    out = F.lit(ACCEPTED)
    for failed, reason in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _value_checks(spec: TableSpec, columns: set[str], missing_parent: Mapping[str, Column]) -> list:
    """Rule checks on the candidate values of ``columns``, in the order they are reported.

    Candidate values must sit under the columns' own names (before casting
    to the declared types), so that check expressions read them.
    """
    checks = []
    for c, t in spec.columns[1:]:
        if c in columns and isinstance(spec.schema[c].dataType, (DecimalType, IntegralType)):
            checks.append((F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), f"numeric_range:{c}"))
    for c in spec.required:
        if c in columns:
            checks.append((F.col(c).isNull(), f"not_null:{c}"))
    for c, n in spec.lengths:
        if c in columns:
            checks.append((exceeds_limit(F.col(c).cast("string"), n), f"length:{c}"))
    for check in spec.checks:
        if check.column in columns:
            checks.append((~F.coalesce(F.expr(check.sql), F.lit(True)), f"check:{check.name}"))
    for fk in spec.foreign_keys:
        if fk.column in columns:
            checks.append((missing_parent[fk.column], f"foreign_key:{fk.column}"))
    return checks


def _fit(spec: TableSpec, column: str, value: Column) -> Column:
    t = spec.type_of(column)
    limit = dict(spec.lengths).get(column)
    if limit is not None:
        value = fit_to_limit(value.cast("string"), limit)
    return value.try_cast(t) if not isinstance(spec.schema[column].dataType, StringType) else value


def _missing_parent(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``df`` with ``_miss_<column>``: true when a non-null value names no parent row."""
    called = df.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("_ref")).distinct()
    present = parent.select(F.col(parent_column).cast("long").alias("_ref")).join(
        broadcast_if_small(called), "_ref", "left_semi").withColumn(f"_has_{column}", F.lit(True))
    out = df.join(broadcast_if_small(present), F.col(column).cast("long") == F.col("_ref"), "left").drop("_ref")
    return out.withColumn(f"_miss_{column}", F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()) \
              .drop(f"_has_{column}")


def insert_rows(spec: TableSpec, existing: DataFrame, rows: DataFrame, parents: Mapping[str, DataFrame],
                now: datetime, order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Append caller ``rows`` to a table; returns (accepted rows as stored, rejected (seq, reason)).

    ``rows`` holds some of the table's columns plus the unique ordering
    column ``order``; the key is generated (the largest existing key plus
    the row's rank among accepted rows), so callers may not supply it.
    Unique columns must not clash with existing rows; among new rows with
    the same value the lowest ``order`` wins.
    """
    if spec.key in rows.columns:
        raise ValueError(f"{spec.name}.{spec.key} is generated; leave it out of the inserted rows")
    unknown = set(rows.columns) - set(spec.column_names) - {order}
    if unknown:
        raise ValueError(f"{spec.name} has no columns {sorted(unknown)}")
    defaults = dict(spec.defaults)
    filled = rows.select(order, *[
        F.col(c) if c in rows.columns else (_default(defaults[c], now) if c in defaults else F.lit(None).cast(t))
        .alias(c) for c, t in spec.columns[1:]])
    for fk in spec.foreign_keys:
        filled = _missing_parent(filled, fk.column, parents[fk.parent], fk.parent_column)
    flags = {fk.column: F.col(f"_miss_{fk.column}") for fk in spec.foreign_keys}
    judged = filled.withColumn("outcome", _first_failure(_value_checks(spec, set(spec.column_names[1:]), flags)))
    for c in spec.unique:
        fitted = _fit(spec, c, F.col(c))
        taken = broadcast_if_small(existing.where(F.col(c).isNotNull()).select(F.col(c).alias("_v")).distinct()
                                   .withColumn("_taken", F.lit(True)))
        judged = judged.withColumn("_v", fitted).join(taken, "_v", "left")
        winners = (judged.where((F.col("outcome") == ACCEPTED) & F.col("_v").isNotNull() & F.col("_taken").isNull())
                   .groupBy("_v").agg(F.min(order).alias("_winner")))
        judged = judged.join(broadcast_if_small(winners), "_v", "left")
        lost = F.col("_v").isNotNull() & (F.col("_taken").isNotNull() | (F.col(order) != F.col("_winner")))
        judged = (judged.withColumn("outcome", F.when((F.col("outcome") == ACCEPTED) & lost, F.lit(f"unique:{c}"))
                                    .otherwise(F.col("outcome")))
                  .drop("_v", "_taken", "_winner"))
    accepted = seq_position(judged.where(F.col("outcome") == ACCEPTED).withColumnRenamed(order, "seq"),
                            out="_rank")
    top = existing.select(F.coalesce(F.max(spec.key), F.lit(0)).cast("long")).scalar()
    stored = accepted.select((top + F.col("_rank")).alias(spec.key),
                             *[_fit(spec, c, F.col(c)).alias(c) for c in spec.column_names[1:]])
    rejected = judged.where(F.col("outcome") != ACCEPTED).select(F.col(order).alias("seq"),
                                                                   F.col("outcome").alias("reason"))
    return stored, rejected


def update_rows(spec: TableSpec, table: DataFrame, where: Column | str, assignments: Mapping[str, Column | str],
                parents: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Rewrite the rows matching ``where``; returns (the whole table afterwards, rejected (key, reason)).

    New values are checked against the table's rules (types, required
    columns, lengths, checks, references, unique values); a row that would
    break one keeps its old values and is reported.  A unique value that
    another row holds before the update can't be taken, even if that row gives
    it up in the same update.  No match is not an error.
    """
    if spec.key in assignments:
        raise ValueError(f"{spec.name}.{spec.key} is generated and cannot be updated")
    hit = F.coalesce(_expr(where), F.lit(False))
    staged = table.withColumn("_hit", hit)
    staged = staged.withColumns({f"_new_{c}": F.when(F.col("_hit"), _expr(v)) for c, v in assignments.items()})
    # Candidate values under the columns' own names; the old values are kept aside.
    staged = staged.select(
        "_hit", *[F.col(c).alias(f"_old_{c}") for c in assignments],
        *[(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
          for c in spec.column_names])
    for fk in spec.foreign_keys:
        if fk.column in assignments:
            staged = _missing_parent(staged, fk.column, parents[fk.parent], fk.parent_column)
    flags = {fk.column: F.col(f"_miss_{fk.column}") for fk in spec.foreign_keys if fk.column in assignments}
    staged = staged.withColumn("outcome", F.when(F.col("_hit"),
                                                 _first_failure(_value_checks(spec, set(assignments), flags))))
    for c in spec.unique:
        if c not in assignments:
            continue
        # A new value may equal neither another row's new value nor one that another row held
        # before: whichever rows are refused in the end, no value is then held twice.
        new = F.when(F.col("outcome") == ACCEPTED, _fit(spec, c, F.col(c)))
        staged = staged.withColumn("_v", new)
        values = staged.select(F.explode(F.array(
            F.struct(F.col(f"_old_{c}").alias("_v"), F.lit(1).alias("before"), F.lit(0).alias("after")),
            F.struct(F.col("_v"), F.lit(0).alias("before"), F.lit(1).alias("after")))).alias("x")).select("x.*")
        contested = broadcast_if_small(
            values.where(F.col("_v").isNotNull()).groupBy("_v")
            .agg(F.sum("before").alias("_before"), F.sum("after").alias("_after"))
            .where("_after > 1 or (_after = 1 and _before > 0)"))
        own = F.coalesce((F.col(f"_old_{c}") == F.col("_v")).cast("int"), F.lit(0))
        clash = (F.col("_after") > 1) | (F.col("_before") > own)
        staged = (staged.join(contested, "_v", "left")
                  .withColumn("outcome", F.when((F.col("outcome") == ACCEPTED) & F.coalesce(clash, F.lit(False)),
                                                F.lit(f"unique:{c}")).otherwise(F.col("outcome")))
                  .drop("_v", "_before", "_after"))
    ok = F.col("outcome") == ACCEPTED
    result = staged.select(*[
        (F.when(ok, _fit(spec, c, F.col(c))).otherwise(F.col(f"_old_{c}")) if c in assignments else F.col(c)).alias(c)
        for c in spec.column_names])
    rejected = staged.where(F.col("_hit") & ~ok).select(F.col(spec.key).alias("row_id"),
                                                        F.col("outcome").alias("reason"))
    return result, rejected
