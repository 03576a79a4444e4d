"""Row-level comparison of table versions: drift, change summaries and undo."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.integrity import union_all
from skyledger.operators.ranking import broadcast_if_small


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def table_drift(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """One row per key whose rows differ: 'added', 'removed' or 'changed', with both row images.

    Columns compare null-safely (null equals null); identical rows give no
    output.  Both sides must carry unique keys.
    """
    cols = expected.columns
    e = expected.select(F.col(key).alias("_k"), F.struct(*cols).alias("before"))
    a = actual.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("after"))
    j = e.join(a, "_k", "full_outer")
    same = reduce(lambda x, y: x & y, [_same(F.col(f"before.{c}"), F.col(f"after.{c}")) for c in cols])
    change = (F.when(F.col("before").isNull(), F.lit("added"))
              .when(F.col("after").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.col("_k").alias(key), "change", "before", "after"))


def undo_changes(after: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Restore the table a drift was recorded against: before-images replace or re-add rows."""
    kept = after.join(diff.select(key), key, "left_anti")
    restored = diff.where(F.col("before").isNotNull()).select("before.*")
    return kept.unionByName(restored.select(*after.columns))


# Buckets of keys whose checksums are compared; one small row each, whatever the size of the table.
KEY_BUCKETS = 1 << 20


def in_changed_buckets(before: DataFrame, after: DataFrame, buckets: int = KEY_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The rows of both versions whose bucket of keys (first column) holds a difference.

    A bucket's checksum is its number of rows and the sums of both halves of
    their 64-bit hashes, the older version counted negative, so equal buckets
    come to zero.  Only these sums are shuffled; the rows of equal buckets stay
    where they are.
    """
    columns = before.columns
    bucket = F.pmod(F.xxhash64(columns[0]), F.lit(buckets)).alias("_bucket")
    # Hashing skips nulls, so which columns are null is hashed as well.
    hashed = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(bucket, hashed.alias("_hash"), F.lit(sign).cast("long").alias("_sign"))

    high, low = F.shiftrightunsigned("_hash", 32), F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))
    sums = signed(before, -1).unionByName(signed(after, 1)).groupBy("_bucket").agg(
        F.sum("_sign").alias("_rows"), F.sum(F.col("_sign") * high).alias("_high"),
        F.sum(F.col("_sign") * low).alias("_low"))
    changed = broadcast_if_small(sums.where("_rows != 0 or _high != 0 or _low != 0").select("_bucket"))
    return tuple(df.select(*columns, bucket).join(changed, "_bucket", "left_semi").select(*columns)
                 for df in (before, after))


def change_counts(before: DataFrame, after: DataFrame, table_name: str) -> DataFrame:
    """Rows added, removed and changed, and changed values per column, of one table.

    Rows match on the first column; identical repeated rows count once.  Rows
    in buckets of equal checksums are left out first; one full outer join and
    one aggregate then compute every count.
    """
    before, after = in_changed_buckets(before, after.select(*before.columns))
    key = before.columns[0]
    cols = [c for c in before.columns if c != key]
    b = before.distinct().select(F.col(key).alias("_k"), F.struct(*before.columns).alias("_b"))
    a = after.distinct().select(F.col(key).alias("_k"), F.struct(*before.columns).alias("_a"))
    j = b.join(a, "_k", "full_outer")
    matched = F.col("_b").isNotNull() & F.col("_a").isNotNull()
    diffs = {c: matched & ~_same(F.col(f"_b.{c}"), F.col(f"_a.{c}")) for c in cols}
    any_diff = reduce(lambda x, y: x | y, diffs.values()) if diffs else F.lit(False)
    counts = j.agg(
        F.count_if(F.col("_b").isNull()).alias("added"),
        F.count_if(F.col("_a").isNull()).alias("removed"),
        F.count_if(any_diff).alias("changed"),
        *[F.count_if(d).alias(f"_c{i}") for i, d in enumerate(diffs.values())])
    rows = [F.struct(F.lit("*").alias("column_name"), F.col("added").alias("rows_added"),
                     F.col("removed").alias("rows_removed"), F.col("changed").alias("rows_changed"))]
    rows += [F.struct(F.lit(c).alias("column_name"), F.lit(0).cast("long").alias("rows_added"),
                      F.lit(0).cast("long").alias("rows_removed"), F.col(f"_c{i}").alias("rows_changed"))
             for i, c in enumerate(cols)]
    return (counts.select(F.explode(F.array(*rows)).alias("r"))
            .where((F.col("r.column_name") == "*") | (F.col("r.rows_changed") > 0))
            .select(F.lit(table_name).alias("table_name"), "r.column_name",
                    F.col("r.rows_added").cast("long").alias("rows_added"),
                    F.col("r.rows_removed").cast("long").alias("rows_removed"),
                    F.col("r.rows_changed").cast("long").alias("rows_changed")))


def change_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """:func:`change_counts` over every table present in both versions."""
    return union_all([change_counts(before[name], after[name], name) for name in before if name in after])
