"""Running totals and positions that stay parallel on hot keys.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  When one key can hold a third of all rows that task becomes the whole
job.  The helpers here split each key into *slices*: slice columns that grow
with the sort order (for example ``seq`` divided by a width).  Rows are
numbered inside each (key, slice) by a window whose size is bounded by the
slice, slice totals are added up over the small table of slices, and the two
are joined back.  The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize

# Largest number of rows a derived frame may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000

# Default slice width for ``seq``-ordered data: at most this many calls per slice, and one
# slice-table row per this many ``seq`` values.
SEQ_SLICE = 1 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, reuse: bool = True) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The frame is first written to the checkpoint folder, so that the count
    and the join share one computation and the join does not repeat the
    frame's lineage.  Above the bound the (written) frame is returned
    unhinted and the planner falls back to a shuffled join.
    """
    if reuse:
        df = materialize(df)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def _slice_names(slices: Sequence[Column]) -> list[str]:
    return [f"_slice{i}" for i in range(len(slices))]


def grouped_running_total(df: DataFrame, by: Sequence[str], slices: Sequence[Column], order: Sequence[Column],
                          value: Column, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within ``by`` along ``order`` (inclusive).

    ``slices`` must be non-decreasing along ``order`` inside each group and
    the order must be total (unique) inside each group.  Equivalent to
    ``sum(value) over (partition by by order by order rows unbounded preceding)``.
    """
    names = _slice_names(slices)
    sliced = df.withColumns({n: s for n, s in zip(names, slices)}).withColumn("_v", value)
    inside = Window.partitionBy(*by, *names).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    local = sliced.withColumn("_local", F.sum("_v").over(inside))
    totals = sliced.groupBy(*by, *names).agg(F.sum("_v").alias("_slice_total"))
    before = Window.partitionBy(*by).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, *names,
                            F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*by, *names], "inner")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop(*names, "_v", "_local", "_offset"))


def grouped_position(df: DataFrame, by: Sequence[str], slices: Sequence[Column], order: Sequence[Column],
                     out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``by`` along ``order``."""
    return grouped_running_total(df, by, slices, order, F.lit(1).cast("long"), out)


def seq_position(df: DataFrame, seq: str = "seq", out: str = "position", width: int = SEQ_SLICE) -> DataFrame:
    """Global 1-based rank of each row by the unique long column ``seq``."""
    return grouped_position(df, [], [F.floor(F.col(seq) / F.lit(width))], [F.asc(seq)], out)


def seq_last_before(df: DataFrame, by: Sequence[str], columns: dict[str, str], seq: str = "seq",
                    width: int = SEQ_SLICE) -> DataFrame:
    """Add, for each of ``columns`` (name: new name), its last non-null value in earlier rows of ``by``."""
    sliced = df.withColumn("_slice", F.floor(F.col(seq) / F.lit(width)))
    inside = Window.partitionBy(*by, "_slice").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    lasts = sliced.groupBy(*by, "_slice").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(seq))).alias(out) for c, out in columns.items()])
    offsets = lasts.select(*by, "_slice", *[F.last(out, ignorenulls=True).over(before).alias(f"_{out}")
                                            for out in columns.values()])
    local = sliced.withColumns({out: F.last(c, ignorenulls=True).over(inside) for c, out in columns.items()})
    return (local.join(offsets, [*by, "_slice"], "inner")
            .withColumns({out: F.coalesce(out, f"_{out}") for out in columns.values()})
            .drop("_slice", *[f"_{out}" for out in columns.values()]))


def seq_running_total(df: DataFrame, by: Sequence[str], value: Column, out: str, seq: str = "seq",
                      width: int = SEQ_SLICE) -> DataFrame:
    """Running sum of ``value`` per ``by`` in ``seq`` order, sliced by ``seq`` ranges."""
    return grouped_running_total(df, by, [F.floor(F.col(seq) / F.lit(width))], [F.asc(seq)], value, out)
