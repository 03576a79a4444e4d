r"""Tables as text: one line per row, fields between tabs, as database exports write them.

A null is ``\N``.  Backslashes, tabs and line breaks inside a field are written
``\\``, ``\t``, ``\n`` and ``\r``, so a row is always one line and large files can
be split between tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from skyledger.sources.catalog import TableSpec

NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
UNREADABLE = "unreadable"

NO_NUMBER = "not a number"
OUT_OF_RANGE = "number out of range"
NO_DATE = "no such date or time"


def _escaped(value: Column) -> Column:
    value = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for sign, escape in ESCAPES.items():
        value = F.replace(value, F.lit(sign), F.lit(escape))
    return F.coalesce(value, F.lit(NULL))


def _unescaped(field: Column) -> Column:
    """The text of a field.  Between escaped backslashes, every backslash begins another escape."""
    def restore(part: Column) -> Column:
        for sign, escape in ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(sign))
        return part

    parts = F.transform(F.split(field, r"\\\\", -1), restore)
    return F.when(field != NULL, F.array_join(parts, "\\"))


def write_text(rows: DataFrame, path: str) -> None:
    """Write every column as text; ``rows`` holds strings or what casts to them."""
    rows.select(F.concat_ws("\t", *[_escaped(F.col(c).cast("string")) for c in rows.columns])).write.text(path)


def _problem(spec: TableSpec, column: str, text: Column, value: Column) -> Column:
    """Why a text can't be read as the column's type; null if it can."""
    kind = spec.schema[column].dataType
    reason = F.lit(NO_DATE)
    if isinstance(kind, NumericType):
        reason = F.when(text.try_cast("double").isNull(), F.lit(NO_NUMBER)).otherwise(F.lit(OUT_OF_RANGE))
    return F.when(text.isNotNull() & value.isNull(), F.struct(
        F.lit(column).alias("column_name"), text.alias("text"), reason.alias("reason")))


def read_text(spark: SparkSession, path: str, spec: TableSpec, formats: Mapping[str, str] | None = None) -> DataFrame:
    """The table's columns as far as their text can be read, and ``unreadable``: column_name, text, reason.

    ``formats`` gives the pattern of dates and times by column; others are read
    as Spark casts text.  Numbers are rounded half away from zero to the declared
    places.  A null is never unreadable.  A line with too few fields reads null in
    the last columns.
    """
    formats = formats or {}
    fields = F.split("value", "\t", -1)
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(*[_unescaped(F.get(fields, F.lit(i))).alias(c) for i, c in enumerate(spec.column_names)]))

    def typed(column: str) -> Column:
        kind = spec.schema[column].dataType
        if column in formats and isinstance(kind, (DateType, TimestampType)):
            return F.try_to_timestamp(F.col(column), F.lit(formats[column])).cast(kind)
        return F.col(column).try_cast(kind)

    values = {c: typed(c) for c in spec.column_names}
    problems = F.array_compact(F.array(*[_problem(spec, c, F.col(c), value) for c, value in values.items()]))
    return lines.select(*[value.alias(c) for c, value in values.items()], problems.alias(UNREADABLE))


def split_readable(loaded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fully readable rows in declared types, and the others with what could not be read."""
    return loaded.where(F.size(UNREADABLE) == 0).drop(UNREADABLE), loaded.where(F.size(UNREADABLE) > 0)
