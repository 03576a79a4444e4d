"""Typed reads of booking tables and writes that never clobber their inputs.

A table ``name`` under an environment root lives at ``<root>/<name>.parquet``
(a single file or a folder of part files; Spark reads both the same way).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.catalog import BOOKING_TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared table."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path pattern for streaming a table.

    A stream source must name a folder or a pattern, so the table's file (or
    folder) is matched by a one-character class.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def schema_problems(df: DataFrame, spec: TableSpec) -> list[str]:
    """Differences between a frame's columns and the declared ones (nullability ignored)."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = {c: spec.schema[c].dataType.simpleString() for c in spec.column_names}
    problems = []
    for column, type_ in declared.items():
        if column not in actual:
            problems.append(f"{spec.name}.{column}: missing")
        elif actual[column] != type_:
            problems.append(f"{spec.name}.{column}: {actual[column]} instead of {type_}")
    for column in actual:
        if column not in declared:
            problems.append(f"{spec.name}.{column}: not declared")
    return problems


def read_table(spark: SparkSession, root: str, name: str, spec: TableSpec | None = None,
               validate: bool = True, paths: list[str] | None = None) -> DataFrame:
    """Read one table in its declared column order, checking names and types first.

    With a ``spec`` that a schema change has widened, files written before the
    change read null in the new columns.  ``paths`` says where the table lies
    if not under its own name in ``root``.
    """
    paths = paths or [table_path(root, name)]
    added = [] if spec is None else [c for c in spec.column_names if c not in BOOKING_TABLES.get(name, spec).column_names]
    spec = spec or BOOKING_TABLES[name]
    df = spark.read.parquet(*paths)
    if validate:
        problems = [p for p in schema_problems(df, spec) if p not in {f"{spec.name}.{c}: missing" for c in added}]
        if problems:
            raise SchemaMismatch("; ".join(problems))
    if added:
        df = spark.read.schema(spec.schema).parquet(*paths)
    return df.select(*spec.column_names)


def check_part_files(spark: SparkSession, root: str, name: str) -> None:
    """Refuse a table of which any part file differs from the declared columns and types.

    Spark takes a folder's schema from one of its files, so the others are
    looked at one by one; only their footers are read.
    """
    parts = spark.read.parquet(table_path(root, name)).inputFiles()
    for part in parts if len(parts) > 1 else []:
        problems = schema_problems(spark.read.parquet(part), BOOKING_TABLES[name])
        if problems:
            raise SchemaMismatch(f"{part}: {'; '.join(problems)}")


def _norm(path: str) -> str:
    path = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path


def check_destination(destination: str, sources: Iterable[str]) -> None:
    """Refuse a destination that is, contains, or lies inside one of the inputs.

    Overwriting a location a plan still reads from fails the job and loses the
    original data, so every sink goes through this guard.
    """
    dest = _norm(destination)
    for source in sources:
        src = _norm(source)
        if dest == src or dest.startswith(src + "/") or src.startswith(dest + "/"):
            raise ValueError(f"refusing to write {destination}: it overlaps the input {source}")


def write_table(df: DataFrame, root: str, name: str, sources: Iterable[str] = (), mode: str = "errorifexists") -> str:
    """Write a new table under ``root`` unless that would touch one of ``sources``.

    By default an existing table at the destination is an error, never
    replaced.
    """
    path = table_path(root, name)
    check_destination(path, list(sources))
    df.write.mode(mode).parquet(path)
    return path


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the declared columns and types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
