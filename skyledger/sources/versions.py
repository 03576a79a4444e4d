"""Versioned table sets: several tables become visible together, or not at all.

Parquet has no transactions.  A job that changes more than one table (orders
and their audit rows, a whole replay) writes each new table to a folder of
its own version, then appends one commit row to ``<root>/_commits``.  Readers
only follow committed rows, so a job that dies half way leaves nothing
visible.  Every attempt writes folders of its own (named by version and a
random attempt id) and nothing is ever overwritten or deleted: folders of an
attempt that died simply stay unreferenced.  A version may
reuse folders of earlier versions (unchanged tables, appended parts), so only
what changed is written.  Nothing is ever written into a folder a committed
version points to.

Only one job at a time may commit under a root: of two that start from the same
version, the changes of one would be missing from the other's.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import side_by_side
from skyledger.sources.tables import check_destination

COMMITS_SCHEMA = "version int, committed_at timestamp, tables string, meta string"


class Append:
    """Commit value: new rows added to a table as a part of its own, earlier parts kept."""

    def __init__(self, rows: DataFrame, base: list[str] | None = None):
        self.rows = rows
        self.base = base


class TableVersions:
    """Committed versions of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def latest(self, **meta) -> dict | None:
        """The newest committed version: ``{'version', 'tables': {name: [paths]}, 'meta': {...}}``.

        With ``meta``, the newest one committed with these values.
        """
        try:
            commits = self.spark.read.schema(COMMITS_SCHEMA).parquet(self.commits_path)
        except Exception as exc:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        for name, value in meta.items():
            commits = commits.where(F.get_json_object("meta", f"$.{name}") == F.lit(value))
        row = commits.orderBy(F.desc("version")).limit(1).collect()
        if not row:
            return None
        return {"version": row[0]["version"], "tables": json.loads(row[0]["tables"]),
                "meta": json.loads(row[0]["meta"])}

    def folder(self, version: int, attempt: str, name: str) -> str:
        return f"{self.root}/v{version:06d}-{attempt}/{name}.parquet"

    def commit(self, tables: dict[str, DataFrame | Append | list[str]], meta: dict | None = None,
               sources: list[str] = (), carry: bool = True) -> dict:
        """Write the frames in ``tables`` and commit them as the next version.

        A list value names existing folders to reuse as they are; an
        :class:`Append` adds a part to the table's previous folders.  With
        ``carry``, tables of the previous version not named here stay part
        of the new version.
        """
        previous = self.latest()
        version = (previous["version"] if previous else 0) + 1
        attempt = uuid.uuid4().hex[:12]
        paths: dict[str, list[str]] = dict(previous["tables"]) if (previous and carry) else {}
        writes: list[tuple[DataFrame, str]] = []
        for name, value in tables.items():
            if isinstance(value, DataFrame):
                target = self.folder(version, attempt, name)
                check_destination(target, list(sources))
                writes.append((value, target))
                paths[name] = [target]
            elif isinstance(value, Append):
                target = self.folder(version, attempt, name + "_part")
                check_destination(target, list(sources))
                writes.append((value.rows, target))
                earlier = value.base if value.base is not None else paths.get(name, [])
                paths[name] = [*earlier, target]
            else:
                paths[name] = list(value)
        side_by_side(self.spark, lambda write: write[0].write.mode("errorifexists").parquet(write[1]), writes)
        row = [(version, datetime.now(timezone.utc), json.dumps(paths), json.dumps(meta or {}, default=str))]
        self.spark.createDataFrame(row, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)
        return {"version": version, "tables": paths, "meta": meta or {}}

    def read(self, name: str, state: dict | None = None) -> DataFrame:
        state = state or self.latest()
        if state is None or name not in state["tables"]:
            raise KeyError(f"no committed table {name} under {self.root}")
        return self.spark.read.parquet(*state["tables"][name])
