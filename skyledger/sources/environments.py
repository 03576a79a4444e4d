"""An environment: the booking tables under one folder and the rules in force there.

A plain folder of ``<table>.parquet`` files is an environment.  Jobs that write
commit their tables to the folder's commit log
(:mod:`skyledger.sources.versions`); from then on those versions are the tables.
Schema changes are committed the same way, as rows of two small tables, so that
a change, what it created and the record that it was applied appear together.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.catalog import BOOKING_TABLES, PROMOTION, SEAT_CHECK, Check, TableSpec
from skyledger.sources.tables import check_destination, read_table, table_path
from skyledger.sources.versions import TableVersions

RULES = "schema_rules"
RULES_SCHEMA = "table_name string, kind string, name string, column_name string, detail string"


class Environment:
    """The tables of ``root`` as last committed, each with its declared and recorded rules."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = TableVersions(spark, root)
        self.state = self.versions.latest()
        self.rules = [] if RULES not in self.committed else [
            tuple(row) for row in spark.read.schema(RULES_SCHEMA).parquet(*self.committed[RULES]).collect()]

    @property
    def committed(self) -> dict[str, list[str]]:
        return self.state["tables"] if self.state else {}

    def paths(self, name: str) -> list[str]:
        """The folders or files that hold a table."""
        return self.committed.get(name) or [table_path(self.root, name)]

    def spec(self, name: str) -> TableSpec:
        """Declared columns and rules of a table plus those that schema changes have recorded."""
        spec = BOOKING_TABLES.get(name) or (PROMOTION if name == "promotions" else None)
        for table_name, kind, rule, column, detail in self.rules:
            if table_name == name and kind == "column":
                spec = spec.with_column(column, detail)
            elif table_name == name and kind == "check":
                spec = spec.with_check(Check(rule, column, detail))
        return spec

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.spec(name), paths=self.paths(name))

    def read_all(self, names) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def fork(self, root: str) -> Environment:
        """The environment under ``root``, which starts with these tables if it is new.

        The tables are taken over by reference: their files stay where they are
        and are never written to.
        """
        if root.rstrip("/") == self.root and self.state:
            return self
        sources = {name: self.paths(name) for name in {*BOOKING_TABLES, *self.committed}}
        check_destination(root, [path for paths in sources.values() for path in paths])
        if TableVersions(self.spark, root).latest() is None:
            TableVersions(self.spark, root).commit(sources, {})
        return Environment(self.spark, root)

    def with_rules(self, *rules: tuple) -> Environment:
        """The same tables under further rules, which are recorded nowhere."""
        preview = copy(self)
        preview.rules = [*self.rules, *rules]
        return preview

    @property
    def seats_checked(self) -> bool:
        """Whether flights must keep more than zero seats here."""
        return SEAT_CHECK in self.spec("flight").checks
