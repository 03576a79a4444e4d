"""Schema changes on populated tables.

An added column or check is recorded in the environment it applies to
(:mod:`skyledger.sources.environments`) without rewriting any data.  Readers
and writers take a table's rules from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.integrity import BROKEN, flag_broken_rows
from skyledger.sources.catalog import JOIN_DATE, PROMOTION, SEAT_CHECK, Check, TableSpec
from skyledger.sources.environments import RULES, RULES_SCHEMA, Environment
from skyledger.sources.versions import Append

JOIN_DATE_RULE = ("booking_customer", "column", JOIN_DATE[0], *JOIN_DATE)
SEAT_CHECK_RULE = ("flight", "check", SEAT_CHECK.name, SEAT_CHECK.column, SEAT_CHECK.sql)


def rule_rows(spark: SparkSession, *rules: tuple) -> Append:
    """Rules as new rows of the environment's rule table."""
    return Append(spark.createDataFrame(list(rules), RULES_SCHEMA).coalesce(1))


def record_rule(spark: SparkSession, env_root: str, rule: tuple) -> None:
    """Commit one rule unless it is already recorded."""
    env = Environment(spark, env_root)
    if rule not in env.rules:
        env.versions.commit({RULES: rule_rows(spark, rule)}, env.state and env.state["meta"])


def effective_spec(spark: SparkSession, env_root: str, table_name: str) -> TableSpec:
    """Declared spec of ``table_name`` plus the columns and checks recorded in the environment."""
    return Environment(spark, env_root).spec(table_name)


def read_current(spark: SparkSession, env_root: str, table_name: str) -> tuple[DataFrame, TableSpec]:
    """A table of the environment and the rules in force there, for reports and for writes alike."""
    env = Environment(spark, env_root)
    return env.read(table_name), env.spec(table_name)


def create_promotion_table(promotions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split promotion rows into those the promotions table accepts and the rejected ones.

    Refused: a required column null, a name over 50 characters (trailing
    spaces aside), a ``promotion_id`` carried by more than one row (every
    copy goes).  An end date before the start date is allowed.  Rejected
    rows carry ``reason``, the first broken rule.
    """
    flagged = flag_broken_rows({PROMOTION.name: promotions}, PROMOTION)
    accepted = flagged.where(F.size(BROKEN) == 0).select(*PROMOTION.column_names)
    rejected = (flagged.where(F.size(BROKEN) > 0)
                .select(*PROMOTION.column_names,
                        F.concat_ws(":", F.col(BROKEN)[0]["rule"], F.col(BROKEN)[0]["column_name"]).alias("reason")))
    return accepted, rejected


def widen(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project rows onto a widened spec: columns the rows lack read as null."""
    have = set(df.columns)
    return df.select(*[F.col(c).cast(t) if c in have else F.lit(None).cast(t).alias(c) for c, t in spec.columns])


def read_widened(spark: SparkSession, paths: list[str], spec: TableSpec) -> DataFrame:
    """Read files written before and after a column was added, under the widened schema."""
    return spark.read.schema(spec.schema).parquet(*paths)


def add_join_date_column(spark: SparkSession, env_root: str, customers: DataFrame) -> DataFrame:
    """Record the optional ``join_date`` column of the customer table; existing rows read null."""
    record_rule(spark, env_root, JOIN_DATE_RULE)
    return widen(customers, effective_spec(spark, env_root, "booking_customer"))


def check_violations(df: DataFrame, key: str, check: Check) -> DataFrame:
    """Rows of ``df`` whose value breaks ``check`` (only FALSE fails; null passes): key and value."""
    return df.where(~F.coalesce(F.expr(check.sql), F.lit(True))).select(key, check.column)


def add_check(spark: SparkSession, env_root: str, table_name: str, df: DataFrame, check: Check) -> DataFrame:
    """Add ``check`` to a table's rules unless existing rows break it.

    Returns the violating rows; with none, the check is recorded in the
    environment and later writes enforce it.  Table rows are never changed,
    and a refused check leaves the rules as they were.
    """
    spec = effective_spec(spark, env_root, table_name)
    violations = check_violations(df, spec.key, check)
    if violations.limit(1).count() == 0:
        record_rule(spark, env_root, (table_name, "check", check.name, check.column, check.sql))
    return violations


def add_seat_check(spark: SparkSession, env_root: str, flights: DataFrame) -> DataFrame:
    """Add the rule that flights keep more than zero seats; the flights that prevent it."""
    return add_check(spark, env_root, "flight", flights, SEAT_CHECK)


# ----------------------------------------------------------------------------- reference SQL

SEAT_CHECK_VIOLATIONS_SQL = "SELECT flight_id, available_seats FROM flight WHERE NOT (available_seats > 0)"

CREATE_PROMOTION_TABLE_SQL = """
SELECT promotion_id, name, start_date, end_date, discount_percentage FROM promotion
WHERE promotion_id IS NOT NULL AND name IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
  AND length(rtrim(name, ' ')) <= 50
  AND promotion_id IN (SELECT promotion_id FROM promotion GROUP BY promotion_id HAVING count(*) = 1)
"""

ADD_JOIN_DATE_COLUMN_SQL = """
SELECT customer_id, first_name, last_name, email, date_of_birth, phone, address, CAST(NULL AS DATE) AS join_date
FROM booking_customer
"""
