"""Exact decimal arithmetic for money, percentages and averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_MAX = "99999999.99"


def percent_off_exact(total: Column, pct: Column) -> Column:
    """``total * (100 - pct) / 100`` without rounding (decimal(20,8) holds it exactly)."""
    return (total * (F.lit(100).cast("decimal(3,0)") - pct) / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,8)")


def round_money(exact: Column) -> Column:
    """Round half away from zero to cents, keeping values beyond the money type."""
    return F.round(exact, 2)


def money_overflows(rounded: Column) -> Column:
    """True when a rounded amount does not fit ``decimal(10,2)``."""
    return F.abs(rounded) > F.lit(MONEY_MAX).cast("decimal(12,2)")


def exact_mean(total: str, count: str, scale: int = 16) -> Column:
    """Mean ``total / count`` of integers, rounded half away from zero to ``scale`` places.

    ``total`` and ``count`` name long columns.  The digits are produced with
    exact integer division (``DIV`` on decimals is exact), so no intermediate
    rounding can move a tie.  Returns ``decimal(26, scale)``; null when
    ``count`` is 0.
    """
    unit = 10 ** scale
    target = f"DECIMAL(26,{scale})"
    magnitude = f"""CAST(
        CAST(abs({total}) DIV {count} AS {target})
        + CAST((CAST(abs({total}) % {count} AS DECIMAL(38,0)) * {2 * unit} + {count}) DIV (2 * {count})
               AS DECIMAL(20,0)) / {unit}
      AS {target})"""
    return F.expr(f"CASE WHEN {count} > 0 THEN (CASE WHEN {total} < 0 THEN -{magnitude} ELSE {magnitude} END) END")
