"""Character-limit rules of ``varchar(n)`` columns.

A value longer than its limit is refused unless everything beyond the limit is
spaces (U+0020); such a value is stored cut to the limit.  Lengths count
Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exceeds_limit(column: Column | str, limit: int) -> Column:
    """True when the value, without trailing spaces, has more than ``limit`` characters."""
    c = F.col(column) if isinstance(column, str) else column
    return F.char_length(F.rtrim(c)) > F.lit(limit)


def fit_to_limit(column: Column | str, limit: int) -> Column:
    """Cut an accepted value to ``limit`` characters (only trailing spaces are lost)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.char_length(c) > F.lit(limit), F.substring(c, 1, limit)).otherwise(c)
