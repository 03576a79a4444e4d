"""Replace customers' personal data by keyed pseudonyms that behave like the originals."""

from __future__ import annotations

import base64
import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import exceeds_limit
from skyledger.session import share_package
from skyledger.sources.catalog import TableSpec

# 96 bits in 20 characters: fits the shortest limit (phone numbers), and no two of 10 billion values meet.
DIGEST_BYTES = 12


def pseudonym(secret: bytes, column: str, value: str) -> str:
    """20 lower-case letters and digits that depend on the secret, the column and the exact value."""
    digest = hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=DIGEST_BYTES,
                             key=hashlib.sha256(secret).digest(), person=column.encode()[:16]).digest()
    return base64.b32encode(digest).decode().rstrip("=").lower()


def _masked(secret: bytes, column: str, limit: int) -> Column:
    # The secret travels inside the function: a literal would show in query plans and event logs.
    @F.pandas_udf("string")
    def replace(values: pd.Series) -> pd.Series:
        return values.map(lambda value: pseudonym(secret, column, value), na_action="ignore").astype(object)

    short = replace(F.col(column))
    return F.when(exceeds_limit(column, limit), F.rpad(short, limit + 1, "x")).otherwise(short)


def mask_customers(customers: DataFrame, spec: TableSpec, secret: bytes) -> DataFrame:
    """The customer table with names, contacts and birth dates replaced.

    Within a column equal values get equal pseudonyms and different values
    different ones (case and spaces count), null stays null, and a pseudonym is
    over the column's limit exactly when its original was.  Duplicates and
    broken rules therefore stay as they are.  Birth dates become the first day
    of their year.
    """
    share_package(customers.sparkSession)
    masked = {column: _masked(secret, column, limit) for column, limit in spec.lengths}
    return customers.withColumns({**masked, "date_of_birth": F.trunc("date_of_birth", "year")})
