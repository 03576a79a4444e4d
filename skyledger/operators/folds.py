"""Ordered per-key folds for calls whose effect depends on every earlier call.

Rounding a total to cents after every discount, or refusing a seat change
that would break a rule, makes each call depend on the exact result of the
calls before it on the same key.  No associative summary captures that, so
the calls of a key are folded one by one in ``seq`` order.

The fold streams: rows are hash-partitioned by key, sorted within the
partition (Spark's external sort spills as needed) and consumed as Arrow
batches with one running state per key.  No group is ever held in memory as
a whole.  Callers send only the keys that need it here; everything else is
settled with running sums (:mod:`skyledger.operators.ranking`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import _parse_datatype_string

from skyledger.session import share_package


def ordered_fold(df: DataFrame, key: str, order: str, start: Callable[[Any], Any],
                 step: Callable[[Any, Any], tuple[Any, dict]], schema: str) -> DataFrame:
    """Fold the rows of each ``key`` in ``order``.

    ``start(row)`` gives the state before the first row of a key;
    ``step(state, row)`` returns the new state and one output record.
    """
    share_package(df.sparkSession)
    # Partitioned by key without a fixed count, so adaptive execution may merge small partitions.
    ordered = df.repartition(key).sortWithinPartitions(key, order)
    names = [f.name for f in _parse_datatype_string(schema).fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                k = getattr(row, key)
                if k != current:
                    current, state = k, start(row)
                state, record = step(state, row)
                out.append(record)
            yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(run, schema)
