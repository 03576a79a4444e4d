"""Handle a sorted partition group by group without holding it whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def edges(columns: list[np.ndarray]) -> np.ndarray:
    """Where groups of equal values begin in sorted columns, and the number of rows."""
    n = len(columns[0])
    change = np.ones(n + 1, bool)
    if n:
        change[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(change)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The batches of a stream sorted by ``keys``, cut anew so that none splits a group.

    Keys are numbers that are never null.  The last group of a batch is held
    back until its end is seen.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        cut = int(edges(columns)[-2])
        if held and (cut or last != [column[0] for column in columns]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = [column[-1] for column in columns]
    if held:
        yield pa.Table.from_batches(held)
