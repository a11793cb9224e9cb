"""Slice and regroup Arrow batches to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost, excluding the last item, is at most `budget`."""
    preceding_cost = np.cumsum(costs, dtype=np.int64) - costs
    for start, stop in pairwise(
        [*find_run_starts(preceding_cost // budget), len(costs)]
    ):
        yield slice(int(start), int(stop))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer `key` into tables of about `target_rows` rows, never splitting a key."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield table.slice(0, last_group_start)
            buffer = table.slice(last_group_start).to_batches()
            buffered_rows = buffered_rows - last_group_start
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
