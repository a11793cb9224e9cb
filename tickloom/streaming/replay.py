"""Replay ingested rows in chunks, in their original arrival order.

Chunk boundaries are persisted so that a restart splits the rows the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, percentile_approx

from tickloom.functions.joins import lookup
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.ledger import JsonStateStore
from tickloom.streaming.run import BatchWriter

_MIN_PROGRESS = -(2**63)

# Topic partitions are sorted in blocks of this many offsets, so no single task sorts a whole partition.
_OFFSETS_PER_BLOCK = 2**16


def plan_chunks(
    folder: Folder, df: DataFrame, order_col: Column, num_chunks: int
) -> dict[Folder, Column]:
    """Return range predicates on `order_col` covering all current and future rows, keyed by checkpoint directory.

    The first call for a `folder` splits `df` into about `num_chunks` equal chunks, and later calls reuse those
    boundaries. One stream per predicate then processes every row exactly once, whenever it arrives.
    """
    bounds = JsonStateStore(folder / "bounds").settle(
        lambda: _compute_chunk_bounds(df, order_col, num_chunks)
    )
    return {
        folder / f"instalment-{index}": predicate
        for index, predicate in enumerate(_build_range_predicates(order_col, bounds))
    }


def iter_backlog_chunks(
    folder: Folder, df: DataFrame, order_col: Column, num_chunks: int
) -> Iterator[tuple[Folder, Column]]:
    """Yield chunks like `plan_chunks`, but after a complete pass, the next call splits the newly arrived rows.

    The first call fixes the number of chunks. Boundaries only advance, so no row is missed, but a row that
    arrives during a pass may be processed twice.
    """
    state_store = JsonStateStore(folder / "backlog")
    plan = state_store.read(
        {"ends": [_MIN_PROGRESS] * max(num_chunks, 1), "taken": True}
    )
    upper_bounds = plan["ends"]
    if plan["taken"]:
        quantiles = [
            index / len(upper_bounds) for index in range(1, len(upper_bounds) + 1)
        ]
        upper_bounds = (
            df.filter(order_col > upper_bounds[-1])
            .agg(percentile_approx(order_col, quantiles))
            .first()[0]
            or upper_bounds
        )
        state_store.write({"ends": upper_bounds, "taken": False})
    for index, predicate in enumerate(
        _build_range_predicates(order_col, upper_bounds[:-1])
    ):
        yield folder / f"instalment-{index}", predicate
    state_store.write({"ends": upper_bounds, "taken": True})


def make_chunked_writer(
    write_batch: BatchWriter, folder: Folder, order_col: Column, num_chunks: int
) -> BatchWriter:
    """Wrap `write_batch` to process each micro-batch in up to `num_chunks` chunks, ordered by `order_col`."""
    if num_chunks < 2:
        return write_batch
    state_store = JsonStateStore(folder)

    def write_chunks(batch_df: DataFrame, commit: str) -> None:
        with cached(batch_df):
            plan = state_store.read({})
            if plan.get("commit") != commit:
                state_store.write(
                    plan := {
                        "commit": commit,
                        "bounds": _compute_chunk_bounds(
                            batch_df, order_col, num_chunks
                        ),
                        "done": 0,
                    }
                )
            for index, predicate in list(
                enumerate(_build_range_predicates(order_col, plan["bounds"]))
            )[plan["done"] :]:
                write_batch(batch_df.filter(predicate), f"{commit}-{index}")
                state_store.write(plan | {"done": index + 1})

    return write_chunks


def with_arrival_time(records: DataFrame) -> DataFrame:
    """Replace `ts` with the arrival time: the running maximum of `ts` per topic partition, in offset order."""
    block_keys = ["partition_no", "block"]
    bucketed_df = records.withColumn(
        "block", floor(col("msg_offset") / _OFFSETS_PER_BLOCK)
    )
    preceding_window = (
        Window.partitionBy("partition_no")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_max_df = bucketed_df.groupBy(block_keys).agg(F.max("ts").alias("latest"))
    preceding_max_df = block_max_df.select(
        *block_keys, F.max("latest").over(preceding_window).alias("carried")
    )
    running_max_df = bucketed_df.withColumn(
        "ts", F.max("ts").over(Window.partitionBy(block_keys).orderBy("msg_offset"))
    )
    return (
        lookup(running_max_df, preceding_max_df, block_keys, "left")
        .withColumn("ts", greatest("ts", "carried"))
        .select(records.columns)
    )


def _compute_chunk_bounds(
    df: DataFrame, order_col: Column, num_chunks: int
) -> list[int]:
    if num_chunks < 2:
        return []
    quantiles = [index / num_chunks for index in range(1, num_chunks)]
    return sorted(set(df.agg(percentile_approx(order_col, quantiles)).first()[0] or []))


def _build_range_predicates(order_col: Column, bounds: list[int]) -> list[Column]:
    above_bounds = [lit(True), *(order_col > bound for bound in bounds), lit(False)]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_bounds)
    ]
