"""Pack document pieces into fixed-length sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g. Each piece is placed
to minimize the sum of N(g)^2, which keeps gaps of all sizes available for later pieces to fill
exactly (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.session import materialize

_ADDED_COLUMNS = ("copy", "sequence_id", "offset")

# Maximum number of duplicate pieces shuffled to a shard as one bundle.
_BUNDLE_SIZE = 64

# Sentinel cost for a gap size that no open sequence has; much larger than any real cost.
_NO_GAP_SENTINEL = 2**30


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; see `tokenize_documents`.
    Other columns are passed through. Duplicate rows are packed individually and distinguished by a
    zero-based `copy` index. Existing `copy`, `sequence_id` and `offset` columns are overwritten.

    Pieces are hash-partitioned into shards of about `shard_pieces`, so each shard reflects the corpus's length
    distribution. Shards are packed independently, by descending length and then id, for deterministic results.
    """
    pieces = materialize(pieces.drop(*_ADDED_COLUMNS))
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    bundles = (
        pieces.select(struct("*").alias("row"))
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "first_copy",
            explode(sequence(lit(0), col("copies") - 1, lit(_BUNDLE_SIZE))),
        )
        .withColumn("shard", pmod(xxhash64("row", "first_copy"), lit(num_shards)))
        .withColumn("tie_break", xxhash64("row"))
    )

    def pack_shard(bundles: pa.Table) -> pa.Table:
        first_copy = bundles["first_copy"].to_numpy()
        sizes = np.minimum(bundles["copies"].to_numpy() - first_copy, _BUNDLE_SIZE)
        bundle_idx = np.repeat(np.arange(len(sizes)), sizes)
        copy_idx = (
            np.arange(len(bundle_idx))
            + (first_copy - np.cumsum(sizes) + sizes)[bundle_idx]
        )
        rows = bundles.take(bundle_idx).flatten().append_column("copy", [copy_idx])
        tie_breakers = [
            (name, "ascending")
            for name in ("row.doc_id", "row.piece", "tie_break", "copy")
        ]
        rows = rows.sort_by([("row.length", "descending"), *tie_breakers])
        sequence_ids, offsets = place(
            rows["row.length"].fill_null(0).to_numpy(), capacity
        )
        passthrough_cols = {name: rows[f"row.{name}"] for name in input_cols}
        placement_cols = (
            rows["copy"],
            rows["shard"].to_numpy() << 32 | sequence_ids,
            offsets,
        )
        return pa.table(passthrough_cols | dict(zip(_ADDED_COLUMNS, placement_cols)))

    input_cols = pieces.columns
    schema = pieces.withColumns(
        {name: lit(None).cast("long") for name in _ADDED_COLUMNS}
    ).schema
    return (
        bundles.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence, along with the piece `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset for each piece length.

    Sum-of-squares packing leaves gaps open for future pieces, so a second pass repacks the pieces of
    underfilled sequences, opening a new sequence only when a piece fits in no existing one.
    """
    if np.any((lengths < 1) | (lengths > capacity)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    sequence_ids, offsets = pack_sum_of_squares(lengths.tolist(), capacity)
    needs_repack = np.bincount(sequence_ids, lengths)[sequence_ids] < capacity
    repacked_ids, offsets[needs_repack] = pack_sum_of_squares(
        lengths[needs_repack].tolist(), capacity, opening_cost=_NO_GAP_SENTINEL // 2
    )
    sequence_ids[needs_repack] = len(lengths) + repacked_ids
    return np.unique(sequence_ids, return_inverse=True)[1], offsets


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int, opening_cost: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in order and return their sequence ids and offsets. Ties are broken by smallest gap."""
    sequences_by_gap = [[] for _ in range(capacity)]
    # Change in the sum of squares from adding or removing a sequence at each gap size. Full sequences are excluded.
    add_cost = np.ones(capacity, np.int32)
    remove_cost = np.full(capacity + 1, _NO_GAP_SENTINEL, np.int32)
    add_cost[0], remove_cost[capacity] = 0, opening_cost

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        add_cost[gap], remove_cost[gap] = 2 * count + 1, (
            1 - 2 * count if count else _NO_GAP_SENTINEL
        )

    placements = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths):
        gap = length + int(
            (add_cost[: capacity - length + 1] + remove_cost[length:]).argmin()
        )
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            update_costs(gap)
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            update_costs(gap - length)
        placements[:, i] = sequence_id, capacity - gap
    return placements[0], placements[1]
