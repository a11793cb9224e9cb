"""Detect near-duplicate documents with SimHash and an anchor-points similarity join.

If two fingerprints differ in at most d bits, one of their halves differs in at most its share of d.
The anchors for a half are the codewords of the Hamming(31, 26) code, which covers 31 of its bits with
radius 1. Each fingerprint is indexed at its nearest anchor (as a `resident`) and probes every anchor
within that radius plus the half's share (as a visitor), so it probes the anchor of each of its
near-duplicates (Afrati et al., "Fuzzy Joins Using MapReduce", 2012). With 2^26 anchors per half, few
unrelated fingerprints collide, even among billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    pandas_udf,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.joins import lookup
from tickloom.llm.batches import slice_by_budget, rebatch_by_key
from tickloom.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_forest,
)
from tickloom.llm.expressions import large_literal
from tickloom.llm.tiles import replicate_to_tiles
from tickloom.session import SHUFFLE_PARTITIONS_SETTING, materialize

HASH_SEED = 42

_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1

# Per-task batch sizes for hashing shingles, buffering rows and comparing pairs.
_MAX_SHINGLES_IN_MEMORY = 50_000
_MAX_ROWS_IN_MEMORY = 500_000
_MAX_PAIRS_IN_MEMORY = 500_000

# A half counts towards its anchors' load only if its frequency exceeds this fraction of a tile's side.
_COMMON_SHARE = 1 / 256


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including
    duplicates. Words are split on ASCII whitespace, and A to Z are lowercased. Text shorter than
    `shingle_words` forms a single shingle. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @pandas_udf("long")
    def fingerprint_udf(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_compute_fingerprint(text or b"", shingle_words) for text in texts],
            dtype=np.int64,
        )

    return fingerprint_udf(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`; see `simhash` and `with_component_id`."""
    hashes_df = docs_df.select(
        col("doc_id").cast("long"), simhash("text", shingle_words).alias("fingerprint")
    )
    return with_component_id(materialize(hashes_df), max_distance)


def with_component_id(
    hashes_df: DataFrame, max_distance: int = 4, tile_side: int = 16_384
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    Edges connect fingerprints within Hamming distance `max_distance`. Fingerprints are deduplicated
    before comparison. An anchor skewed by many similar fingerprints is split into tiles of about
    `tile_side` indexed rows and as many probe rows. Duplicate input rows are preserved. A row with a
    null id still connects other rows, but never supplies the component id.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    nodes_df = materialize(
        hashes_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = find_connected_components(
        _build_edges(nodes_df.select("fingerprint").dropna(), max_distance, tile_side)
    )
    members_df = roots_df.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    members_df = materialize(members_df.join(nodes_df, "fingerprint"))
    min_ids_df = lookup(
        members_df,
        members_df.groupBy("root").agg(F.min("first_id").alias("least_id")),
        ["root"],
    )
    labels_df = nodes_df.join(
        min_ids_df.select("fingerprint", "least_id"), "fingerprint", "left"
    )
    labels_df = labels_df.select(
        "fingerprint", coalesce("least_id", "first_id").alias("component_id")
    )
    return lookup(
        hashes_df.select("doc_id", "fingerprint"), labels_df, ["fingerprint"], "left"
    ).select("doc_id", "fingerprint", "component_id")


def deduplicate_by_component(docs_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return one full row of `docs_df` per component: the one whose `doc_id` is the `component_id`.

    If several rows share that id, only one is kept. Rows with a null id are dropped.
    """
    canonical_ids_df = components_df.where(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    canonical_df = docs_df.select("doc_id", struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return canonical_df.withColumn("copy", row_number).where("copy = 1").select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _MAX_SHINGLES_IN_MEMORY), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _build_edges(hashes_df: DataFrame, max_distance: int, tile_side: int) -> DataFrame:
    """Build edges between distinct fingerprints that yield the same components as all near-duplicate pairs."""
    # If both halves exceeded their thresholds, the fingerprints would differ in at least max_distance + 1 bits.
    thresholds = [
        limit for limit in (max_distance // 2, (max_distance - 1) // 2) if limit >= 0
    ]
    bits = [
        shiftright("fingerprint", 32 * i).bitwiseAND(2**_CODE_BITS - 1)
        for i in range(len(thresholds))
    ]
    halves_df = hashes_df.select(
        "fingerprint", posexplode(array(*bits)).alias("half", "bits")
    )

    frequent_df = (
        halves_df.groupBy("half", "bits")
        .count()
        .where(col("count") > tile_side * _COMMON_SHARE)
    )
    loads_df = _replicate_to_anchors(frequent_df, thresholds).groupBy("anchor")
    loads_df = loads_df.agg(
        F.sum(when(col("resident"), col("count"))).alias("residents"),
        F.sum(when(~col("resident"), col("count"))).alias("visitors"),
    )
    # Repartition first: each fingerprint explodes into well over 100 rows, so a whole file would overload one task.
    balanced_df = halves_df.repartition(
        int(hashes_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)), "fingerprint"
    )
    replicas_df = _replicate_to_anchors(balanced_df, thresholds).select(
        "anchor", "fingerprint", "resident"
    )
    cell = shiftleft("tile", 32).bitwiseOR(col("anchor")).alias("cell")
    cells_df = replicate_to_tiles(
        replicas_df, loads_df, ["anchor"], "fingerprint", tile_side
    ).select(cell, "fingerprint", "resident")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell", _MAX_ROWS_IN_MEMORY):
            yield pa.record_batch(
                list(_compare_per_cell(table, max_distance)), ["node", "parent"]
            )

    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare_partition, EDGE_SCHEMA)
    )


def _replicate_to_anchors(halves_df: DataFrame, thresholds: list[int]) -> DataFrame:
    """Replicate each row to its nearest `anchor` as a `resident`, and to every anchor in range as a probe."""
    parity_masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> i & 1)
        for i in range(_CHECK_BITS)
    )
    syndrome = sum(
        bit_count(col("bits").bitwiseAND(mask)) % 2 * 2**i
        for i, mask in enumerate(parity_masks)
    )
    # The nearest anchor is listed twice: first for indexing, then for probing.
    masks = [
        [
            flips[:1] + flips
            for flips in _flip_masks_by_syndrome(_COVERING_RADIUS + limit)
        ]
        for limit in thresholds
    ]
    row_masks = large_literal(masks, "array<array<array<bigint>>>")[col("half")][
        syndrome
    ]
    anchor = col("bits").bitwiseXOR(col("flip")) * 2 + col("half")
    exploded_df = halves_df.select("*", posexplode(row_masks).alias("stop", "flip"))
    return exploded_df.withColumns({"anchor": anchor, "resident": col("stop") == 0})


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """Return each syndrome's masks of at most `radius` bits that yield a codeword, lowest Hamming weight first."""
    flips = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_CODE_BITS), weight):
            flips[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flips


def _compare_per_cell(
    table: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of near-duplicate (indexed, probe) pairs. `table` must be sorted by `cell`."""
    cells, fingerprints, is_indexed = (
        table[name].to_numpy() for name in ("cell", "fingerprint", "resident")
    )
    indexed = fingerprints[is_indexed]
    probes = fingerprints[~is_indexed]
    starts, ends = (
        np.searchsorted(cells[~is_indexed], cells[is_indexed], side)
        for side in ("left", "right")
    )
    nodes = parents = np.empty(0, np.int64)
    for batch in slice_by_budget(ends - starts, _MAX_PAIRS_IN_MEMORY):
        pair_counts = ends[batch] - starts[batch]
        left = np.repeat(indexed[batch], pair_counts)
        right = probes[
            np.arange(len(left))
            + np.repeat(ends[batch] - np.cumsum(pair_counts), pair_counts)
        ]
        is_match = (left < right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        nodes, parents = build_star_forest(
            np.append(nodes, left[is_match]), np.append(parents, right[is_match])
        )
    return nodes, parents
