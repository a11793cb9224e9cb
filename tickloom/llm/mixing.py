"""Mix sources to target weights by systematic sampling.

A source's documents are assigned consecutive intervals, each as long as its expected number of copies.
All intervals are shifted by one random offset, and a document is sampled once per integer in its interval.
Documents are sorted by size, which stratifies the sample by size and keeps each source's word count much
closer to its target than independent sampling would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.joins import lookup
from tickloom.session import materialize

# Documents are bucketed into size classes, and each class is split into blocks by id hash. This limits
# each window partition to one block's documents, one class's blocks or one source's classes.
_SIZE_CLASSES_PER_DOUBLING = 16
_BLOCKS_PER_SIZE_CLASS = 1024

# Block key type after materialization (all nullable). Matching types let the join and window share one shuffle.
_BLOCK_KEY_TYPE = (
    "struct<origin: struct<source: string>, size_class: bigint, number: bigint>"
)


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, using `default` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources in code point order, with the null source last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_idx % len(weights)]


def with_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add a `target` size to a DataFrame with one row per source and `source_size` and `weight` columns.

    Allocates `share` times the total size in proportion to weight. Each target is capped at `max_repeats`
    times its source's size, and the excess is redistributed by weight to any sources below their cap.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_repeats)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    capped_size = F.sum(cap).over(saturation_window) - cap
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    # Water-filling level: size per unit weight if only the preceding sources are capped. The true level is the maximum.
    level = when(
        weight > 0,
        try_divide(
            share * F.sum("source_size").over(global_window) - capped_size,
            remaining_weight,
        ),
    )
    target = least(cap, weight * coalesce(F.max("level").over(global_window), lit(0.0)))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    share: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    `docs` must have `doc_id` and `source`. `size` gives each row's size, with null treated as 0. `weight`
    is evaluated on a DataFrame of `source` and `source_size`; see `weights_by_name`. A null source is
    treated as a separate source. For `share` and `max_repeats`, see `with_source_targets`.

    Returns each input row as the struct `row`, with its `size`, `source_size`, `target` and `copies`.
    Each document gets its expected number of copies, target / source_size, rounded up or down; a source
    of size 0 gets none. Duplicate rows are sampled individually. Size ties are broken by a hash of the
    id and `seed`, so the result is deterministic and independent of partitioning.
    """
    sized_docs = docs.select(
        struct("*").alias("row"), coalesce(size.cast("long"), lit(0)).alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe: null struct fields compare as equal.
    block_key = struct(
        struct(col("row.source").cast("string").alias("source")).alias("origin"),
        floor(_SIZE_CLASSES_PER_DOUBLING * log2(col("size") + 1)).alias("size_class"),
        pmod(xxhash64(lit(seed), "row.doc_id"), lit(_BLOCKS_PER_SIZE_CLASS)).alias(
            "number"
        ),
    )
    keyed_docs = sized_docs.withColumn("block", block_key.cast(_BLOCK_KEY_TYPE))
    blocks = materialize(
        keyed_docs.groupBy("block").agg(
            count("*").alias("docs"), F.sum("size").alias("size")
        )
    )

    sources = blocks.groupBy("block.origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = with_source_targets(
        sources.withColumn("weight", weight), share, max_repeats
    )
    sources = sources.select(struct("source").alias("origin"), "source_size", "target")
    block_offsets = lookup(_compute_block_offsets(blocks), sources, ["origin"]).drop(
        "origin"
    )

    rank = col("docs_before") + row_number().over(
        Window.partitionBy("block").orderBy("size", "row.doc_id")
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = shiftrightunsigned(xxhash64(lit(seed), "block.origin"), 44) / 2**20
    copies = floor(col("rank") * expected_copies + offset) - floor(
        (col("rank") - 1) * expected_copies + offset
    )
    ranked_docs = keyed_docs.join(block_offsets, "block").withColumn("rank", rank)
    return ranked_docs.select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Return the plan's input rows, each repeated `copies` times."""
    return plan.select(inline(array_repeat("row", col("copies").cast("int"))))


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Count the documents that precede each block within its source, using a two-level prefix sum."""

    def count_preceding_docs(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("docs").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("docs")

    class_keys = ["origin", "size_class"]
    blocks = blocks.select("block", "block.*", "docs")
    size_classes = blocks.groupBy(*class_keys).agg(F.sum("docs").alias("docs"))
    size_classes = size_classes.select(
        *class_keys,
        count_preceding_docs(["origin"], "size_class").alias("before_class"),
    )
    docs_before = col("before_class") + count_preceding_docs(class_keys, "number")
    return blocks.join(size_classes, class_keys).select(
        "block", "origin", docs_before.alias("docs_before")
    )
