"""Distribute the pairwise comparisons of a skewed bucket across tasks without dropping any pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickloom.functions.joins import lookup
from tickloom.session import materialize


def replicate_to_tiles(
    df: DataFrame, counts: DataFrame, keys: Sequence[str], id_col: str, side: int
) -> DataFrame:
    """Replicate rows across the numbered `tile`s of their bucket, with about `side` rows per role in each tile.

    `keys` identifies a bucket. Rows flagged `resident` are hashed by `id_col` to a grid row and the
    others (visitors) to a grid column, so each resident-visitor pair appears in exactly one tile.
    `counts` holds the `residents` and `visitors` counts of the potentially skewed buckets.
    """
    n_rows, n_cols = (
        greatest(ceil(col(role) / side), lit(1)) for role in ("residents", "visitors")
    )
    grids = counts.select(
        *keys, n_rows.alias("grid_lines"), n_cols.alias("grid_columns")
    )
    grids = materialize(grids.filter("grid_lines * grid_columns > 1").hint("rebalance"))
    if grids.isEmpty():
        return df.withColumn("tile", lit(0).cast("long"))

    n_rows, n_cols = (coalesce(size, lit(1)) for size in ("grid_lines", "grid_columns"))
    row_idx, col_idx = (pmod(xxhash64(id_col), size) for size in (n_rows, n_cols))
    row_tiles = sequence(row_idx * n_cols, (row_idx + 1) * n_cols - 1)
    col_tiles = sequence(col_idx, col_idx + (n_rows - 1) * n_cols, n_cols)
    tile = explode(when(col("resident"), row_tiles).otherwise(col_tiles))
    return lookup(df, grids, keys, "left").select(*df.columns, tile.alias("tile"))
