"""Joins that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.evaluation import prevent_filter_pushdown


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` whose size grows with key cardinality.

    Adaptive query execution broadcasts `table` if it is small, and otherwise splits skewed partitions.
    However, a hot key stays in one task if an adjacent operator, such as an aggregation on the same keys,
    shares the join's partitioning. Optimizer barriers on `table` and the join output prevent that reuse.
    """
    return prevent_filter_pushdown(
        rows.join(prevent_filter_pushdown(table, *keys), list(keys), how), *keys
    )
