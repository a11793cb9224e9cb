"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Add an optimizer barrier so downstream filters read `columns` instead of recomputing them.

    Catalyst inlines a column's expression into every filter that uses it, which would parse the same
    document several times. It cannot push those filters through a generator, so a single-row one is used.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(df.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
