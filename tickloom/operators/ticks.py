"""Validation, deduplication and ordering of archived ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.prices import has_symbol, is_finite
from tickloom.operators.series import Series

TICK_COLUMNS = ("tick_id", "symbol", "ts", "price")
TICK_SERIES = Series(["symbol"], ["ts", "tick_id"])


def valid_ticks(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return archive rows with a symbol and a finite price. Keeps duplicates; supports streaming input."""
    return history.filter(has_symbol() & is_finite("price")).select(
        *TICK_COLUMNS, *extra_columns
    )


def clean_ticks(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated valid ticks. Map-side aggregation keeps duplicates from inflating the shuffle."""
    return valid_ticks(history, *extra_columns).distinct()
