"""Reconcile messages on the result topics against the expected results computed from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tickloom.defaults import SLIDE_SECONDS, STATS_SECONDS
from tickloom.functions.evaluation import prevent_filter_pushdown
from tickloom.functions.prices import has_symbol
from tickloom.functions.times import period_start
from tickloom.operators.messages import decode_results

# Interval in seconds between consecutive window ends on each result topic.
WINDOW_STEPS = {"stats": STATS_SECONDS, "signals": SLIDE_SECONDS}

_WINDOW_KEYS = ["symbol", "window_end"]
_VALUE_COLUMNS = ("average", "variance", "trend", "prediction")


def find_missing_records(
    expected: DataFrame, published: DataFrame, step_seconds: int
) -> DataFrame:
    """Return the `expected` records that have no published message for their symbol and window."""
    published_keys = _decode_window_messages(published, step_seconds).select(
        col("symbol").alias("key"), col("window_end").alias("ts")
    )
    return expected.join(published_keys.distinct(), published_keys.columns, "anti")


def build_repair_report(
    expected: DataFrame, published: DataFrame, step_seconds: int
) -> DataFrame:
    """Report a repaired topic's original message count (`found`), `outcome` and repair values per symbol and window.

    Repair records are identified by their non-null key, since the original producers do not set one.
    """
    is_repair = col("key").isNotNull()
    messages = _decode_window_messages(published, step_seconds).select(
        *_WINDOW_KEYS,
        (~is_repair).alias("original"),
        *(when(is_repair, col(name)).alias(name) for name in _VALUE_COLUMNS),
    )
    expected_windows = expected.select(
        col("key").alias("symbol"),
        col("ts").alias("window_end"),
        lit(True).alias("due"),
    )
    original_count = count_if("original")
    outcome = (
        when(original_count == 0, "repaired")
        .when(count("due") > 0, "present")
        .otherwise("unexpected")
    )
    repair_values = (
        when(original_count == 0, F.max(name)).alias(name) for name in _VALUE_COLUMNS
    )
    windows = messages.unionByName(expected_windows, allowMissingColumns=True).groupBy(
        *_WINDOW_KEYS
    )
    return windows.agg(
        original_count.alias("found"), outcome.alias("outcome"), *repair_values
    )


def _decode_window_messages(records: DataFrame, step_seconds: int) -> DataFrame:
    """Decode valid messages and derive `window_end` from the record timestamp.

    This relies on each message being published just after its window ends.
    """
    decoded = prevent_filter_pushdown(
        decode_results(records), "symbol", *_VALUE_COLUMNS
    )
    return decoded.filter(has_symbol()).withColumn(
        "window_end", period_start("ts", step_seconds)
    )
