"""Jobs that compute statistics over the tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import SLIDE_SECONDS, STATS_SECONDS, WINDOW_SECONDS
from tickloom.operators import outliers, sketches, stats
from tickloom.operators.ticks import clean_ticks, valid_ticks
from tickloom.session import resolve_output_folder
from tickloom.sources.stored import save
from tickloom.sources.tables import Tables


def price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, sum of squares, mean and variance of each symbol's prices."""
    return stats.compute_price_moments(_read_ticks(spark, data_dir))


def tumbling_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seconds: int = STATS_SECONDS,
) -> DataFrame:
    """Backfill each symbol's mean and variance over tumbling windows (5 seconds by default)."""
    window_stats = stats.tumbling_stats(_read_ticks(spark, data_dir), seconds)
    return save(window_stats, resolve_output_folder(spark, out_dir) / "tumbling_stats")


def sliding_stats(
    spark: SparkSession,
    data_dir: str,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
) -> DataFrame:
    """Compute mean, variance and trend per symbol and sliding window (default: 30s length, 10s slide)."""
    return stats.sliding_stats(_read_ticks(spark, data_dir), length, slide)


def ordered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect prices into a time-ordered array per symbol and sliding window."""
    return stats.collect_ordered_prices(_read_ticks(spark, data_dir))


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price trend per symbol and day."""
    return stats.compute_daily_trend(_read_ticks(spark, data_dir))


def arrival_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stats per 5-second arrival-time batch, and count ticks with an event time outside the batch."""
    return stats.compute_arrival_batch_stats(
        _read_ticks(spark, data_dir, "received_at")
    )


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each symbol's mean and variance by minute, hour and day for chart zoom levels."""
    return stats.roll_up_stats(_read_ticks(spark, data_dir))


def ticks_to_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate ticks into minute bars and save them partitioned by trade date."""
    bars = stats.minute_bars(_read_ticks(spark, data_dir))
    return save(
        bars,
        resolve_output_folder(spark, out_dir) / "tick_bars",
        partition_by=["trade_date"],
    )


def most_volatile_symbols(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` symbols by high/low price ratio in each sliding window."""
    return stats.find_most_volatile(
        valid_ticks(Tables(spark, data_dir).read("tick_history")), places
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticks that are outliers relative to their symbol's last published mean and variance."""
    return outliers.detect_price_spikes(_read_ticks(spark, data_dir))


def clipped_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily mean and variance after removing outliers by sigma clipping."""
    return outliers.compute_clipped_stats(_read_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per symbol and day, for chart ranges."""
    return sketches.estimate_price_quantiles(_read_ticks(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol counts per hour and day, to size streaming state and polling capacity."""
    return sketches.estimate_distinct_symbols(_read_ticks(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of tick delivery lag, to tune watermark delays."""
    return sketches.estimate_delivery_lag(Tables(spark, data_dir).read("tick_history"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent symbols (heavy hitters) in each hour."""
    return sketches.find_frequent_symbols(_read_ticks(spark, data_dir))


def _read_ticks(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return clean_ticks(Tables(spark, data_dir).read("tick_history"), *extra_columns)
