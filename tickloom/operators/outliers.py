"""Detect price outliers and compute sigma-clipped statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tickloom.defaults import SLIDE_SECONDS
from tickloom.functions import times
from tickloom.functions.evaluation import prevent_filter_pushdown, let
from tickloom.functions.joins import lookup
from tickloom.functions.prices import mean_and_variance
from tickloom.operators.stats import group_by_sliding_window, merge_moments
from tickloom.operators.ticks import TICK_COLUMNS
from tickloom.session import materialize

# Differences within this tolerance are treated as floating-point error, not outliers.
TOLERANCE = 1e-6

_DAY_KEYS = ["symbol", "trade_date"]


def detect_price_spikes(
    ticks: DataFrame, num_stddevs: float = 6.0, min_ticks: int = 5
) -> DataFrame:
    """Return ticks more than `num_stddevs` standard deviations from their baseline mean.

    The baseline is the symbol's last complete sliding window. Nothing is flagged against a window
    with fewer than `min_ticks` ticks or with constant prices.
    """
    ticks = _rebalance_by_symbol_hour(ticks.select(*TICK_COLUMNS))
    baselines = (
        group_by_sliding_window(ticks)
        .agg(*mean_and_variance(), (F.min("price") < F.max("price")).alias("moves"))
        .filter((col("n") >= min_ticks) & col("moves"))
    )
    threshold = _allowed_distance(col("variance"), num_stddevs)
    return (
        ticks.withColumn("window_end", times.period_start("ts", SLIDE_SECONDS))
        .transform(lookup, baselines, ["symbol", "window_end"])
        .filter(F.abs(col("price") - col("average")) > threshold)
        .select(*TICK_COLUMNS, "window_end", "average", "variance")
    )


def compute_clipped_stats(
    ticks: DataFrame,
    num_stddevs: float = 3.0,
    max_iterations: int = 10,
    chunk_levels: int = 250_000,
) -> DataFrame:
    """Compute each symbol's daily mean and variance after iterative sigma clipping.

    Ticks are first counted per distinct price level. A day with at most `chunk_levels` levels is
    then clipped within a single row. Larger days are split into chunks of about that size, one per row,
    and each iteration over them is a Spark job. The `rounds` column counts the iterations that dropped a tick.
    """
    levels = materialize(
        ticks.groupBy("symbol", times.utc_date("ts").alias("trade_date"), "price").agg(
            count("*").alias("n")
        )
    )
    large_days = (
        levels.groupBy(*_DAY_KEYS)
        .agg(ceil(count("*") / chunk_levels).alias("chunks"))
        .filter(col("chunks") > 1)
    )
    if large_days.isEmpty():
        daily_stats = _clip_whole_days(levels, num_stddevs, max_iterations)
    else:
        large_days = materialize(large_days)
        small_day_stats = _clip_whole_days(
            levels.join(large_days, _DAY_KEYS, "anti"), num_stddevs, max_iterations
        )
        large_day_stats = _clip_chunked_days(
            levels.join(large_days, _DAY_KEYS), num_stddevs, max_iterations
        )
        daily_stats = small_day_stats.unionByName(large_day_stats)
    dropped_count = (col("total") - col("n")).alias("dropped")
    return daily_stats.select(
        *_DAY_KEYS,
        col("n").alias("kept"),
        dropped_count,
        "rounds",
        "average",
        "variance",
    )


def _rebalance_by_symbol_hour(ticks: DataFrame) -> DataFrame:
    """Rebalance ticks by symbol and hour, letting adaptive query execution (AQE) split skewed partitions.

    Deduplication shuffles a window's ticks across all tasks, so each task would hold a group for every window of
    every tick it reads. The new partitioning is hidden from the planner so that AQE can split partitions and
    all downstream consumers reuse one shuffle.
    """
    hourly = ticks.withColumn("hour", times.period_start("ts", times.HOUR))
    return prevent_filter_pushdown(
        hourly.hint("rebalance", "symbol", "hour").drop("hour"), *ticks.columns
    )


def _clip_whole_days(
    levels: DataFrame, num_stddevs: float, max_iterations: int
) -> DataFrame:
    def make_state(inliers: Column, rounds: Column) -> Column:
        return struct(inliers.alias("levels"), rounds.alias("rounds"))

    def clip_once(state: Column, iteration: Column) -> Column:
        previous = state["levels"]
        inliers = let(
            _moments(previous),
            lambda moments: _drop_outlier_levels(previous, moments, num_stddevs),
        )
        next_state = let(
            inliers,
            lambda x: make_state(x, iteration + (size(x) < size(previous)).cast("int")),
        )
        return when(state["rounds"] == iteration, next_state).otherwise(state)

    clipped = aggregate(
        lit(list(range(max_iterations))), make_state(col("levels"), lit(0)), clip_once
    )
    return (
        _collect_levels(levels, _DAY_KEYS)
        .select(*_DAY_KEYS, "total", inline(array(clipped)))
        .select(*_DAY_KEYS, "total", "rounds", inline(array(_moments(col("levels")))))
    )


def _clip_chunked_days(
    levels: DataFrame, num_stddevs: float, max_iterations: int
) -> DataFrame:
    def compute_daily_moments(df: DataFrame) -> DataFrame:
        return merge_moments(
            df.select(*_DAY_KEYS, inline(array(_moments(col("levels"))))), _DAY_KEYS
        )

    salted = levels.withColumn("chunk", pmod(xxhash64("price"), "chunks"))
    chunks = materialize(
        _collect_levels(salted, [*_DAY_KEYS, "chunk"]).select(*_DAY_KEYS, "levels")
    )
    daily_stats = materialize(
        compute_daily_moments(chunks).withColumns({"total": col("n"), "rounds": lit(0)})
    )
    for iteration in range(max_iterations):
        if daily_stats.filter(col("rounds") == iteration).isEmpty():
            break
        inliers = _drop_outlier_levels(
            col("levels"), struct("average", "variance"), num_stddevs
        )
        chunks = materialize(
            chunks.join(daily_stats, _DAY_KEYS).select(
                *_DAY_KEYS, inliers.alias("levels")
            )
        )
        previous_stats = daily_stats.select(
            *_DAY_KEYS, "total", "rounds", col("n").alias("n_before")
        )
        daily_stats = materialize(
            compute_daily_moments(chunks.filter(size("levels") > 0))
            .join(previous_stats, _DAY_KEYS)
            .withColumn(
                "rounds", col("rounds") + (col("n") < col("n_before")).cast("int")
            )
            .drop("n_before")
        )
    return daily_stats


def _collect_levels(levels: DataFrame, keys: list[str]) -> DataFrame:
    sorted_levels = sort_array(collect_list(struct("price", "n")))
    return levels.groupBy(*keys).agg(
        sorted_levels.alias("levels"), F.sum("n").alias("total")
    )


def _moments(levels: Column) -> Column:
    """Compute `n`, `average` and `variance` for an array of price levels, weighted by tick count."""

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            levels, lit(0.0), lambda acc, x: acc + x["n"] * term(x["price"])
        )

    def build_moments(n: Column, mean: Column) -> Column:
        variance = weighted_sum(lambda price: (price - mean) * (price - mean)) / n
        return struct(
            n.cast("bigint").alias("n"),
            mean.alias("average"),
            variance.alias("variance"),
        )

    return let(
        weighted_sum(lambda price: lit(1)),
        lambda n: let(
            weighted_sum(lambda price: price) / n, lambda mean: build_moments(n, mean)
        ),
    )


def _drop_outlier_levels(levels: Column, moments: Column, num_stddevs: float) -> Column:
    threshold = _allowed_distance(moments["variance"], num_stddevs)
    return F.filter(
        levels, lambda level: F.abs(level["price"] - moments["average"]) <= threshold
    )


def _allowed_distance(variance: Column, num_stddevs: float) -> Column:
    return num_stddevs * sqrt(variance) + TOLERANCE
