"""Mean, variance and trend of clean ticks, per symbol and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
)

from tickloom.defaults import SLIDE_SECONDS, STATS_SECONDS, WINDOW_SECONDS
from tickloom.functions import times
from tickloom.functions.prices import mean_and_variance, trend_slope
from tickloom.operators.series import Series, row_number
from tickloom.operators.ticks import TICK_SERIES

RESOLUTIONS = {"minute": times.MINUTE, "hour": times.HOUR, "day": times.DAY}


def compute_price_moments(ticks: DataFrame) -> DataFrame:
    """Compute the count, sum, sum of squares, mean and variance of each symbol's prices."""
    n, average, variance = mean_and_variance()
    price = col("price")
    sums = F.sum(price).alias("price_sum"), F.sum(price * price).alias("square_sum")
    return ticks.groupBy("symbol").agg(n, *sums, average, variance)


def tumbling_stats(ticks: DataFrame, window_seconds: int = STATS_SECONDS) -> DataFrame:
    """Compute mean and variance per symbol and tumbling window. Supports streaming input."""
    return (
        ticks.groupBy("symbol", F.window("ts", f"{window_seconds} seconds"))
        .agg(*mean_and_variance())
        .select(
            "symbol", col("window.end").alias("window_end"), "n", "average", "variance"
        )
    )


def group_by_sliding_window(
    df: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> GroupedData:
    """Group rows by `symbol` and by the `window_end` of each sliding window containing their `ts`."""
    window_ends = explode(times.sliding_window_ends("ts", length, slide))
    return df.withColumn("window_end", window_ends).groupBy("symbol", "window_end")


def sliding_stats(
    ticks: DataFrame,
    length: int = WINDOW_SECONDS,
    slide: int = SLIDE_SECONDS,
    series: Series = TICK_SERIES,
) -> DataFrame:
    """Compute mean, variance and trend per symbol and sliding window, including partial windows.

    A constant offset in row numbers does not affect the slope, so ticks are numbered once per symbol
    rather than once per window, and every statistic is an ordinary mergeable aggregate.
    """
    numbered = series.annotate(ticks, position=row_number())
    return group_by_sliding_window(numbered, length, slide).agg(
        *mean_and_variance(), trend_slope().alias("trend")
    )


def compute_series_stats(
    ticks: DataFrame, series: Series, *extra_aggs: Column
) -> DataFrame:
    """Compute mean, variance and trend per series, plus `extra_aggs`, which may reference `position`."""
    numbered = series.annotate(ticks, position=row_number())
    return numbered.groupBy(*series.keys).agg(
        *mean_and_variance(), trend_slope().alias("trend"), *extra_aggs
    )


def collect_ordered_prices(
    ticks: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """Collect prices into a time-ordered array per symbol and sliding window.

    Row size grows with the window's tick count. For statistics use `sliding_stats`, which collects no prices.
    """
    sorted_ticks = sort_array(collect_list(struct("ts", "tick_id", "price")))
    slide_prices = (
        ticks.groupBy("symbol", times.period_start("ts", slide).alias("slide_start"))
        .agg(sorted_ticks["price"].alias("prices"))
        .withColumnRenamed("slide_start", "ts")
    )
    window_prices = flatten(sort_array(collect_list(struct("ts", "prices")))["prices"])
    return group_by_sliding_window(slide_prices, length, slide).agg(
        F.sum(size("prices")).alias("n"), window_prices.alias("prices")
    )


def compute_daily_trend(ticks: DataFrame) -> DataFrame:
    """Compute the first price, last price and trend per symbol and UTC day."""
    return compute_series_stats(
        ticks.withColumn("trade_date", times.utc_date("ts")),
        Series(["symbol", "trade_date"], TICK_SERIES.order),
        min_by("price", "position").alias("first_price"),
        max_by("price", "position").alias("last_price"),
    ).select("symbol", "trade_date", "n", "first_price", "last_price", "trend")


def compute_arrival_batch_stats(
    ticks: DataFrame, window_seconds: int = STATS_SECONDS
) -> DataFrame:
    """Compute stats per symbol and `received_at` window, and count ticks whose event time is outside it."""
    batch_end = times.period_end("received_at", window_seconds)
    out_of_window_count = count_if(times.period_end("ts", window_seconds) != batch_end)
    return ticks.groupBy("symbol", batch_end.alias("batch_end")).agg(
        *mean_and_variance(), out_of_window_count.alias("displaced")
    )


def merge_moments(
    partial_stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge a small number of partial `n`, `average` and `variance` aggregates per key.

    Variance is centred on the combined mean to avoid catastrophic cancellation. `extra_aggs` are appended.
    """
    n, average = col("n"), col("average")
    window = Window.partitionBy(*keys)
    deviation = average - col("mean")
    return (
        partial_stats.withColumn(
            "mean", F.sum(n * average).over(window) / F.sum(n).over(window)
        )
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            F.max("mean").alias("average"),
            (F.sum(n * (col("variance") + deviation * deviation)) / F.sum(n)).alias(
                "variance"
            ),
            *extra_aggs,
        )
    )


def roll_up_stats(ticks: DataFrame) -> DataFrame:
    """Roll up mean and variance per symbol by minute, hour and day. Ticks are aggregated only once."""
    minute = times.period_start("ts", times.MINUTE).alias("minute")
    periods = [
        struct(
            lit(name).alias("resolution"),
            times.period_start("minute", seconds).alias("period_start"),
        )
        for name, seconds in RESOLUTIONS.items()
    ]
    minute_stats = (
        ticks.groupBy("symbol", minute)
        .agg(*mean_and_variance())
        .withColumn("day", times.utc_date("minute"))
        .repartition("symbol", "day")
        .select("*", inline(array(*periods)))
    )
    return merge_moments(
        minute_stats, ["resolution", "symbol", "day", "period_start"]
    ).drop("day")


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Build one OHLC bar, with the mean price, for each symbol and minute that has ticks."""
    sort_key = struct(*TICK_SERIES.order)
    return (
        ticks.withColumn("bar_start", times.period_start("ts", times.MINUTE))
        .groupBy("symbol", "bar_start", times.utc_date("bar_start").alias("trade_date"))
        .agg(
            count("*").alias("n"),
            avg("price").alias("average"),
            min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", sort_key).alias("close_price"),
        )
    )


def find_most_volatile(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` symbols by high-to-low price ratio in each sliding window.

    Duplicate ticks do not affect the min or max, so the input need not be deduplicated.
    """
    low = col("low_price")
    high = col("high_price")
    rank_window = Window.partitionBy("window_end").orderBy(desc("swing"), "symbol")
    return (
        group_by_sliding_window(ticks)
        .agg(F.min("price").alias("low_price"), F.max("price").alias("high_price"))
        .filter((low > 0) & (low < high))
        .withColumn("swing", high / low)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("window_end", "place", "symbol", "low_price", "high_price", "swing")
    )
