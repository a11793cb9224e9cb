"""Approximate profiling of the tick archive using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stack,
)

from tickloom.defaults import LATENESS_SECONDS
from tickloom.functions import times

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
LAG_QUANTILES = {"p50": 0.5, "p99": 0.99, "p999": 0.999}


def estimate_price_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate price percentiles per symbol and day, with relative rank error at most `1 / accuracy`."""
    return ticks.groupBy("symbol", times.utc_date("ts").alias("trade_date")).agg(
        count("*").alias("n"),
        *_approx_quantiles(col("price"), PRICE_QUANTILES, accuracy),
    )


def estimate_delivery_lag(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate hourly percentiles of delivery lag in microseconds, including invalid archive rows."""
    lag = times.micros_between("ts", "received_at")
    return (
        history.select("tick_id", "ts", "received_at")
        .distinct()
        .groupBy(_hour_start())
        .agg(
            count("*").alias("n"),
            count_if(lag > LATENESS_SECONDS * times.MICROS_PER_SECOND).alias(
                f"over_{LATENESS_SECONDS}s"
            ),
            *_approx_quantiles(lag, LAG_QUANTILES, accuracy),
        )
    )


def estimate_distinct_symbols(ticks: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate the number of distinct symbols per hour and per day using HyperLogLog.

    Daily sketches are unions of the hourly sketches. The default precision gives about 0.6% error.
    """
    hourly_sketches = ticks.groupBy(_hour_start()).agg(
        count("*").alias("n"), hll_sketch_agg("symbol", precision_bits).alias("sketch")
    )
    day_start = times.period_start("hour_start", times.DAY)
    periods = stack(lit(2), lit("hour"), col("hour_start"), lit("day"), day_start)
    distinct_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        hourly_sketches.select(
            "n", "sketch", periods.alias("resolution", "period_start")
        )
        .groupBy("resolution", "period_start")
        .agg(F.sum("n").alias("n"), distinct_count.alias("symbols"))
    )


def find_frequent_symbols(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every symbol with at least `min_share` of an hour's ticks, and none with under half of that.

    The frequent-items sketch is sized to keep the frequency error within a tenth of `min_share`.
    """
    top_k = expr(f"approx_top_k(symbol, {int(2 / min_share)}, {int(40 / min_share)})")
    return (
        ticks.groupBy(_hour_start())
        .agg(count("*").alias("total"), top_k.alias("top"))
        .select("hour_start", "total", inline("top").alias("symbol", "estimate"))
        .filter(col("estimate") >= 0.75 * min_share * col("total"))
        .select("hour_start", "symbol", "total", "estimate")
    )


def _hour_start() -> Column:
    return times.period_start("ts", times.HOUR).alias("hour_start")


def _approx_quantiles(
    value: Column, quantiles: dict[str, float], accuracy: int
) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
