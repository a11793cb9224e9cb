"""Evaluate published predictions against subsequent price movements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tickloom.defaults import HORIZON
from tickloom.functions import times
from tickloom.functions.prices import has_symbol
from tickloom.operators.series import (
    INTERLEAVED_SERIES,
    RunningColumn,
    ahead,
    behind,
    interleave,
)

SWEEP_HORIZONS = (1, 5, 10, 30, 100)


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep logged predictions with a symbol and a value of 0 or 1. Does not deduplicate; supports streaming."""
    valid = prediction_log.filter(has_symbol() & col("prediction").isin("0", "1"))
    return valid.withColumn("prediction", (col("prediction") == "1").cast("int"))


def with_horizon_ticks(
    predictions: DataFrame,
    ticks: DataFrame,
    horizons: Sequence[int],
    **columns: RunningColumn,
) -> DataFrame:
    """Add each prediction's preceding tick as `anchor` and the tick at each horizon as `later_<h>`.

    These are structs of `tick_id` and `price`, null if the archive has no such tick. Additional `columns`
    are computed in the same pass, over the interleaved ticks and predictions.
    """
    timeline = interleave(
        predictions.withColumnRenamed("window_end", "ts"),
        "prediction_id",
        ticks.select(
            "symbol", "ts", "tick_id", struct("tick_id", "price").alias("tick")
        ),
        "tick_id",
    )
    window_cols = {
        "anchor": behind("tick", skip_nulls=True),
        **{
            f"later_{horizon}": ahead("tick", horizon, skip_nulls=True)
            for horizon in horizons
        },
        **columns,
    }
    return (
        INTERLEAVED_SERIES.annotate(timeline, **window_cols)
        .filter(col("prediction_id").isNotNull())
        .withColumnRenamed("ts", "window_end")
        .select(*predictions.columns, *window_cols)
    )


def price_rose_after(horizon: int) -> Column:
    """Return whether the price at `horizon` exceeds the anchor price, or null if unknown.

    Requires the columns added by `with_horizon_ticks`.
    """
    return col(f"later_{horizon}.price") > col("anchor.price")


def compute_prediction_outcomes(
    predictions: DataFrame,
    ticks: DataFrame,
    horizon: int = HORIZON,
    **columns: RunningColumn,
) -> DataFrame:
    """Return the predictions with a known outcome, along with their anchor and horizon prices."""
    horizon_tick = col(f"later_{horizon}")
    return (
        with_horizon_ticks(predictions, ticks, [horizon], **columns)
        .filter(price_rose_after(horizon).isNotNull())
        .select(
            *predictions.columns,
            col("anchor.tick_id").alias("anchor_tick_id"),
            col("anchor.price").alias("anchor_price"),
            horizon_tick["tick_id"].alias("later_tick_id"),
            horizon_tick["price"].alias("later_price"),
            price_rose_after(horizon).alias("rose"),
            *columns,
        )
    )


def confusion_counts(predicted_up: Column, actual_up: Column) -> dict[str, Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    return {
        "true_up": count_if(predicted_up & actual_up),
        "false_up": count_if(predicted_up & ~actual_up),
        "missed_up": count_if(~predicted_up & actual_up),
        "true_not_up": count_if(~predicted_up & ~actual_up),
    }


def hit_rate_aggregates(predicted_up: Column, actual_up: Column) -> list[Column]:
    """Return aggregate expressions for `scored`, `hits`, `hit_rate` and `accuracy`.

    A hit is a true positive: an up prediction followed by a rise. True negatives improve only accuracy.
    """
    scored = F.count("*")
    hits = count_if(predicted_up & actual_up)
    return [
        scored.alias("scored"),
        hits.alias("hits"),
        (hits / scored).alias("hit_rate"),
        (count_if(predicted_up == actual_up) / scored).alias("accuracy"),
    ]


def compute_hit_rates(outcomes: DataFrame) -> DataFrame:
    """Compute hit rate and accuracy per symbol."""
    return outcomes.groupBy("symbol").agg(
        *hit_rate_aggregates(col("prediction") == 1, col("rose"))
    )


def sweep_horizons(
    predictions: DataFrame, ticks: DataFrame, horizons: Sequence[int] = SWEEP_HORIZONS
) -> DataFrame:
    """Compute confusion matrix counts and hit rate per day and horizon, evaluating all horizons in one pass."""
    outcomes = [
        struct(lit(h).alias("horizon"), price_rose_after(h).alias("rose"))
        for h in horizons
    ]
    counts = confusion_counts(col("prediction") == 1, col("rose"))
    return (
        with_horizon_ticks(predictions, ticks, horizons)
        .select("window_end", "prediction", inline(array(*outcomes)))
        .filter(col("rose").isNotNull())
        .groupBy(times.utc_date("window_end").alias("trade_date"), "horizon")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (counts["true_up"] / F.count("*")).alias("hit_rate"),
        )
    )
