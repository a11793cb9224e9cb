"""The dashboard's six metric time series per symbol, and the views derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.defaults import CHART_POINTS, HORIZON
from tickloom.functions.joins import lookup
from tickloom.functions.times import format_clock_time
from tickloom.operators.outcomes import hit_rate_aggregates
from tickloom.operators.series import Series, ahead, behind, row_number

# Maps each metric to its source topic and message field.
METRICS = {
    "price": ("ticks", "price"),
    "average": ("stats", "average"),
    "variance": ("stats", "variance"),
    "window_average": ("signals", "average"),
    "window_variance": ("signals", "variance"),
    "trend": ("signals", "trend"),
}

POINTS_BY_TIME = Series(
    ["symbol", "metric"], ["point_time", "envelope_id"], ["envelope_id"]
)
POINTS_BY_ARRIVAL = Series(["symbol", "metric"], ["received_at", "envelope_id"])
MESSAGES_BY_ARRIVAL = Series(["symbol"], ["received_at", "envelope_id"])


def unpivot_metrics(messages: DataFrame) -> DataFrame:
    """Unpivot routed messages into one row per `metric` with a non-null `value`. Supports streaming."""
    metric_structs = [
        struct(lit(name).alias("metric"), _metric_value(name).alias("value"))
        for name in METRICS
    ]
    return (
        _filter_timestamped(messages)
        .select("*", inline(array(*metric_structs)))
        .filter(col("value").isNotNull())
        .drop("topic", *{field for _, field in METRICS.values()})
    )


def with_time_labels(points: DataFrame) -> DataFrame:
    """Add `time_label`, each point's time formatted for the chart axis."""
    return points.withColumn("time_label", format_clock_time(col("point_time")))


def select_metric(messages: DataFrame, metric: str) -> DataFrame:
    """Return all points of one metric, numbered per symbol by event time and labelled for charting."""
    if metric not in METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose one of {', '.join(METRICS)}"
        )
    topic, _ = METRICS[metric]
    points = unpivot_metrics(messages.filter(col("topic") == topic)).filter(
        col("metric") == metric
    )
    return with_time_labels(POINTS_BY_TIME.annotate(points, point_no=row_number()))


def get_latest_points(points: DataFrame, num_points: int = CHART_POINTS) -> DataFrame:
    """Return the latest `num_points` points of each series by event time, numbered oldest first."""
    return POINTS_BY_TIME.last(points, num_points, number="point_no")


def filter_current_subscription(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows received during their symbol's current subscription. Unsubscribing discards its history."""
    subscribed = lookup(df, watchlist, ["symbol"]).filter(
        col("received_at") >= col("watched_since")
    )
    return subscribed.select(df.columns)


def exclude_current_subscription(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the rows that `filter_current_subscription` drops."""
    is_current = coalesce(col("received_at") >= col("watched_since"), lit(False))
    return (
        lookup(df, watchlist, ["symbol"], "left").filter(~is_current).select(df.columns)
    )


def build_snapshot(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per watchlist symbol with the latest value of each metric."""
    sort_key = struct(*POINTS_BY_TIME.order)
    latest_values = [
        max_by(
            _metric_value(name), when(_metric_value(name).isNotNull(), sort_key)
        ).alias(name)
        for name in METRICS
    ]
    point_count = sum(_metric_value(name).isNotNull().cast("int") for name in METRICS)
    snapshot = (
        filter_current_subscription(
            _filter_timestamped(messages).withColumn("points", point_count), watchlist
        )
        .groupBy("symbol")
        .agg(
            *latest_values,
            F.sum("points").alias("points"),
            F.max(when(col("points") > 0, col("received_at"))).alias(
                "last_received_at"
            ),
        )
    )
    return (
        watchlist.select("symbol")
        .join(snapshot, "symbol", "left")
        .fillna({"points": 0})
    )


def align_with_prices(messages: DataFrame) -> DataFrame:
    """Return each price point with the other metrics forward-filled in arrival order."""
    id_cols = ["envelope_id", "symbol", "received_at"]
    wide = _filter_timestamped(messages).select(
        *id_cols, *(_metric_value(name).alias(name) for name in METRICS)
    )
    forward_fills = {
        name: behind(name, skip_nulls=True) for name in METRICS if name != "price"
    }
    return MESSAGES_BY_ARRIVAL.annotate(wide, **forward_fills).filter(
        col("price").isNotNull()
    )


def compute_prediction_score(messages: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute the fraction of scored predictions that are true positives per symbol, using arrival order."""
    timeline = messages.select(
        "symbol", *MESSAGES_BY_ARRIVAL.order, "price", "prediction"
    )
    actual_up = col("later") > col("anchor")
    return (
        MESSAGES_BY_ARRIVAL.annotate(
            timeline,
            anchor=behind("price", skip_nulls=True),
            later=ahead("price", horizon, skip_nulls=True),
        )
        .filter(col("prediction").isin("0", "1") & actual_up.isNotNull())
        .groupBy("symbol")
        .agg(*hit_rate_aggregates(col("prediction") == "1", actual_up))
        .select("symbol", "scored", "hits", col("hit_rate").alias("score"))
    )


def _filter_timestamped(messages: DataFrame) -> DataFrame:
    return messages.filter(col("point_time").isNotNull())


def _metric_value(metric: str) -> Column:
    topic, field = METRICS[metric]
    return when(col("topic") == topic, col(field))
