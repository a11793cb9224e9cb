"""Features and labels for the price-direction classifier."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    lit,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import FRAME_ROWS, HORIZON
from tickloom.functions.joins import lookup
from tickloom.functions.prices import (
    FEATURE_COLUMNS,
    mean_and_variance,
    trend_slope,
    normalized_features,
)
from tickloom.operators.bars import STORED_BAR_SERIES
from tickloom.operators.series import (
    BoundedColumn,
    Series,
    ahead,
    behind,
    rolling,
    row_number,
    series_length,
)
from tickloom.operators.stats import group_by_sliding_window
from tickloom.operators.ticks import TICK_SERIES

NUM_FOLDS = 5


def with_features(df: DataFrame, mean: str = "average") -> DataFrame:
    """Add `FEATURE_COLUMNS`: the `mean`, variance and trend columns normalized to a unit vector.

    Training and scoring share this function, which keeps their feature order consistent.
    """
    return df.withColumns(normalized_features(col(mean), col("variance"), col("trend")))


def with_forward_labels(
    bars: DataFrame, series: Series = STORED_BAR_SERIES, horizon: int = HORIZON
) -> DataFrame:
    """Add `later_average` from `horizon` bars ahead and `label` (1 if higher). Drop bars without a future price."""
    return _label_bars(series.annotate(bars, later_average=ahead("average", horizon)))


def compute_rolling_features(
    bars: DataFrame,
    series: Series = STORED_BAR_SERIES,
    frame_rows: int = FRAME_ROWS,
    **columns: BoundedColumn,
) -> DataFrame:
    """Compute rolling `mean`, `variance` and `trend` over the last `frame_rows` bars, dropping incomplete frames.

    Additional `columns` are computed in the same pass.
    """
    windowed = series.annotate(
        bars,
        prices=rolling(collect_list("average"), before=frame_rows - 1),
        oldest=behind("average", frame_rows - 1),
        **columns,
    )
    complete_frames = windowed.filter(col("oldest").isNotNull())
    return complete_frames.withColumns(_frame_stats(frame_rows)).drop(
        "prices", "oldest"
    )


def build_bar_examples(
    bars: DataFrame,
    series: Series = STORED_BAR_SERIES,
    frame_rows: int = FRAME_ROWS,
    horizon: int = HORIZON,
    **columns: BoundedColumn,
) -> DataFrame:
    """Build `FEATURE_COLUMNS` and `label` for bars with a complete window frame and a future price."""
    windowed = compute_rolling_features(
        bars, series, frame_rows, later_average=ahead("average", horizon), **columns
    )
    examples = with_features(_label_bars(windowed), mean="mean")
    return examples.select(
        *series.keys, *series.order, *FEATURE_COLUMNS, "label", *columns
    )


def build_incremental_examples(
    old_bars: DataFrame,
    new_bars: DataFrame,
    frame_rows: int = FRAME_ROWS,
    horizon: int = HORIZON,
    **columns: BoundedColumn,
) -> DataFrame:
    """Build the examples added or changed by `new_bars`, using only the required old bars."""
    sort_key = struct(*STORED_BAR_SERIES.order)
    first_new = new_bars.groupBy("symbol").agg(F.min(sort_key).alias("first_new"))
    candidates = lookup(old_bars, first_new, ["symbol"])
    lookback = STORED_BAR_SERIES.last(
        candidates.filter(sort_key < col("first_new")), frame_rows - 1 + horizon
    )
    bars = (
        lookback.unionByName(candidates.filter(sort_key > col("first_new")))
        .select(*old_bars.columns, lit(False).alias("is_new"))
        .unionByName(new_bars.withColumn("is_new", lit(True)))
    )
    uses_new_bar = rolling(F.max("is_new"), before=frame_rows - 1, after=horizon)
    examples = build_bar_examples(
        bars, STORED_BAR_SERIES, frame_rows, horizon, changed=uses_new_bar, **columns
    )
    return examples.filter("changed").drop("changed")


def build_window_examples(ticks: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build examples from sliding windows, labelled by the price `horizon` ticks after each window's last tick."""
    numbered = TICK_SERIES.annotate(
        ticks, position=row_number(), later_price=ahead("price", horizon)
    )
    label = max_by(_direction_label("price", "later_price"), "position").alias("label")
    windows = group_by_sliding_window(numbered).agg(
        *mean_and_variance(), trend_slope().alias("trend"), label
    )
    examples = with_features(windows.filter(col("label").isNotNull()))
    return examples.select("symbol", "window_end", *FEATURE_COLUMNS, "label")


def with_folds(
    examples: DataFrame, series: Series = STORED_BAR_SERIES, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign examples to `num_folds` contiguous folds, stratified by symbol and label, larger folds first."""
    strata = Series([*series.keys, "label"], series.order)
    index = col("number") - 1
    stratum_size = col("length")
    base_size = floor(stratum_size / num_folds)
    num_large_folds = stratum_size % num_folds
    fold = when(
        index < num_large_folds * (base_size + 1), index / (base_size + 1)
    ).otherwise((index - num_large_folds) / base_size)
    return (
        strata.annotate(examples, number=row_number(), length=series_length())
        .withColumn("fold", floor(fold).cast("int"))
        .drop("number", "length")
    )


def profile_features(vectors: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of each feature per `source`."""
    profiles = [
        struct(
            lit(feature).alias("feature"),
            count("*").alias("n"),
            avg(feature).alias("mean"),
            stddev_pop(feature).alias("deviation"),
            F.min(feature).alias("lowest"),
            F.max(feature).alias("highest"),
        )
        for feature in FEATURE_COLUMNS
    ]
    by_source = vectors.groupBy("source").agg(array(*profiles).alias("profiles"))
    return by_source.select("source", inline("profiles"))


def _frame_stats(frame_rows: int) -> dict[str, Column]:
    """Return mean, variance and trend expressions for `prices`, an array of exactly `frame_rows` prices.

    The sums are unrolled so that Spark can use codegen. Prices are offset by the current bar's price,
    which avoids catastrophic cancellation for large prices and gives exactly 0 variance for constant ones.
    """
    offsets = [f"(get(prices, {index}) - average)" for index in range(frame_rows)]
    centred_indices = [
        f"{index - (frame_rows - 1) / 2}D" for index in range(frame_rows)
    ]

    def mean_of(terms: Iterable[str]) -> Column:
        return expr(" + ".join(terms)) / frame_rows

    mean_offset = mean_of(offsets)
    variance = mean_of(f"{offset} * {offset}" for offset in offsets) - F.pow(
        mean_offset, 2
    )
    covariance = mean_of(
        f"{offset} * {index}" for offset, index in zip(offsets, centred_indices)
    )
    return {
        "mean": col("average") + mean_offset,
        "variance": variance,
        "trend": try_divide(covariance, variance),
    }


def _label_bars(bars: DataFrame) -> DataFrame:
    eligible_bars = bars.filter(col("later_average").isNotNull())
    return eligible_bars.withColumn(
        "label", _direction_label("average", "later_average")
    )


def _direction_label(current_col: str, future_col: str) -> Column:
    return (col(future_col) > col(current_col)).cast("int")
