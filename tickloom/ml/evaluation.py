"""Evaluation metrics for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    rint,
    size,
    struct,
    try_divide,
    var_pop,
)

from tickloom.functions.prices import FEATURE_COLUMNS, trend_slope, truncate_price
from tickloom.ml.models import KernelModel
from tickloom.ml.scoring import score, score_by_every_model
from tickloom.operators.examples import with_features
from tickloom.operators.outcomes import confusion_counts, hit_rate_aggregates
from tickloom.operators.series import Series, row_number, running_sum
from tickloom.operators.stats import group_by_sliding_window
from tickloom.operators.ticks import TICK_SERIES
from tickloom.session import materialize

# Margins that agree to this many decimals count as tied when ranking examples.
MARGIN_DECIMALS = 6


def summarise_margins(examples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each model's support vector count, number of up predictions and mean margin."""
    margin_stats = (
        score_by_every_model(examples.select(*FEATURE_COLUMNS), catalog)
        .groupBy("model_id")
        .agg(
            F.count("*").alias("examples"),
            F.sum("prediction").alias("predicted_up"),
            avg("margin").alias("mean_margin"),
        )
    )
    return (
        catalog.withColumn("vectors", size("vectors").cast("bigint"))
        .join(margin_stats, "model_id", "left")
        .fillna({"examples": 0, "predicted_up": 0})
        .select(
            "model_name",
            "model_id",
            "gamma",
            "intercept",
            "vectors",
            *margin_stats.columns[1:],
        )
    )


def compare_models(examples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute confusion counts, accuracy and ROC AUC for every model.

    AUC uses a cumulative count over each model's distinct margins, which avoids pairwise comparisons.
    """
    counts = confusion_counts(col("prediction") == 1, col("label") == 1)
    counts_by_margin = materialize(
        score_by_every_model(examples.select("label", *FEATURE_COLUMNS), catalog)
        .groupBy("model_id", rint(col("margin") * 10**MARGIN_DECIMALS).alias("level"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    positives = (col("true_up") + col("missed_up")).cast("double")
    negatives = col("false_up") + col("true_not_up")
    u_statistic = F.sum(positives * (col("others_so_far") - negatives / 2))
    return (
        Series(["model_id"], ["level"])
        .annotate(counts_by_margin, others_so_far=running_sum(negatives))
        .groupBy("model_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            (
                (F.sum("true_up") + F.sum("true_not_up")) / F.sum(positives + negatives)
            ).alias("accuracy"),
            try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
        )
        .join(catalog.select("model_id", "model_name"), "model_id")
        .select("model_id", "model_name", *counts, "accuracy", "auc")
    )


def replay_scores(examples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the hit rate and accuracy for each model and symbol."""
    scored_count, *metrics = hit_rate_aggregates(
        col("prediction") == 1, col("label") == 1
    )
    return (
        score_by_every_model(
            examples.select("symbol", "label", *FEATURE_COLUMNS), catalog
        )
        .groupBy("model_id", "symbol")
        .agg(scored_count, F.sum("prediction").alias("predicted_up"), *metrics)
    )


def truncation_effect(ticks: DataFrame, model: KernelModel) -> DataFrame:
    """Compare each symbol's signals on exact and integer-truncated prices, computing both in one pass."""
    price_variants = {"exact": col("price"), "cut": truncate_price(col("price"))}
    windows = group_by_sliding_window(
        TICK_SERIES.annotate(ticks, position=row_number())
    ).agg(
        *(
            struct(
                avg(price).alias("average"),
                var_pop(price).alias("variance"),
                trend_slope(price).alias("trend"),
            ).alias(variant)
            for variant, price in price_variants.items()
        )
    )
    for variant in price_variants:
        scored = score(with_features(windows.select("*", f"{variant}.*")), model)
        windows = scored.select(
            *windows.columns, col("prediction").alias(f"{variant}_prediction")
        )
    return windows.groupBy("symbol").agg(
        F.count("*").alias("windows"),
        count_if(col("exact.trend").isNotNull() & col("cut.trend").isNull()).alias(
            "flattened"
        ),
        count_if(col("exact_prediction") != col("cut_prediction")).alias("flipped"),
        avg(F.abs(col("exact.average") - col("cut.average"))).alias("mean_shift"),
    )
