"""Jobs that apply and compare the stored models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.ml import evaluation
from tickloom.ml.models import (
    KernelModel,
    ModelStore,
    NoModelError,
    load_latest_model,
    read_catalog,
)
from tickloom.ml.scoring import score
from tickloom.operators.bars import valid_bars
from tickloom.operators.examples import (
    build_bar_examples,
    compute_rolling_features,
    build_window_examples,
    with_features,
)
from tickloom.operators.stats import sliding_stats
from tickloom.operators.ticks import clean_ticks
from tickloom.session import resolve_output_folder
from tickloom.sources.stored import save
from tickloom.sources.tables import Tables


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether the price will rise for each bar with a full rolling window, using the latest model."""
    tables = Tables(spark, data_dir)
    bar_features = with_features(
        compute_rolling_features(valid_bars(tables.read("minute_bars"))), mean="mean"
    )
    return _apply_latest_model(tables, bar_features, score).select(
        "bar_id", "symbol", "ts", "margin", "prediction"
    )


def signal_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the signals table from the full tick archive using the latest model."""
    tables = Tables(spark, data_dir)
    window_features = with_features(
        sliding_stats(clean_ticks(tables.read("tick_history")))
    )
    signals = _apply_latest_model(tables, window_features, score).select(
        "symbol", "window_end", "average", "variance", "trend", "margin", "prediction"
    )
    return save(signals, resolve_output_folder(spark, out_dir) / "signals")


def truncation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the wire format's truncation of prices to integers affects each symbol's signals."""
    tables = Tables(spark, data_dir)
    ticks = clean_ticks(tables.read("tick_history"))
    return _apply_latest_model(tables, ticks, evaluation.truncation_effect)


def model_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the catalog's models to a store, and summarise margins over all examples for the latest model per name."""
    tables = Tables(spark, data_dir)
    store = ModelStore(resolve_output_folder(spark, out_dir) / "models")
    store.add(read_catalog(tables))
    examples = build_bar_examples(valid_bars(tables.read("minute_bars")))
    return evaluation.summarise_margins(examples, store.current())


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on the bar history by confusion counts, accuracy and ROC AUC."""
    tables = Tables(spark, data_dir)
    examples = build_bar_examples(valid_bars(tables.read("minute_bars")))
    return evaluation.compare_models(examples, read_catalog(tables))


def model_replay_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate per model and symbol over the tick archive."""
    tables = Tables(spark, data_dir)
    examples = build_window_examples(clean_ticks(tables.read("tick_history")))
    return evaluation.replay_scores(examples, read_catalog(tables))


def _apply_latest_model(
    tables: Tables,
    df: DataFrame,
    apply_model: Callable[[DataFrame, KernelModel], DataFrame],
) -> DataFrame:
    """Apply the latest model to `df`. If no model exists, return an empty DataFrame with the output schema."""
    try:
        model = load_latest_model(read_catalog(tables))
    except NoModelError:
        return apply_model(
            df.limit(0), KernelModel(gamma=0.0, intercept=0.0, vectors=[])
        )
    return apply_model(df, model)
