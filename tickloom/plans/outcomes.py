"""Jobs that evaluate the published predictions against the tick archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import HORIZON
from tickloom.operators import outcomes
from tickloom.operators.backtest import backtest
from tickloom.operators.ticks import clean_ticks
from tickloom.sources.tables import Tables


def prediction_outcomes(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Join each prediction to its as-of price and the price `horizon` ticks later."""
    return outcomes.compute_prediction_outcomes(
        *_read_predictions_and_ticks(spark, data_dir), horizon
    )


def hit_rate(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Compute the dashboard's hit rate and the classification accuracy per symbol."""
    return outcomes.compute_hit_rates(prediction_outcomes(spark, data_dir, horizon))


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion counts and hit rates for several prediction horizons."""
    return outcomes.sweep_horizons(*_read_predictions_and_ticks(spark, data_dir))


def signal_backtest(
    spark: SparkSession, data_dir: str, hold: int = HORIZON
) -> DataFrame:
    """Backtest buying on up predictions, holding one share at a time for `hold` ticks."""
    return backtest(*_read_predictions_and_ticks(spark, data_dir), hold)


def _read_predictions_and_ticks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    predictions = outcomes.filter_valid_predictions(
        tables.read("prediction_log")
    ).distinct()
    return predictions, clean_ticks(tables.read("tick_history"))
