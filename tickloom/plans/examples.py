"""Jobs that build the classifier's features, labels and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.defaults import FRAME_ROWS, HORIZON
from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.operators import examples
from tickloom.operators.bars import valid_bars
from tickloom.operators.series import rolling
from tickloom.operators.stats import sliding_stats
from tickloom.operators.ticks import clean_ticks
from tickloom.session import materialize, resolve_output_folder
from tickloom.sources.stored import KeyedTable, save
from tickloom.sources.tables import Tables

_BAR_COLUMNS = ("bar_id", "symbol", "ts")

# `newest_date` is the latest trade date among the bars an example depends on.
_DATED_EXAMPLE_SCHEMA = f"bar_id bigint, symbol string, {', '.join(f'{name} double' for name in FEATURE_COLUMNS)}, label int, newest_date date"


def forward_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the price is higher 10 bars later."""
    labelled_bars = examples.with_forward_labels(_read_bars(spark, data_dir))
    return labelled_bars.select(*_BAR_COLUMNS, "average", "later_average", "label")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance and trend over a rolling 30-bar window."""
    return examples.compute_rolling_features(_read_bars(spark, data_dir)).select(
        *_BAR_COLUMNS, "mean", "variance", "trend"
    )


def training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save training examples with L2-normalised features and a forward label."""
    training_examples = examples.build_bar_examples(_read_bars(spark, data_dir)).select(
        *_BAR_COLUMNS, *FEATURE_COLUMNS, "label"
    )
    return save(training_examples, resolve_output_folder(spark, out_dir) / "examples")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every example to one of five unshuffled, label-stratified folds."""
    labelled_bars = materialize(
        examples.build_bar_examples(_read_bars(spark, data_dir)).select(
            *_BAR_COLUMNS, "label"
        )
    )
    return examples.with_folds(labelled_bars).select(
        "bar_id", "symbol", "label", "fold"
    )


def window_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save training examples built from the same 30-second windows that the stream scores."""
    ticks = clean_ticks(Tables(spark, data_dir).read("tick_history"))
    return save(
        examples.build_window_examples(ticks),
        resolve_output_folder(spark, out_dir) / "window_examples",
    )


def training_set_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the training set incrementally, upserting only the examples affected by new bars.

    The first run initialises the table from all but the latest trade date before upserting. Later
    runs resume from the last processed date, inclusive, to pick up late-arriving bars. `refreshed`
    flags the examples that depend on a bar from the latest trade date.
    """
    minute_bars = Tables(spark, data_dir).read("minute_bars")
    trade_date = col("trade_date")
    max_trade_date = lit(minute_bars.agg(F.max(trade_date)).first()[0]).cast("date")
    newest_date = rolling(F.max(trade_date), before=FRAME_ROWS - 1, after=HORIZON)
    table = KeyedTable(
        resolve_output_folder(spark, out_dir) / "refreshed_examples",
        _DATED_EXAMPLE_SCHEMA,
        keys=["bar_id"],
    )

    last_processed_date = table.read().agg(F.max("newest_date")).first()[0]
    is_new = trade_date >= (
        max_trade_date if last_processed_date is None else lit(last_processed_date)
    )
    old_bars = valid_bars(minute_bars.filter(~is_new))
    new_bars = valid_bars(minute_bars.filter(is_new))
    if last_processed_date is None:
        table.replace(examples.build_bar_examples(old_bars, newest_date=newest_date))
    table.upsert(
        examples.build_incremental_examples(old_bars, new_bars, newest_date=newest_date)
    )
    return (
        table.read()
        .withColumn("refreshed", col("newest_date") == max_trade_date)
        .drop("newest_date")
    )


def feature_scale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature distributions between 30-bar training windows and 30-second scoring windows."""
    ticks = clean_ticks(Tables(spark, data_dir).read("tick_history"))
    training_features = examples.build_bar_examples(
        _read_bars(spark, data_dir)
    ).withColumn("source", lit("training"))
    scoring_features = examples.with_features(sliding_stats(ticks)).withColumn(
        "source", lit("scoring")
    )
    return examples.profile_features(
        training_features.unionByName(scoring_features, allowMissingColumns=True)
    )


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_bars(Tables(spark, data_dir).read("minute_bars"))
