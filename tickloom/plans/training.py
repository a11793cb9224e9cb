"""Jobs for classifier training, model selection and validation.

`landmarks` and `grid_lines` control how closely a model approximates the exact kernel SVM; see
`ApproximationConfig`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    unix_seconds,
)

from tickloom.defaults import HISTORY_DAYS, HISTORY_END, HORIZON, LATENESS_SECONDS
from tickloom.functions.joins import lookup
from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.ml.linear import describe_linear, fit_linear
from tickloom.ml.models import ModelStore, select_latest_model, read_catalog
from tickloom.ml.scoring import score, score_by_model_id
from tickloom.ml.selection import GridSearch, grid_search_per_symbol, walk_forward
from tickloom.ml.training import (
    COST,
    GAMMA,
    GRID_LINES,
    LANDMARKS,
    ApproximationConfig,
    fit_classifier,
    fit_models_by_key,
    summarise_examples,
)
from tickloom.operators import bars
from tickloom.operators.examples import (
    NUM_FOLDS,
    build_bar_examples,
    with_features,
    with_folds,
)
from tickloom.operators.messages import decode_traced_signals
from tickloom.operators.series import Series, ahead
from tickloom.operators.watchlist import get_latest_commands
from tickloom.session import cached, materialize, resolve_output_folder
from tickloom.sources.folders import Folder
from tickloom.sources.ledger import JsonStateStore
from tickloom.sources.stored import save
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FileTopic
from tickloom.streaming.analytics import make_signal_publisher, start_windows
from tickloom.streaming.replay import iter_backlog_chunks
from tickloom.streaming.retraining import OnlineTrainer
from tickloom.streaming.run import StreamRun

MODEL_NAME = "direction"


def model_training_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = MODEL_NAME,
    end_date: str = HISTORY_END,
    days: int = HISTORY_DAYS,
    symbols: Sequence[str] = (),
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Train from raw daily responses: run a grid search, save the best model and predict in-sample.

    A single model is fitted across `symbols`, or across all symbols if none are given.
    """
    responses = Tables(spark, data_dir).read("bar_responses")
    out = resolve_output_folder(spark, out_dir)
    if symbols:
        responses = responses.filter(col("symbol").isin(*symbols))
    examples = _build_examples_from_responses(responses, end_date, days, out)
    best_model, gamma, cost = GridSearch(
        examples, detail=ApproximationConfig(landmarks, grid_lines)
    ).refit_best()
    store = ModelStore(out / "models")
    store.save(best_model, model_name)
    return score(examples, store.load(model_name)).select(
        *bars.SYMBOL_DAY_KEYS,
        "bar_index",
        "label",
        "prediction",
        lit(gamma).alias("gamma"),
        lit(cost).alias("c"),
    )


def chosen_symbols_training_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = MODEL_NAME,
    end_date: str = HISTORY_END,
    days: int = HISTORY_DAYS,
    symbols: Sequence[str] = (),
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Train a separate model for each of `symbols`, defaulting to the active watchlist.

    Each symbol's best model is saved as `<model_name>/<symbol>` and scores that symbol's examples.
    Symbols with fewer than five examples of either label are written to `untrained_symbols` instead.
    """
    if not model_name or "/" in model_name:
        raise ValueError("the models need a name without a slash")
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    if symbols:
        target_symbols = spark.range(1).select(
            explode(lit(sorted(set(symbols)))).alias("symbol")
        )
    else:
        target_symbols = (
            get_latest_commands(tables.read("watch_commands"))
            .filter("active")
            .select("symbol")
        )
    examples = _build_examples_from_responses(
        lookup(tables.read("bar_responses"), target_symbols, ["symbol"], "semi"),
        end_date,
        days,
        out,
    )

    count_exprs = {
        "up": count_if(col("label") == 1),
        "not_up": count_if(col("label") == 0),
    }
    label_counts = examples.groupBy("symbol").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    skipped_symbols = (
        target_symbols.join(label_counts, "symbol", "left")
        .fillna(0)
        .filter(least(*count_exprs) < NUM_FOLDS)
    )
    examples = lookup(
        examples, save(skipped_symbols, out / "untrained_symbols"), ["symbol"], "anti"
    )

    store = ModelStore(out / "models")
    model_name_col = concat(lit(f"{model_name}/"), "symbol")
    best_models = materialize(
        grid_search_per_symbol(
            examples, detail=ApproximationConfig(landmarks, grid_lines)
        )
    )
    store.save(best_models, model_name_col)
    search_result = struct("gamma", "c", "cv_accuracy").alias("choice")
    models = store.current().join(
        best_models.select(model_name_col.alias("model_name"), "symbol", search_result),
        "model_name",
    )
    scored = score_by_model_id(
        lookup(examples, models.select("symbol", "model_id", "choice"), ["symbol"]),
        models,
    )
    return scored.select(
        *bars.SYMBOL_DAY_KEYS, "bar_index", "label", "choice.*", "prediction"
    )


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = MODEL_NAME,
    gamma: float = GAMMA,
    cost: float = COST,
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Fit one sigmoid-kernel SVM to the bar history, save it and predict in-sample."""
    examples = _examples(spark, data_dir)
    store = ModelStore(resolve_output_folder(spark, out_dir) / "models")
    store.save(
        fit_classifier(
            examples, gamma, cost, ApproximationConfig(landmarks, grid_lines)
        ),
        model_name,
    )
    scored = score(examples, store.load(model_name))
    return scored.select("bar_id", "symbol", "label", "margin", "prediction")


def grid_search(
    spark: SparkSession,
    data_dir: str,
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Cross-validate all 30 combinations of gamma and cost, and report which is best."""
    examples = _build_examples_with_folds(
        _read_bars(spark, data_dir), bars.STORED_BAR_SERIES
    )
    return GridSearch(
        examples, detail=ApproximationConfig(landmarks, grid_lines)
    ).scores()


def per_symbol_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    least_per_label: int = 5,
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Fit a classifier for each symbol, save it under the symbol's name and predict in-sample."""
    examples = _examples(spark, data_dir)
    approx_config = ApproximationConfig(landmarks, grid_lines)
    grid_cells = summarise_examples(examples, ["symbol"], approx_config)
    store = ModelStore(resolve_output_folder(spark, out_dir) / "symbol_models")
    store.save(
        fit_models_by_key(
            grid_cells,
            ["symbol"],
            least_per_label=least_per_label,
            detail=approx_config,
        ),
        col("symbol"),
    )

    train_counts = examples.groupBy("symbol").agg(count("*").alias("train_rows"))
    models = store.current()
    symbol_models = models.select(col("model_name").alias("symbol"), "model_id").join(
        train_counts, "symbol"
    )
    scored = score_by_model_id(lookup(examples, symbol_models, ["symbol"]), models)
    return scored.select("bar_id", "symbol", "label", "train_rows", "prediction")


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Retrain on the data available at the start of each week, and predict that week."""
    examples = build_bar_examples(
        _read_bars(spark, data_dir), labelled_at=ahead("ts", HORIZON)
    )
    return walk_forward(
        materialize(examples), ApproximationConfig(landmarks, grid_lines)
    ).select("bar_id", "symbol", "week_start", "train_rows", "label", "prediction")


def linear_svm_baseline(
    spark: SparkSession, data_dir: str, cost: float = COST
) -> DataFrame:
    """Fit a linear SVM to convergence as a baseline for the kernel model."""
    examples = _examples(spark, data_dir)
    return describe_linear(examples, fit_linear(examples, cost), cost)


def train_then_score_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = MODEL_NAME,
    final: bool = True,
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Fit a model to the bar history, save it, and score the tick topic with the saved model.

    Returns the union of the scored examples and the published signals. The model version is pinned in
    the stream's checkpoint: a resumed run skips training and reuses the same model.
    """
    examples = _examples(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    store = ModelStore(out / "models")

    def train_and_save() -> int:
        store.save(
            fit_classifier(examples, detail=ApproximationConfig(landmarks, grid_lines)),
            model_name,
        )
        return store.load(model_name).model_id

    model = store.load_version(
        JsonStateStore(out / "checkpoints" / "model").settle(train_and_save)
    )
    records = Tables(spark, data_dir).stream("tick_records")
    topic = FileTopic(out / "topics", "signals")
    with StreamRun(out / "checkpoints", final=final) as run:
        start_windows(
            run, records, out, [make_signal_publisher(topic, model, traced=True)]
        )

    scored_signals = with_features(decode_traced_signals(topic.read())).withColumns(
        {
            "source": lit("stream"),
            "row_id": unix_seconds("window_end"),
            "prediction": col("prediction").cast("int"),
        }
    )
    scored_examples = score(examples, model).withColumns(
        {"source": lit("training"), "row_id": col("bar_id")}
    )
    return scored_examples.unionByName(scored_signals, allowMissingColumns=True).select(
        "source", "symbol", "row_id", *FEATURE_COLUMNS, "label", "margin", "prediction"
    )


def online_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = 3,
    lateness: int = LATENESS_SECONDS,
    final: bool = True,
    landmarks: int = LANDMARKS,
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Score the tick topic in a single stream that continually retrains its model.

    Starts from the latest landed model. Landed records are processed in `deliveries` chunks, in offset
    order across all files; the first run on an `out_dir` fixes that number. Windows close only after a
    complete chunk, and ticks that arrive after their windows have closed are written to `late_ticks`.
    Returns each signal with its model and its eventual label.
    """
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    store = ModelStore(out / "models")
    if store.history().isEmpty():
        store.add(
            select_latest_model(read_catalog(tables)).withColumn(
                "model_name", lit(MODEL_NAME)
            )
        )
    trainer = OnlineTrainer(
        store, MODEL_NAME, out, detail=ApproximationConfig(landmarks, grid_lines)
    )
    chunks = iter_backlog_chunks(
        out / "checkpoints", tables.read("tick_records"), col("msg_offset"), deliveries
    )
    for chunk_index, (checkpoints, chunk_filter) in enumerate(chunks):
        with StreamRun(checkpoints, lateness) as run:
            log = trainer.start(
                run, tables.stream("tick_records").filter(chunk_filter), chunk_index
            )
        log.end_delivery(chunk_index)
    if final:
        log.close_all()
    return trainer.read()


def _build_examples_from_responses(
    responses: DataFrame, end_date: str, days: int, out: Folder
) -> DataFrame:
    """Build examples with fold assignments from the responses in a date range, and save rejected responses."""
    in_range = responses.filter(
        col("request_date").isin(bars.get_request_dates(end_date, days))
    )
    with cached(bars.validate_responses(in_range)) as validated:
        save(bars.rejected_responses(validated), out / "rejected_responses")
        return _build_examples_with_folds(
            bars.extract_latest_bars(validated), bars.FETCHED_BAR_SERIES
        )


def _build_examples_with_folds(valid_bars: DataFrame, series: Series) -> DataFrame:
    with cached(build_bar_examples(valid_bars, series)) as examples:
        return materialize(with_folds(examples, series))


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.valid_bars(Tables(spark, data_dir).read("minute_bars"))


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_bar_examples(_read_bars(spark, data_dir)))
