"""Classifier tests. There is no exact expected result, so check optimality, held-out accuracy and a baseline rule."""

import itertools
import math
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from tests.awkward import make_edge_case_tables, make_trending_tables
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    timestamp_at,
    write_input_tables,
    make_tick_records,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.ml.linear import describe_linear, fit_linear
from tickloom.ml.models import KernelModel, ModelStore, NoModelError, read_catalog
from tickloom.ml.numerics import (
    fit_kernel_grid,
    fit_kernel_svm,
    fit_linear_svm,
    compute_grid_margins,
    compute_margins,
)
from tickloom.ml.scoring import score, score_by_every_model
from tickloom.ml.selection import COST_EXPONENTS, GAMMA_EXPONENTS, GridSearch
from tickloom.ml.training import (
    COST,
    GAMMA,
    LANDMARKS,
    ApproximationConfig,
    fit_classifier,
    summarise_examples,
)
from tickloom.operators.messages import decode_traced_signals
from tickloom.plans import scoring, training
from tickloom.plans.bars_sql import BARS_IN_RANGE
from tickloom.plans.common_sql import with_features
from tickloom.plans.examples_sql import BAR_EXAMPLES, FOLDS, FRAMED_BARS, framed_bars
from tickloom.plans.streams_sql import SIGNAL_MESSAGES
from tickloom.sources.stored import load
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FileTopic


def make_unit_sphere_examples(spark, count, label_condition, seed=0):
    """Generate random examples on the unit sphere, labelled by a SQL condition."""
    raw_df = spark.range(0, count, 1, 4).selectExpr(
        "id",
        *(
            f"{func}({seed + 10 * i}) as v{i}"
            for i, func in enumerate(["rand", "rand", "randn"])
        ),
    )
    feature_exprs = (
        f"v{i} / sqrt(v0 * v0 + v1 * v1 + v2 * v2) as {name}"
        for i, name in enumerate(FEATURE_COLUMNS)
    )
    return raw_df.selectExpr("id", *feature_exprs).withColumn(
        "label", expr(label_condition).cast("int")
    )


def objective(points, labels, costs, weights, intercept):
    hinge_losses = np.maximum(0, 1 - (2 * labels - 1) * (points @ weights + intercept))
    return weights @ weights / 2 + costs @ hinge_losses


def accuracy_gain_over_baseline(result, examples, join_keys=("bar_id",)):
    """Return the accuracy gain over a baseline that predicts up when the normalized trend exceeds 0.1."""
    joined_pdf = result.to_pandas().merge(
        examples.to_pandas()[[*join_keys, "x_trend"]], on=list(join_keys)
    )
    return (joined_pdf.prediction == joined_pdf.label).mean() - (
        (joined_pdf.x_trend > 0.1) == joined_pdf.label
    ).mean()


@pytest.fixture(scope="module", params=["sample", "odd rows"])
def bars_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_input_tables(
        tmp_path_factory.mktemp("trending"), **make_trending_tables()
    )


@pytest.fixture(scope="module")
def examples(bars_dir):
    return run_duckdb_sql(bars_dir, BAR_EXAMPLES)


@pytest.mark.parametrize("cost", [1e-3, 1.0, 1e9])
def test_solver_is_no_worse_than_exhaustive_search(cost):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 1))
    labels = (points[:, 0] + rng.normal(size=40) > 0.5).astype(int)
    costs = cost * rng.integers(1, 1000, 40)
    solver_objective = objective(
        points, labels, costs, *fit_linear_svm(points, labels, costs)
    )
    grid = itertools.product(np.linspace(-3, 3, 241), repeat=2)
    assert solver_objective <= min(
        objective(points, labels, costs, np.array([w]), b) for w, b in grid
    ) * (1 + 1e-6)


@pytest.mark.parametrize(
    "count, saving",
    [(100, 4), (3000, 2)],
    ids=["whole stacks", "stacks cut for memory"],
)
def test_grid_fit_matches_individual_fits_with_fewer_solver_calls(
    monkeypatch, count, saving
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(count, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = (points[:, 2] + rng.normal(size=count) > 0).astype(int)
    sample_weights = rng.integers(1, 9, count)
    gammas = np.exp2(GAMMA_EXPONENTS)
    costs = np.exp2(COST_EXPONENTS)
    batch_sizes, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda a, b: batch_sizes.append(math.prod(a.shape[:-2]))
        or original_solve(a, b),
    )

    support, models = fit_kernel_grid(
        points, labels, sample_weights, gammas, costs, LANDMARKS
    )
    grid_call_count = len(batch_sizes)
    grid_margins = compute_grid_margins(points, gammas, support, models)
    for gamma_idx, cost_idx in np.ndindex(len(gammas), len(costs)):
        intercept, vectors = fit_kernel_svm(
            points,
            labels,
            sample_weights * costs[cost_idx],
            gammas[gamma_idx],
            LANDMARKS,
        )
        assert models[gamma_idx, cost_idx].tolist() == [*vectors[:, 0], intercept]
        assert np.array_equal(
            grid_margins[gamma_idx, cost_idx],
            compute_margins(points, gammas[gamma_idx], intercept, vectors),
        )
    assert saving * grid_call_count < len(batch_sizes) - grid_call_count
    assert max(batch_sizes) * count <= 2**14


def test_kernel_model_learns_nonlinear_boundary(spark):
    label_condition = "abs(x_trend) < 0.5"
    train_df = make_unit_sphere_examples(spark, 4000, label_condition)
    test_df = make_unit_sphere_examples(spark, 2000, label_condition, seed=1000)
    model = KernelModel.from_row(fit_classifier(train_df).first())
    accuracy = (
        score(test_df, model).agg(avg(expr("int(prediction = label)"))).first()[0]
    )
    assert (
        accuracy
        > 0.95
        > describe_linear(test_df, fit_linear(train_df)).first().accuracy
    )


@pytest.mark.parametrize("features", [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0)])
def test_identical_features_get_the_majority_label(spark, features):
    examples_df = make_unit_sphere_examples(spark, 30, "id < 20").withColumns(
        dict(zip(FEATURE_COLUMNS, map(lit, features)))
    )
    model = KernelModel.from_row(fit_classifier(examples_df).first())
    assert collect_sorted_rows(
        score(examples_df, model).select("prediction").distinct()
    ) == [(1,)]


def test_summary_counts_all_examples_and_has_bounded_size(spark):
    cell_count, example_count = (
        summarise_examples(make_unit_sphere_examples(spark, 2_000_000, "x_trend > 0"))
        .agg(F.count("*"), F.sum("n"))
        .first()
    )
    assert example_count == 2_000_000 and cell_count < 25_000


def test_summary_fit_loss_is_close_to_full_fit_loss(spark, examples):
    examples_pdf = examples.sort_by("bar_id").to_pandas()
    points = examples_pdf[list(FEATURE_COLUMNS)].to_numpy()
    labels = examples_pdf.label.to_numpy()

    def mean_hinge_loss(intercept, vectors):
        return np.maximum(
            0, 1 - (2 * labels - 1) * compute_margins(points, GAMMA, intercept, vectors)
        ).mean()

    model = KernelModel.from_row(
        fit_classifier(spark.createDataFrame(examples)).first()
    )
    full_fit = fit_kernel_svm(
        points, labels, np.full(len(examples_pdf), COST), GAMMA, LANDMARKS
    )
    assert mean_hinge_loss(model.intercept, model.vectors) <= 1.005 * mean_hinge_loss(
        *full_fit
    )


def test_too_few_examples_per_class_raises(spark):
    with pytest.raises(ValueError, match="0 up"):
        fit_classifier(make_unit_sphere_examples(spark, 50, "false"))
    with pytest.raises(ValueError, match="4 up"):
        GridSearch(
            make_unit_sphere_examples(spark, 50, "id < 4").withColumn("fold", lit(0))
        )


def test_held_out_fold_is_excluded_from_training(spark):
    fold_expr = "if(id < 600, 0, id % 4 + 1)"
    examples_df = make_unit_sphere_examples(
        spark, 1000, f"(x_trend > 0) = ({fold_expr} > 0)"
    ).withColumn("fold", expr(f"int({fold_expr})"))
    scores = GridSearch(examples_df, gamma_exponents=[1], cost_exponents=[3]).scores()
    assert scores.where("fold = 0").first().accuracy < 0.05


def test_train_classifier(spark, bars_dir, examples, folder):
    result = training.train_classifier(
        spark, bars_dir, folder.path, model_name="mine"
    ).toArrow()
    assert collect_sorted_rows(
        result, "bar_id", "symbol", "label"
    ) == collect_sorted_rows(examples, "bar_id", "symbol", "label")
    assert accuracy_gain_over_baseline(result, examples) > -0.03

    saved_model = ModelStore(folder / "models").load("mine")
    examples_pdf = examples.sort_by("bar_id").to_pandas()
    expected = compute_margins(
        examples_pdf[list(FEATURE_COLUMNS)].to_numpy(),
        saved_model.gamma,
        saved_model.intercept,
        saved_model.vectors,
    )
    assert result.sort_by("bar_id")["margin"].to_numpy() == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "trainer", [training.train_classifier, training.model_training_job]
)
def test_saved_model_generalizes_to_unseen_prices(spark, tmp_path, folder, trainer):
    trainer(
        spark,
        write_input_tables(tmp_path / "past", **make_trending_tables(seed=1)),
        folder.path,
    )
    unseen_examples = run_duckdb_sql(
        write_input_tables(tmp_path / "future", **make_trending_tables(seed=2)),
        BAR_EXAMPLES,
    )
    model = ModelStore(folder / "models").load(training.MODEL_NAME)
    scored_pdf = score(spark.createDataFrame(unseen_examples), model).toPandas()
    assert (
        (scored_pdf.prediction == scored_pdf.label).mean()
        > 0.75
        > max(scored_pdf.label.mean(), 1 - scored_pdf.label.mean())
    )


def test_grid_search(spark, bars_dir, examples):
    scores = training.grid_search(spark, bars_dir).toPandas()
    fold_sizes = dict(
        collect_sorted_rows(
            run_duckdb_sql(
                bars_dir, f"SELECT fold, count(*) FROM ({FOLDS}) GROUP BY ALL"
            )
        )
    )
    assert len(scores) == len(scores.groupby(["gamma_exp", "c_exp", "fold"])) == 150
    assert (scores.test_rows == scores.fold.map(fold_sizes)).all()
    assert (scores.train_rows + scores.test_rows == examples.num_rows).all()
    mean_accuracies = scores.groupby(["gamma_exp", "c_exp"]).accuracy.transform("mean")
    assert scores.mean_accuracy.to_numpy() == pytest.approx(mean_accuracies.to_numpy())

    ranked = scores.sort_values(
        ["mean_accuracy", "c_exp", "gamma_exp"], ascending=[False, True, True]
    )
    assert ranked.best.tolist() == [True] * 5 + [False] * 145
    examples_pdf = examples.to_pandas()
    assert (
        ranked.mean_accuracy.iat[0]
        > ((examples_pdf.x_trend > 0.1) == examples_pdf.label).mean() - 0.03
    )


def test_model_training_job(spark, bars_dir, folder):
    result = training.model_training_job(
        spark, bars_dir, folder.path, model_name="april"
    ).toArrow()
    features_sql = with_features(
        framed_bars(BARS_IN_RANGE, "trade_date, bar_index"), "mean"
    )
    expected = run_duckdb_sql(
        bars_dir, f"FROM ({features_sql}) WHERE place >= 30 AND label IS NOT NULL"
    )
    join_keys = ("symbol", "trade_date", "bar_index")
    assert collect_sorted_rows(result, *join_keys, "label") == collect_sorted_rows(
        expected, *join_keys, "label"
    )
    assert accuracy_gain_over_baseline(result, expected, join_keys) > -0.03
    ((gamma, cost),) = set(collect_sorted_rows(result, "gamma", "c"))
    assert gamma == ModelStore(folder / "models").load("april").gamma
    assert math.log2(cost) in range(-5, 16, 4)


def test_each_chosen_symbol_uses_its_own_best_hyperparameters(spark, tmp_path, folder):
    data_dir = write_input_tables(tmp_path / "data", **make_trending_tables())
    trainable_symbols = ["HOT", "hot"]
    job_options = {
        "model_name": "april",
        "symbols": [*trainable_symbols, "FLAT", "UNKNOWN"],
        "landmarks": 6,
        "grid_lines": 16,
    }
    result = training.chosen_symbols_training_job(
        spark, data_dir, folder.path, **job_options
    ).toArrow()
    features_sql = with_features(
        framed_bars(BARS_IN_RANGE, "trade_date, bar_index"), "mean"
    )
    folds_sql = f"""
        SELECT *, (ntile(5) OVER (PARTITION BY symbol, label ORDER BY place) - 1)::INT AS fold
        FROM ({features_sql}) WHERE place >= 30 AND label IS NOT NULL AND symbol IN ('HOT', 'hot')
    """
    expected = run_duckdb_sql(data_dir, folds_sql)
    join_keys = ("symbol", "trade_date", "bar_index")
    assert collect_sorted_rows(result, *join_keys, "label") == collect_sorted_rows(
        expected, *join_keys, "label"
    )
    assert accuracy_gain_over_baseline(result, expected, join_keys) > -0.03
    assert collect_sorted_rows(load(folder / "untrained_symbols"), "symbol", "up") == [
        ("FLAT", 0),
        ("UNKNOWN", 0),
    ]

    for symbol, gamma, cost, accuracy in set(
        collect_sorted_rows(result, "symbol", "gamma", "c", "cv_accuracy")
    ):
        symbol_df = spark.createDataFrame(expected).where(col("symbol") == symbol)
        best = (
            GridSearch(symbol_df, detail=ApproximationConfig(6, 16))
            .scores()
            .where("best")
            .first()
        )
        assert (gamma, cost, accuracy) == (
            2**best.gamma_exp,
            2**best.c_exp,
            pytest.approx(best.mean_accuracy),
        )
        saved_model = ModelStore(folder / "models").load(f"april/{symbol}")
        assert (saved_model.gamma, len(saved_model.vectors)) == (gamma, 6)


def test_chosen_symbols_default_to_watchlist(spark, tmp_path, folder):
    commands = [
        (1, "A", timestamp_at(0), "add"),
        (2, "B", timestamp_at(0), "add"),
        (3, "B", timestamp_at(1), "remove"),
    ]
    assert training.chosen_symbols_training_job(
        spark, write_input_tables(tmp_path, watch_commands=commands), folder.path
    ).isEmpty()
    assert collect_sorted_rows(load(folder / "untrained_symbols")) == [("A", 0, 0)]


def test_model_training_job_filters_by_symbol(spark, awkward_dir):
    result = training.model_training_job(
        spark, awkward_dir, symbols=["HOT"], landmarks=4
    )
    assert collect_sorted_rows(result.select("symbol").distinct()) == [("HOT",)]


def test_per_symbol_models(spark, bars_dir, examples, folder):
    result = training.per_symbol_models(spark, bars_dir, folder.path).toArrow()
    eligible_sql = f"""
        SELECT bar_id, symbol, label, count(*) OVER w AS train_rows FROM ({BAR_EXAMPLES})
        WINDOW w AS (PARTITION BY symbol) QUALIFY least(sum(label) OVER w, sum(1 - label) OVER w) >= 5
    """
    assert_results_equal(
        result.drop_columns("prediction"), run_duckdb_sql(bars_dir, eligible_sql)
    )
    assert accuracy_gain_over_baseline(result, examples) > -0.02
    assert (
        ModelStore(folder / "symbol_models").load(result["symbol"][0].as_py()).vectors
    )


def test_walk_forward_trains_only_on_labels_known_before_the_week(
    spark, bars_dir, examples
):
    result = training.walk_forward_validation(spark, bars_dir).toArrow()
    expected_sql = f"""
        WITH examples AS (
            SELECT *, date_trunc('week', ts) AS week FROM (
                SELECT *, lead(ts, 10) OVER (PARTITION BY symbol ORDER BY place) AS known_at
                FROM ({FRAMED_BARS}))
            WHERE place >= 30 AND label IS NOT NULL),
        weeks AS (
            SELECT w.week, count(*) AS train_rows
            FROM (SELECT DISTINCT week FROM examples) w JOIN examples ON known_at < w.week
            GROUP BY ALL HAVING count(DISTINCT label) = 2)
        SELECT bar_id, symbol, week::DATE AS week_start, train_rows, label
        FROM examples JOIN weeks USING (week)
    """
    assert_results_equal(
        result.drop_columns("prediction"), run_duckdb_sql(bars_dir, expected_sql)
    )
    assert accuracy_gain_over_baseline(result, examples) > -0.05


def test_linear_baseline_reaches_full_dataset_optimum(spark, bars_dir, examples):
    result = training.linear_svm_baseline(spark, bars_dir).first()
    examples_pdf = examples.to_pandas()
    svm_inputs = (
        examples_pdf[list(FEATURE_COLUMNS)].to_numpy(),
        examples_pdf.label.to_numpy(),
        np.full(len(examples_pdf), 8.0),
    )
    weights = np.array([result.w_mean, result.w_variance, result.w_trend])
    assert (result.examples, result.positives) == (
        len(examples_pdf),
        examples_pdf.label.sum(),
    )
    assert result.objective == pytest.approx(
        objective(*svm_inputs, weights, result.intercept)
    )
    assert result.objective <= 1.001 * objective(
        *svm_inputs, *fit_linear_svm(*svm_inputs)
    )
    assert result.accuracy == pytest.approx(
        ((svm_inputs[0] @ weights + result.intercept > 0) == examples_pdf.label).mean()
    )


def test_linear_fit_handles_separable_single_class_and_empty_input(spark):
    separable_df = make_unit_sphere_examples(spark, 3000, "x_trend > 0.9")
    separable_pdf = separable_df.toPandas()
    svm_inputs = (
        separable_pdf[list(FEATURE_COLUMNS)].to_numpy(),
        separable_pdf.label.to_numpy(),
        np.full(len(separable_pdf), 1e5),
    )
    fitted_objective = (
        describe_linear(separable_df, fit_linear(separable_df, cost=1e5), cost=1e5)
        .first()
        .objective
    )
    assert fitted_objective <= 1.001 * objective(
        *svm_inputs, *fit_linear_svm(*svm_inputs)
    )

    single_class_df = make_unit_sphere_examples(spark, 50, "true")
    assert collect_sorted_rows(
        describe_linear(single_class_df, fit_linear(single_class_df)),
        "objective",
        "accuracy",
    ) == [(0, 1)]
    assert describe_linear(
        single_class_df.limit(0), fit_linear(single_class_df.limit(0))
    ).isEmpty()


def test_linear_fit_raises_when_summary_exceeds_max_cells(spark):
    with pytest.raises(RuntimeError, match="over 10 cells"):
        fit_linear(make_unit_sphere_examples(spark, 500, "x_trend > 0"), max_cells=10)


def test_stream_scores_with_saved_model(spark, awkward_dir, folder):
    result = training.train_then_score_stream(spark, awkward_dir, folder.path).toArrow()
    expected_sql = f"""
        SELECT 'training' AS source, symbol, bar_id AS row_id, x_mean, x_variance, x_trend, label
        FROM ({BAR_EXAMPLES})
        UNION ALL
        SELECT 'stream', symbol, epoch(window_end)::BIGINT, x_mean, x_variance, x_trend, NULL
        FROM ({with_features(SIGNAL_MESSAGES)})
    """
    assert_results_equal(
        result.drop_columns(["margin", "prediction"]),
        run_duckdb_sql(awkward_dir, expected_sql),
    )
    model = ModelStore(folder / "models").load(training.MODEL_NAME)
    result_pdf = result.to_pandas()
    expected_margins = compute_margins(
        result_pdf[list(FEATURE_COLUMNS)].to_numpy(),
        model.gamma,
        model.intercept,
        model.vectors,
    )
    assert result_pdf.margin.to_numpy() == pytest.approx(expected_margins, abs=1e-9)
    assert (result_pdf.prediction == (result_pdf.margin > 0)).all()


def test_resumed_stream_reuses_model_after_new_bars_arrive(spark, data_dir, folder):
    run_job = partial(
        training.train_then_score_stream, spark, str(data_dir), folder.path
    )
    ticks = make_tick_records(("A", 1, 5), ("A", 2, 6), ("A", 101, 5), ("A", 102, 6))
    write_input_tables(
        data_dir,
        minute_bars=make_edge_case_tables()["minute_bars"],
        tick_records=ticks[:2],
    )
    run_job()
    write_input_tables(
        data_dir,
        minute_bars=make_trending_tables()["minute_bars"][1000:],
        tick_records=ticks[2:],
    )
    stream_rows = collect_sorted_rows(
        run_job().where("source = 'stream'"), "margin", "prediction"
    )
    [(margin, prediction)] = set(stream_rows)
    assert len(stream_rows) == 6 and prediction == (margin > 0)
    published = decode_traced_signals(FileTopic(folder / "topics", "signals").read())
    assert set(collect_sorted_rows(published, "model_id")) == set(
        collect_sorted_rows(ModelStore(folder / "models").history(), "model_id")
    )


def test_inline_broadcast_and_joined_scoring_agree(spark, awkward_dir):
    catalog = read_catalog(Tables(spark, awkward_dir))
    examples_df = make_unit_sphere_examples(spark, 200, "true")
    broadcast_scores = score_by_every_model(examples_df, catalog)
    assert_results_equal(
        score_by_every_model(examples_df, catalog, broadcast_limit=0), broadcast_scores
    )
    for model in map(KernelModel.from_row, catalog.collect()):
        expected = broadcast_scores.where(col("model_id") == model.model_id)
        assert_rows_equal(
            collect_sorted_rows(score(examples_df, model), "id", "margin"),
            collect_sorted_rows(expected, "id", "margin"),
        )


def test_save_replaces_model_only_on_exact_name_match(spark, folder):
    store = ModelStore(folder)
    for intercept, name in enumerate(["a/b", "A/b", "a/b"]):
        store.save(
            spark.sql(f"select 2D gamma, {intercept}D intercept, array() vectors"), name
        )
    assert collect_sorted_rows(store.current(), "model_name", "intercept") == [
        ("A/b", 1),
        ("a/b", 2),
    ]
    with pytest.raises(NoModelError):
        store.load("a")


@pytest.mark.parametrize(
    "job",
    [
        scoring.predict_direction,
        scoring.signal_backfill,
        scoring.model_comparison,
        scoring.model_store,
    ],
)
def test_scoring_jobs_return_no_rows_without_a_model(spark, tmp_path, job):
    bars = [
        (i, "A", timestamp_at(i).date(), timestamp_at(i), 1.0 + i, 1) for i in range(50)
    ]
    data_dir = write_input_tables(
        tmp_path,
        minute_bars=bars,
        tick_history=[(1, "A", timestamp_at(0), 1.0, timestamp_at(0))],
    )
    assert job(spark, data_dir).isEmpty()
