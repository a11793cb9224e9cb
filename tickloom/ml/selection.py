"""Tune and validate the classifier on held-out examples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    inline,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from tickloom.functions import times
from tickloom.functions.joins import lookup
from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.ml.numerics import fit_kernel_grid, compute_grid_margins, compute_margins
from tickloom.ml.scoring import score_by_model_id
from tickloom.ml.training import (
    ApproximationConfig,
    fit_models_by_key,
    fit_model_from_summary,
    merge_summaries,
    require_both_labels,
    group_for_parallel_fit,
    summarise_examples,
)
from tickloom.operators.examples import NUM_FOLDS
from tickloom.session import materialize

# The candidates are gamma = 2 ** gamma_exp and cost = 2 ** c_exp for these exponents.
GAMMA_EXPONENTS = (-15, -11, -7, -3, 1)
COST_EXPONENTS = (-5, -1, 3, 7, 11, 15)

_CANDIDATE_KEYS = ["gamma_exp", "c_exp"]
_FIT_KEYS = [*_CANDIDATE_KEYS, "fold"]

# Approximate number of examples per evaluation block, within one symbol and fold.
_TEST_BLOCK_SIZE = 4096


class GridSearch:
    """Cross-validates every hyperparameter candidate on materialized examples with a `fold` column.

    The examples are scanned twice regardless of grid size: once to summarise them and once to evaluate
    every model on the raw rows of its held-out fold.
    """

    def __init__(
        self,
        examples: DataFrame,
        gamma_exponents: Sequence[int] = GAMMA_EXPONENTS,
        cost_exponents: Sequence[int] = COST_EXPONENTS,
        num_folds: int = NUM_FOLDS,
        detail: ApproximationConfig = ApproximationConfig(),
    ):
        self._examples = examples
        self._candidates = list(product(gamma_exponents, cost_exponents))
        self._folds, self._detail = num_folds, detail
        self._cells = materialize(summarise_examples(examples, ["fold"], detail))
        require_both_labels(self._cells, least=num_folds)

    def scores(self) -> DataFrame:
        """Return the accuracy of each candidate on each fold. Ties for `best` go to the simpler model."""
        fold_scores = self._test(self._fit_without_each_fold())
        fold_metrics = collect_list(
            struct("fold", "train_rows", "test_rows", "accuracy")
        )
        rank_window = Window.orderBy(desc("mean_accuracy"), "c_exp", "gamma_exp")
        return (
            fold_scores.groupBy(*_CANDIDATE_KEYS)
            .agg(fold_metrics.alias("folds"), _mean_accuracy().alias("mean_accuracy"))
            .withColumn("best", row_number().over(rank_window) == 1)
            .select(*_CANDIDATE_KEYS, inline("folds"), "mean_accuracy", "best")
        )

    def refit_best(self) -> tuple[DataFrame, float, float]:
        """Refit the best candidate on all examples and return the model, its gamma and its cost."""
        best = self.scores().where("best").first()
        gamma, cost = 2.0**best.gamma_exp, 2.0**best.c_exp
        return (
            fit_model_from_summary(
                merge_summaries(self._cells), gamma, cost, self._detail
            ),
            gamma,
            cost,
        )

    def _fit_without_each_fold(self) -> DataFrame:
        training_cells = _summarise_training_folds(self._cells, self._folds)
        grid = array(*(struct(*map(lit, candidate)) for candidate in self._candidates))
        fit_inputs = training_cells.select("*", inline(grid).alias(*_CANDIDATE_KEYS))
        gamma = F.pow(2.0, "gamma_exp")
        cost = F.pow(2.0, "c_exp")
        return fit_models_by_key(
            fit_inputs, _FIT_KEYS, gamma, cost, least_per_label=0, detail=self._detail
        )

    def _test(self, fitted_models: DataFrame) -> DataFrame:
        """Compute the held-out accuracy of each model. There is one model per candidate and fold."""
        models = [row.asDict() for row in fitted_models.collect()]
        group_columns = [*_FIT_KEYS, "train_rows"]

        def count_correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros((len(models), 2), dtype=np.int64)
            for batch in batches:
                for fold, rows in batch.groupby("fold"):
                    points = rows[list(FEATURE_COLUMNS)].to_numpy()
                    actual_up = rows["label"].to_numpy() == 1
                    for model_counts, model in zip(counts, models):
                        if model["fold"] == fold:
                            predicted_up = (
                                compute_margins(
                                    points,
                                    model["gamma"],
                                    model["intercept"],
                                    model["vectors"],
                                )
                                > 0
                            )
                            model_counts += (
                                len(actual_up),
                                (predicted_up == actual_up).sum(),
                            )
            yield pd.DataFrame(models)[group_columns].assign(
                tested=counts[:, 0], correct=counts[:, 1]
            )

        schema = (
            fitted_models.select(group_columns)
            .schema.add("tested", "long")
            .add("correct", "long")
        )
        return (
            self._examples.select("fold", "label", *FEATURE_COLUMNS)
            .mapInPandas(count_correct, schema)
            .groupBy(group_columns)
            .agg(F.sum("tested").alias("test_rows"), F.sum("correct").alias("correct"))
            .where(col("test_rows") > 0)
            .withColumn("accuracy", col("correct") / col("test_rows"))
        )


def grid_search_per_symbol(
    examples: DataFrame,
    num_folds: int = NUM_FOLDS,
    detail: ApproximationConfig = ApproximationConfig(),
) -> DataFrame:
    """Run a full grid search per symbol and refit the best candidate on all of that symbol's examples.

    `examples` should be materialized and must have a `fold` column. Returns each symbol's model with its
    cost `c` and `cv_accuracy`. Ties go to the simpler model. Nothing is collected to the driver.
    """
    gammas = [2.0**exponent for exponent in GAMMA_EXPONENTS]
    costs = [2.0**exponent for exponent in COST_EXPONENTS]
    candidates = list(product(gammas, costs))
    fold_keys = ["symbol", "fold"]
    landmarks = detail.landmarks

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["cell", "label"])
        points = cells[list(FEATURE_COLUMNS)].to_numpy()
        labels = cells["label"].to_numpy()
        counts = cells["n"].to_numpy()
        support, models = fit_kernel_grid(
            points, labels, counts, gammas, costs, landmarks
        )
        return pd.DataFrame([(*key, support.ravel(), models.ravel())])

    @pandas_udf("array<long>")
    def count_correct(
        blocks: pd.Series, supports: pd.Series, model_grids: pd.Series
    ) -> pd.Series:
        def evaluate_block(
            block: np.ndarray, support: np.ndarray, models: np.ndarray
        ) -> np.ndarray:
            labels, points = np.hsplit(block.reshape(-1, 1 + len(FEATURE_COLUMNS)), [1])
            support = support.reshape(-1, len(FEATURE_COLUMNS))
            models = models.reshape(len(gammas), len(costs), -1)
            return (
                (
                    (compute_grid_margins(points, gammas, support, models) > 0)
                    == labels.T
                )
                .sum(axis=2)
                .ravel()
            )

        return pd.Series(map(evaluate_block, blocks, supports, model_grids))

    cells = materialize(summarise_examples(examples, fold_keys, detail))
    fitted_models = group_for_parallel_fit(
        _summarise_training_folds(cells, num_folds, ["symbol"]), fold_keys
    ).applyInPandas(
        fit, "symbol string, fold int, support array<double>, models array<double>"
    )
    block_counts = cells.groupBy(*fold_keys).agg(
        ceil(F.sum("n") / _TEST_BLOCK_SIZE).alias("blocks")
    )
    blocks = (
        lookup(examples, block_counts, fold_keys)
        .groupBy(*fold_keys, pmod(xxhash64(*examples.columns), "blocks").alias("block"))
        .agg(
            count("*").alias("tested"),
            flatten(collect_list(array("label", *FEATURE_COLUMNS))).alias("rows"),
        )
    )
    params = lit([list(candidate) for candidate in candidates])[col("candidate")]
    best = F.min(
        struct(
            -F.round("cv_accuracy", 12),
            params[1].alias("c"),
            params[0].alias("width"),
            "cv_accuracy",
        )
    )
    correct_counts = posexplode(count_correct("rows", "support", "models"))
    best_params = materialize(
        lookup(blocks, fitted_models, fold_keys)
        .select(*fold_keys, "tested", correct_counts.alias("candidate", "correct"))
        .groupBy(*fold_keys, "candidate")
        .agg((F.sum("correct") / F.sum("tested")).alias("accuracy"))
        .groupBy("symbol", "candidate")
        .agg(_mean_accuracy().alias("cv_accuracy"))
        .groupBy("symbol")
        .agg(best.alias("winner"))
        .select("symbol", "winner.width", "winner.c", "winner.cv_accuracy")
    )
    fit_inputs = merge_summaries(cells, ["symbol"]).join(best_params, "symbol")
    return fit_models_by_key(
        fit_inputs,
        ["symbol", "c", "cv_accuracy"],
        col("width"),
        col("c"),
        detail=detail,
    )


def walk_forward(
    examples: DataFrame, detail: ApproximationConfig = ApproximationConfig()
) -> DataFrame:
    """Score each week's examples with a model trained on the labels known before the week began.

    `examples` should be materialized and must have `ts` and `labelled_at`, the timestamp of the later price.
    """
    examples = examples.withColumn("week_start", times.week_start("ts"))
    weeks = examples.agg(collect_set("week_start")).scalar()
    training_cells = (
        summarise_examples(
            examples.withColumn("known_in", times.week_start("labelled_at")),
            ["known_in"],
            detail,
        )
        .withColumn("weeks", weeks)
        .withColumn("week_start", explode("weeks"))
        .where(col("week_start") > col("known_in"))
    )
    fitted_models = fit_models_by_key(
        merge_summaries(training_cells, ["week_start"]), ["week_start"], detail=detail
    )
    models = materialize(fitted_models.withColumn("model_id", unix_date("week_start")))
    test_examples = examples.join(
        models.select("week_start", "model_id", "train_rows"), "week_start"
    )
    return score_by_model_id(test_examples, models).drop("model_id")


def _summarise_training_folds(
    cells: DataFrame, num_folds: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the training summary for each `fold` by merging all the other folds."""
    other_folds = array_remove(lit(list(range(num_folds))), col("fold"))
    return merge_summaries(
        cells.withColumn("fold", explode(other_folds)), [*keys, "fold"]
    )


def _mean_accuracy() -> Column:
    """Average the accuracies, summing in sorted order so that candidates with the same values tie exactly."""
    accuracies = sort_array(collect_list("accuracy"))
    return aggregate(accuracies, lit(0.0), lambda acc, x: acc + x) / count("*")
