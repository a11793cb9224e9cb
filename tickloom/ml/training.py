"""Fit support-vector machines to any number of examples in a single pass.

Each example is a unit vector of three features, so the examples lie on a sphere. Spark counts and
averages them per cell of a fine grid on that sphere. The resulting summary covers every example, and
its size is bounded by the grid. Each model is then fitted to the weighted cell centroids in a single
task, and many models are fitted in parallel. The hinge loss is linear on either side of the margin,
so a centroid closely approximates the examples in its cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, signum, sqrt
from pyspark.sql.types import StructType

from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.ml.models import MODEL_FIELDS
from tickloom.ml.numerics import fit_kernel_svm
from tickloom.session import SHUFFLE_PARTITIONS_SETTING, materialize

GAMMA = 2.0
COST = 8.0

LANDMARKS = 16
GRID_LINES = 64


@dataclass(frozen=True)
class ApproximationConfig:
    """Controls how closely a fitted model approximates the exact kernel SVM.

    Attributes:
        landmarks: maximum number of support vectors per model.
        grid_lines: grid lines per feature between 0 and 1. The sphere intersects at most 24 * grid_lines ** 2 cells.
    """

    landmarks: int = LANDMARKS
    grid_lines: int = GRID_LINES

    def __post_init__(self) -> None:
        if min(self.landmarks, self.grid_lines) < 1:
            raise ValueError("a model needs at least one landmark and one grid line")


def grid_cell(grid_lines: int) -> Column:
    """Return an example's grid cell ID. Cells are finest near 0, where most feature values lie."""
    cell = lit(0)
    for feature in FEATURE_COLUMNS:
        cell = cell * (2 * grid_lines + 1) + floor(
            signum(feature) * sqrt(F.abs(feature)) * grid_lines
        )
    return cell


def summarise_examples(
    examples: DataFrame,
    keys: Sequence[str] = (),
    detail: ApproximationConfig = ApproximationConfig(),
) -> DataFrame:
    """Compute the example count `n` and the feature means per `keys`, grid `cell` and `label`."""
    centroid = [avg(feature).alias(feature) for feature in FEATURE_COLUMNS]
    cells = examples.groupBy(*keys, grid_cell(detail.grid_lines).alias("cell"), "label")
    return cells.agg(F.count("*").alias("n"), *centroid)


def merge_summaries(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries. Equivalent to calling `summarise_examples` on the union of their examples."""
    count = col("n")
    centroid = [
        (F.sum(count * col(feature)) / F.sum(count)).alias(feature)
        for feature in FEATURE_COLUMNS
    ]
    return cells.groupBy(*keys, "cell", "label").agg(F.sum(count).alias("n"), *centroid)


def require_both_labels(cells: DataFrame, least: int = 1) -> None:
    """Raise ValueError if the summary has fewer than `least` examples of either label."""
    counts = dict(cells.groupBy("label").agg(F.sum("n")).collect())
    num_positive = counts.get(1, 0)
    num_negative = counts.get(0, 0)
    if min(num_positive, num_negative) < least:
        raise ValueError(
            f"need at least {least} examples per label; found {num_positive} up, {num_negative} not up"
        )


def fit_models_by_key(
    cells: DataFrame,
    keys: Sequence[str],
    gamma: Column | float = GAMMA,
    cost: Column | float = COST,
    least_per_label: int = 1,
    detail: ApproximationConfig = ApproximationConfig(),
) -> DataFrame:
    """Fit one kernel SVM per `keys` group and return it with its `train_rows`.

    Groups with fewer than `least_per_label` examples of either label are skipped.
    """
    fields = StructType.fromDDL(f"train_rows bigint, {MODEL_FIELDS}")
    schema = StructType([*cells.select(*keys).schema, *fields])
    columns = schema.names
    landmarks = detail.landmarks

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["cell", "label"])
        counts = group["n"].to_numpy()
        labels = group["label"].to_numpy()
        if min(counts[labels == 1].sum(), counts[labels == 0].sum()) < least_per_label:
            return pd.DataFrame(columns=columns)
        group_gamma = group["gamma"].iat[0]
        costs = counts * group["cost"].iat[0]
        points = group[list(FEATURE_COLUMNS)].to_numpy()
        intercept, vectors = fit_kernel_svm(
            points, labels, costs, group_gamma, landmarks
        )
        return pd.DataFrame(
            [(*key, counts.sum(), group_gamma, intercept, vectors.tolist())],
            columns=columns,
        )

    fit_inputs = cells.withColumns({"gamma": lit(gamma), "cost": lit(cost)})
    return group_for_parallel_fit(fit_inputs, keys).applyInPandas(fit, schema)


def group_for_parallel_fit(cells: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition and group summaries so adaptive execution cannot coalesce these small, slow groups into one task."""
    return cells.repartition(
        int(cells.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)), *keys
    ).groupBy(*keys)


def fit_model_from_summary(
    cells: DataFrame,
    gamma: float = GAMMA,
    cost: float = COST,
    detail: ApproximationConfig = ApproximationConfig(),
) -> DataFrame:
    """Fit one kernel SVM to a summary, whose size is bounded by the grid. Returns no rows if a label is missing."""
    return fit_models_by_key(
        cells.withColumn("fit_no", lit(1)), ["fit_no"], gamma, cost, detail=detail
    ).drop("fit_no")


def fit_classifier(
    examples: DataFrame,
    gamma: float = GAMMA,
    cost: float = COST,
    detail: ApproximationConfig = ApproximationConfig(),
) -> DataFrame:
    """Fit one kernel SVM to all examples, which must include both labels."""
    cells = materialize(summarise_examples(examples, detail=detail))
    require_both_labels(cells)
    return fit_model_from_summary(cells, gamma, cost, detail)
