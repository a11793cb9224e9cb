"""Linear SVM training with a guaranteed bound on the optimality gap.

Fitting on cell centroids never overestimates the loss, so it gives a lower bound on the optimal
objective. Splitting each cell along that model's margin gives its true objective and a finer summary
for the next fit. The two bounds converge within a few passes (Park and Klabjan, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit

from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.ml.numerics import fit_linear_svm
from tickloom.ml.training import COST, summarise_examples


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier that predicts up when `weights . features + intercept` is positive."""

    weights: Sequence[float] = (0.0, 0.0, 0.0)
    intercept: float = 0.0

    def margin(self) -> Column:
        return (
            sum(col(name) * w for name, w in zip(FEATURE_COLUMNS, self.weights))
            + self.intercept
        )

    def hinge_loss(self) -> Column:
        return greatest(lit(0.0), 1 - (2 * col("label") - 1) * self.margin())

    def penalty(self) -> float:
        return sum(w * w for w in self.weights) / 2


def fit_linear(
    examples: DataFrame,
    cost: float = COST,
    tolerance: float = 1e-3,
    max_passes: int = 20,
    max_cells: int = 1_000_000,
) -> LinearModel:
    """Fit a model whose objective is within a relative `tolerance` of the optimum.

    Every pass scans `examples`, so materialize it first to avoid recomputation. Only the summary is
    collected to the driver, and the fit fails if that summary exceeds `max_cells` rows.
    """
    model, lower_bound = LinearModel(), 0.0
    flags: dict[str, Column] = {}
    for pass_idx in range(max_passes):
        cells = (
            summarise_examples(examples.withColumns(flags), list(flags))
            .limit(max_cells + 1)
            .toArrow()
            .to_pandas()
        )
        if len(cells) > max_cells:
            raise RuntimeError(
                f"the summary of the examples has over {max_cells} cells"
            )
        if _objective(model, cells, cost) <= (1 + tolerance) * lower_bound:
            return model
        cells = cells.sort_values(["cell", "label", *flags])
        weights, intercept = fit_linear_svm(
            cells[list(FEATURE_COLUMNS)].to_numpy(),
            cells["label"].to_numpy(),
            cost * cells["n"].to_numpy(),
        )
        model = LinearModel(weights.tolist(), intercept)
        lower_bound = _objective(model, cells, cost)
        flags[f"inside_margin_{pass_idx}"] = model.hinge_loss() > 0
    raise RuntimeError(f"the linear SVM did not converge in {max_passes} passes")


def describe_linear(
    examples: DataFrame, model: LinearModel, cost: float = COST
) -> DataFrame:
    """Return one row with the model's coefficients, objective and accuracy, or no rows if `examples` is empty."""
    is_positive = col("label") == 1
    weights = [
        lit(w).alias(f"w{name[1:]}") for name, w in zip(FEATURE_COLUMNS, model.weights)
    ]
    return examples.agg(
        count("*").alias("examples"),
        count_if(is_positive).alias("positives"),
        *weights,
        lit(model.intercept).alias("intercept"),
        (model.penalty() + cost * F.sum(model.hinge_loss())).alias("objective"),
        avg(((model.margin() > 0) == is_positive).cast("int")).alias("accuracy"),
    ).where(col("examples") > 0)


def _objective(model: LinearModel, cells: pd.DataFrame, cost: float) -> float:
    margins = (
        cells[list(FEATURE_COLUMNS)].to_numpy() @ np.array(model.weights)
        + model.intercept
    )
    losses = np.maximum(0, 1 - (2 * cells["label"] - 1) * margins)
    return model.penalty() + cost * float((cells["n"] * losses).sum())
