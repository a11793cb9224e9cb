"""Add `margin` and `prediction` columns to DataFrames that have the feature columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    last,
    lit,
    size,
    tanh,
)

from tickloom.functions.evaluation import prevent_filter_pushdown
from tickloom.functions.joins import lookup
from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.ml.models import KernelModel
from tickloom.ml.numerics import compute_margins

# Models up to this size compile to a single expression. For larger ones the generated method is too
# long for the JVM to optimise, and NumPy is faster.
MAX_INLINE_VECTORS = 32

# Catalogs up to this size (8 MB of numeric data) are broadcast to the executors.
MAX_BROADCAST_VECTORS = 250_000


def score(rows: DataFrame, model: KernelModel) -> DataFrame:
    """Score every row with one model. Supports streaming DataFrames."""
    if len(model.vectors) <= MAX_INLINE_VECTORS:
        return _with_prediction(rows, _inline_margin(model))
    return _with_prediction(rows, _broadcast_margin(rows, {0: model}, lit(0)))


def score_by_model_id(
    rows: DataFrame, catalog: DataFrame, broadcast_limit: int = MAX_BROADCAST_VECTORS
) -> DataFrame:
    """Score each row with the model matching its `model_id`; unmatched rows get nulls.

    A catalog of at most `broadcast_limit` vectors is broadcast, and a larger one is joined.
    """
    models = catalog.select("model_id", "gamma", "intercept", "vectors")
    catalog_size = models.agg(F.sum(size("vectors") + 1)).first()[0] or 0
    if catalog_size <= broadcast_limit:
        models_by_id = {
            row.model_id: KernelModel.from_row(row) for row in models.collect()
        }
        return _with_prediction(
            rows, _broadcast_margin(rows, models_by_id, col("model_id"))
        )
    joined = _with_prediction(
        lookup(rows, models, ["model_id"], "left"), _joined_margin()
    )
    return joined.select(*rows.columns, "margin", "prediction")


def score_by_every_model(
    rows: DataFrame, catalog: DataFrame, broadcast_limit: int = MAX_BROADCAST_VECTORS
) -> DataFrame:
    """Score each row once per model in the catalog, identifying the model in `model_id`."""
    model_ids = catalog.agg(collect_list("model_id")).scalar()
    row_model_pairs = rows.withColumn("model_id", model_ids).withColumn(
        "model_id", explode("model_id")
    )
    return score_by_model_id(row_model_pairs, catalog, broadcast_limit)


def with_model_as_of(rows: DataFrame, catalog: DataFrame, at: str) -> DataFrame:
    """Add the `model_id` of the latest model saved at or before the timestamp in column `at`.

    The as-of lookup runs over the distinct timestamps, so `at` must have low cardinality (e.g. window ends).
    """
    model_versions = catalog.select(col("saved_at").alias(at), "model_id")
    timeline = model_versions.unionByName(
        rows.select(at).distinct(), allowMissingColumns=True
    )
    as_of_window = Window.orderBy(at, asc_nulls_last("model_id"))
    active_models = (
        timeline.withColumn(
            "in_force", last("model_id", ignorenulls=True).over(as_of_window)
        )
        .filter(col("model_id").isNull())
        .select(at, col("in_force").alias("model_id"))
    )
    # A join runs in its left side's session, and a micro-batch's session has adaptive execution disabled.
    return active_models.join(rows, at)


def _with_prediction(rows: DataFrame, margin: Column) -> DataFrame:
    scored = rows.withColumns(
        {"margin": margin, "prediction": (margin > 0).cast("int")}
    )
    return prevent_filter_pushdown(scored, "margin", "prediction")


def _inline_margin(model: KernelModel) -> Column:
    def to_sql_double(value: float) -> str:
        return f"double('{float(value)!r}')"

    terms = []
    for weight, *vector in model.vectors:
        dot_product = " + ".join(
            f"{name} * {to_sql_double(coord)}"
            for name, coord in zip(FEATURE_COLUMNS, vector)
        )
        terms.append(
            f"{to_sql_double(weight)} * tanh({to_sql_double(model.gamma)} * ({dot_product}))"
        )
    return expr(" + ".join([*terms, to_sql_double(model.intercept)]))


def _joined_margin() -> Column:
    def add_term(acc: Column, vector: Column) -> Column:
        dot_product = sum(
            col(name) * vector[idx] for idx, name in enumerate(FEATURE_COLUMNS, 1)
        )
        return acc + vector[0] * tanh(col("gamma") * dot_product)

    return aggregate("vectors", lit(0.0), add_term) + col("intercept")


def _broadcast_margin(
    rows: DataFrame, models: dict[int, KernelModel], model_id: Column
) -> Column:
    broadcast_models = rows.sparkSession.sparkContext.broadcast(
        {
            key: (model.gamma, model.intercept, np.array(model.vectors))
            for key, model in models.items()
        }
    )

    @arrow_udf("double")
    def margin(
        ids: pa.Array, mean: pa.Array, variance: pa.Array, trend: pa.Array
    ) -> pa.Array:
        points = np.column_stack([mean, variance, trend])
        keys = np.asarray(ids.fill_null(0))
        non_null_idx = np.flatnonzero(ids.is_valid())
        sorted_idx = non_null_idx[np.argsort(keys[non_null_idx], kind="stable")]
        margins = np.zeros(len(ids))
        null_mask = np.ones(len(ids), dtype=bool)
        for group_idx in np.split(
            sorted_idx, np.flatnonzero(np.diff(keys[sorted_idx])) + 1
        ):
            if len(group_idx) and keys[group_idx[0]] in broadcast_models.value:
                margins[group_idx] = compute_margins(
                    points[group_idx], *broadcast_models.value[keys[group_idx[0]]]
                )
                null_mask[group_idx] = False
        return pa.array(margins, mask=null_mask)

    return margin(model_id, *FEATURE_COLUMNS)
