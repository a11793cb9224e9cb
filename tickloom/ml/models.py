"""Sigmoid-kernel classifiers and their model store.

A catalog is a DataFrame with schema `CATALOG_SCHEMA` and one row per saved model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    desc,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.operators.series import Series
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable
from tickloom.sources.tables import Tables

# The fields of each entry in `vectors`, in order.
VECTOR_FIELDS = ("weight", "z_mean", "z_variance", "z_trend")

MODEL_FIELDS = "gamma double, intercept double, vectors array<array<double>>"
CATALOG_SCHEMA = (
    f"model_id bigint, model_name string, saved_at timestamp, {MODEL_FIELDS}"
)

_MODEL_VERSION_SERIES = Series(["model_name"], ["saved_at", "model_id"])


class NoModelError(LookupError):
    """Raised when a job requires a model but none has been saved."""


@dataclass(frozen=True)
class KernelModel:
    """A classifier that predicts up when `intercept + sum(weight * tanh(gamma * x.z))` over `vectors` is positive."""

    gamma: float
    intercept: float
    vectors: Sequence[Sequence[float]]
    model_id: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> KernelModel:
        return cls(row.gamma, row.intercept, row.vectors, row.asDict().get("model_id"))


def read_catalog(tables: Tables) -> DataFrame:
    """Read models and their support vectors from the source tables. Orphaned vectors are ignored."""
    terms = collect_list(struct("vector_id", array(*VECTOR_FIELDS).alias("term")))
    vectors = (
        tables.read("support_vectors").groupBy("model_id").agg(terms.alias("terms"))
    )
    return (
        tables.read("svm_models")
        .join(vectors, "model_id", "left")
        .withColumn("vectors", coalesce(sort_array("terms")["term"], array()))
        .drop("terms")
    )


def select_latest_model(catalog: DataFrame) -> DataFrame:
    """Return the catalog row of the most recently saved model, if any."""
    return catalog.orderBy(*map(desc, _MODEL_VERSION_SERIES.order)).limit(1)


def load_latest_model(catalog: DataFrame) -> KernelModel:
    """Load the most recently saved model."""
    row = select_latest_model(catalog).first()
    if row is None:
        raise NoModelError("no model has been saved")
    return KernelModel.from_row(row)


class ModelStore:
    """A versioned model store backed by a folder. Each name resolves to its latest version."""

    def __init__(self, folder: Folder):
        self._table = AppendTable(folder, CATALOG_SCHEMA)

    def add(self, catalog: DataFrame, commit: str | None = None) -> None:
        """Append models that already have an id, name and timestamp."""
        self._table.append(catalog, commit)

    def save(
        self, models: DataFrame, name: Column | str, commit: str | None = None
    ) -> None:
        """Save newly fitted models under `name`, either a literal or a column with each model's name."""
        if isinstance(name, str) and not name:
            raise ValueError("a model needs a name")
        named_models = models.withColumns(
            {"model_name": lit(name), "saved_at": current_timestamp()}
        )
        model_id = shiftrightunsigned(xxhash64("model_name", "saved_at"), 1)
        self.add(named_models.withColumn("model_id", model_id), commit)

    def history(self) -> DataFrame:
        """Return the catalog of all saved model versions."""
        return self._table.read()

    def current(self) -> DataFrame:
        """Return a catalog with the latest version for each model name."""
        return _MODEL_VERSION_SERIES.last(self.history(), 1)

    def load(self, name: str) -> KernelModel:
        return load_latest_model(self.history().filter(col("model_name") == name))

    def load_version(self, model_id: int) -> KernelModel:
        """Load a model by id, even if a newer version exists under the same name."""
        return load_latest_model(self.history().filter(col("model_id") == model_id))
