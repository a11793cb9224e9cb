"""Column expressions for price validation, aggregation and feature engineering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hypot,
    lit,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

FEATURE_COLUMNS = ("x_mean", "x_variance", "x_trend")


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < float("inf")


def has_symbol() -> Column:
    """Check that `symbol` is neither null nor empty, without trimming or normalizing it."""
    return col("symbol").isNotNull() & (col("symbol") != "")


def truncate_price(price: Column) -> Column:
    """Truncate a price of any magnitude toward zero."""
    return price - price % 1


def mean_and_variance(price: Column | str = "price") -> list[Column]:
    """Return the aggregates `n`, `average` and population `variance`, numerically stable at large prices."""
    return [
        count(price).alias("n"),
        avg(price).alias("average"),
        var_pop(price).alias("variance"),
    ]


def trend_slope(
    price: Column | str = "price", position: Column | str = "position"
) -> Column:
    """Return an aggregate for the least-squares slope of position on price; null for constant prices.

    Price is deliberately the independent variable: prices 100, 102, 104, 106 give 0.5. Positions must
    be consecutive but may start at any offset.
    """
    return when(F.min(price) < F.max(price), regr_slope(position, price))


def normalized_features(
    mean: Column, variance: Column, slope: Column
) -> dict[str, Column]:
    """Build the classifier's `FEATURE_COLUMNS` by L2-normalizing the three statistics in each row.

    A null slope is treated as 0, and a zero vector stays zero.
    """
    components = (mean, variance, coalesce(slope, lit(0.0)))
    norm = hypot(hypot(components[0], components[1]), components[2])
    return {
        name: coalesce(try_divide(component, norm), lit(0.0))
        for name, component in zip(FEATURE_COLUMNS, components)
    }
