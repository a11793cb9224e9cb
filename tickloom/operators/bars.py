"""Build the minute-bar history from the vendor's daily responses."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    to_date,
    try_to_date,
    when,
)

from tickloom.functions.evaluation import prevent_filter_pushdown
from tickloom.functions.json_values import with_objects
from tickloom.functions.prices import has_symbol, is_finite
from tickloom.functions.wire import BAR_FIELDS
from tickloom.operators.series import Series, row_number

SYMBOL_DAY_KEYS = ["symbol", "trade_date"]

# Stored bars are ordered by timestamp; fetched bars by trade date and position in the response.
STORED_BAR_SERIES = Series(["symbol"], ["ts", "bar_id"])
FETCHED_BAR_SERIES = Series(["symbol"], ["trade_date", "bar_index"])


def get_request_dates(end_date: str, num_days: int) -> list[int]:
    """Return the `num_days` calendar days up to and including the ISO date `end_date`, as yyyyMMdd integers."""
    end = datetime.date.fromisoformat(end_date)
    dates = (
        end - datetime.timedelta(days=offset) for offset in reversed(range(num_days))
    )
    return [int(date.strftime("%Y%m%d")) for date in dates]


def valid_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that have a symbol and a finite, positive average."""
    return bars.filter(has_symbol() & (col("average") > 0) & is_finite("average"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse daily responses into `trade_date` and `averages`, setting a rejection `reason` on invalid ones.

    `averages` has one entry per array element, null where the element has no numeric average. Only
    rejected responses retain their body.
    """
    request_date = col("request_date")
    trade_date = when(
        request_date.between(1000_00_00, 9999_99_99),
        try_to_date(request_date.cast("string"), "yyyyMMdd"),
    )
    reason = (
        when(~has_symbol(), "missing_symbol")
        .when(col("trade_date").isNull(), "bad_date")
        .when(col("averages").isNull(), "malformed")
    )
    parsed = with_objects(responses, "averages", col("body"), BAR_FIELDS)
    return (
        prevent_filter_pushdown(
            parsed.withColumn("averages", col("averages.average")), "averages"
        )
        .withColumn("trade_date", trade_date)
        .withColumn("reason", reason)
        .withColumn("body", when(col("reason").isNotNull(), col("body")))
    )


def rejected_responses(validated_responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their body and rejection reason."""
    return validated_responses.filter(col("reason").isNotNull()).drop(
        "trade_date", "averages"
    )


def extract_latest_bars(validated_responses: DataFrame) -> DataFrame:
    """Extract the bars with a positive average from the latest valid response for each symbol and day."""
    response_series = Series(SYMBOL_DAY_KEYS, ["fetched_at", "response_id"])
    return (
        response_series.last(validated_responses.filter(col("reason").isNull()), 1)
        .select(*SYMBOL_DAY_KEYS, posexplode("averages").alias("bar_index", "average"))
        .transform(valid_bars)
    )


def number_bars(bars: DataFrame) -> DataFrame:
    """Add `bar_no`, a consecutive row number per symbol across all fetched days."""
    return FETCHED_BAR_SERIES.annotate(bars, bar_no=row_number())


def summarise_merge(merged_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Report price statistics and the merge outcome (kept, inserted or replaced) for each symbol and day.

    A non-null `bar_index` marks the bars that came from a response.
    """
    stored_days = (
        stored_bars.select(*SYMBOL_DAY_KEYS)
        .distinct()
        .withColumn("was_stored", lit(True))
    )
    outcome = when(~col("fetched"), "kept").when(col("was_stored"), "replaced")
    return (
        merged_bars.groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            (count("bar_index") > 0).alias("fetched"),
            count("*").alias("bars"),
            avg("average").alias("mean_price"),
            F.min("average").alias("low_price"),
            F.max("average").alias("high_price"),
        )
        .join(stored_days, SYMBOL_DAY_KEYS, "left")
        .withColumn("outcome", outcome.otherwise("inserted"))
        .select(
            *SYMBOL_DAY_KEYS, "outcome", "bars", "mean_price", "low_price", "high_price"
        )
    )


def find_days_to_refetch(responses: DataFrame, dates: list[int]) -> DataFrame:
    """Find the `dates` that have no valid response, for every symbol ever requested."""
    attempts = (
        validate_responses(
            responses.filter(has_symbol() & col("request_date").isin(dates))
        )
        .groupBy(*SYMBOL_DAY_KEYS)
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            bool_or(col("reason").isNull()).alias("covered"),
        )
    )
    calendar = array(*(to_date(lit(str(date)), "yyyyMMdd") for date in dates))
    return (
        responses.filter(has_symbol())
        .select("symbol")
        .distinct()
        .withColumn("trade_date", explode(calendar))
        .join(attempts, SYMBOL_DAY_KEYS, "left")
        .filter(~coalesce("covered", lit(False)))
        .select(
            *SYMBOL_DAY_KEYS,
            coalesce("attempts", lit(0)).alias("attempts"),
            "last_attempt_at",
        )
    )
