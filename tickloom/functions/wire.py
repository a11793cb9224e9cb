"""JSON serialization and parsing for topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from tickloom.functions.json_values import (
    json_decimal,
    json_number,
    json_string,
    with_objects,
)
from tickloom.functions.times import format_minute

# Field names of a tick message, in wire order.
SYMBOL_FIELD = "StockSymbol"
PRICE_FIELD = "LastTradePrice"
TIME_FIELD = "LastTradeDateTime"

# Read schemas for each document type. Strings are read as variants to distinguish them from
# numbers. The tick price is read as a string because it may be quoted.
QUOTE_FIELDS = "quote: struct<latestPrice: double>"
BAR_FIELDS = "average: double"
TICK_FIELDS = f"{SYMBOL_FIELD}: variant, {PRICE_FIELD}: string, {TIME_FIELD}: string"
RESULT_FIELDS = (
    "symbol: variant, timestamp: double, average: double, variance: double,"
    " trend: double, prediction: variant"
)
TRACE_FIELDS = "margin: double, model_id: bigint"
ENVELOPE_FIELDS = "topic: string, value: variant"

# Matches a tick message in the producer's exact format, provided the symbol needs no escaping.
_CANONICAL_TICK_PATTERN = (
    rf'\A\[\{{"{SYMBOL_FIELD}":"([^"\\\x00-\x1f]+)",'
    rf'"{PRICE_FIELD}":(-?(?:0|[1-9]\d{{0,17}})),'
    rf'"{TIME_FIELD}":"([\dTZ:-]*)"\}}\]\z'
)


def tick_payload(
    symbol: Column, price: Column, ts: Column, whole_prices: bool = True
) -> Column:
    """Serialize a tick as a one-element JSON array, with the timestamp truncated to the minute.

    If `whole_prices` is true, the price is truncated toward zero and written without scientific notation.
    """
    price_str = price.cast("string")
    if whole_prices:
        price_str = coalesce(
            price.try_cast("bigint").cast("string"), format_string("%.0f", price)
        )
    return concat(
        lit(f'[{{"{SYMBOL_FIELD}":'),
        btrim(to_json(array(symbol)), lit("[]")),
        lit(f',"{PRICE_FIELD}":'),
        price_str,
        lit(f',"{TIME_FIELD}":"'),
        format_minute(ts),
        lit('"}]'),
    )


def stats_payload(timestamp: Column) -> Column:
    """Serialize a stats message from the `symbol`, `average` and `variance` columns."""
    return _json_object("symbol", _epoch_seconds(timestamp), "average", "variance")


def signal_payload(timestamp: Column, include_trace: bool = False) -> Column:
    """Serialize a signal message. The trend is written even when null; the prediction is a string.

    If `include_trace` is true, the `TRACE_FIELDS` are appended.
    """
    prediction = col("prediction").cast("string").alias("prediction")
    trace_cols = ("margin", "model_id") if include_trace else ()
    return _json_object(
        "symbol",
        _epoch_seconds(timestamp),
        "variance",
        "average",
        "trend",
        prediction,
        *trace_cols,
    )


def envelope(topic: Column, payload: Column) -> Column:
    """Build a dashboard feed message containing the topic and the payload as a JSON string."""
    return _json_object(topic.alias("topic"), payload.alias("value"))


def with_parsed_tick(df: DataFrame, payload: Column) -> DataFrame:
    """Add a `tick` struct with the `symbol`, `price` and raw `minute` of the message's first element.

    The struct is null if there is no such element. Nearly all messages use the producer's canonical
    format and are parsed with a regex, which is several times faster than the JSON parser fallback.
    """

    def build_tick(symbol: Column, price: Column, minute: Column) -> Column:
        return struct(
            symbol.alias("symbol"), price.alias("price"), minute.alias("minute")
        )

    symbol, price, minute = (
        regexp_extract(payload, _CANONICAL_TICK_PATTERN, group) for group in (1, 2, 3)
    )
    is_canonical = col("plain_symbol") != ""
    first = get("elements", 0)
    regex_tick = build_tick(col("plain_symbol"), price.try_cast("double"), minute)
    json_tick = build_tick(
        json_string(first[SYMBOL_FIELD]),
        json_decimal(first[PRICE_FIELD]),
        first[TIME_FIELD],
    )
    return (
        df.withColumn("plain_symbol", symbol)
        .transform(with_objects, "elements", when(~is_canonical, payload), TICK_FIELDS)
        .withColumn(
            "tick", when(is_canonical, regex_tick).when(first.isNotNull(), json_tick)
        )
        .drop("plain_symbol", "elements")
    )


def result_fields(result: Column) -> dict[str, Column]:
    """Extract the columns of a stats or signal message parsed with `RESULT_FIELDS`."""
    return {
        "symbol": json_string(result["symbol"]),
        "point_time": json_number(result["timestamp"]),
        "average": json_number(result["average"]),
        "variance": json_number(result["variance"]),
        "trend": json_number(result["trend"]),
        "prediction": json_string(result["prediction"]),
    }


def _epoch_seconds(timestamp: Column) -> Column:
    return timestamp.cast("decimal(19,6)").alias("timestamp")


def _json_object(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
