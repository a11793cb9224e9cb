"""Validate, decode and encode messages. All transformations are stateless and support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    from_json,
    lit,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from tickloom.functions import wire
from tickloom.functions.evaluation import prevent_filter_pushdown
from tickloom.functions.json_values import json_number, json_string, with_json_object
from tickloom.functions.prices import has_symbol
from tickloom.functions.times import parse_minute
from tickloom.sources.topics import TopicNames

RECORD_ID = ("partition_no", "msg_offset")

# Fields of each message type, keyed by the logical topic name that `route_envelopes` assigns.
MESSAGE_FIELDS = {
    "ticks": ("symbol", "point_time", "price"),
    "stats": ("symbol", "point_time", "average", "variance"),
    "signals": ("symbol", "point_time", "average", "variance", "trend", "prediction"),
}


def validate_tick_records(records: DataFrame) -> DataFrame:
    """Parse tick records into `symbol` and `price`, setting a rejection `reason` on invalid records.

    The tick is the message's first element. Only rejected records retain their payload, to keep valid rows small.
    """
    validated = (
        wire.with_parsed_tick(records, col("payload"))
        .withColumns({"symbol": col("tick.symbol"), "price": col("tick.price")})
        .withColumn("reason", _rejection_reason(col("tick")))
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
    )
    result_cols = ("symbol", "price", "payload", "reason")
    return prevent_filter_pushdown(
        validated.select(*RECORD_ID, "ts", *result_cols), *result_cols
    )


def get_accepted_ticks(validated: DataFrame) -> DataFrame:
    """Return the ticks that passed validation."""
    return validated.filter(col("reason").isNull()).select(
        *RECORD_ID, "symbol", "ts", "price"
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the tick records that failed validation, with their payload and rejection reason."""
    return validated.filter(col("reason").isNotNull()).select(
        *RECORD_ID, "ts", "payload", "reason"
    )


def decode_ticks(records: DataFrame) -> DataFrame:
    """Decode tick records into typed ticks, dropping invalid records."""
    return get_accepted_ticks(validate_tick_records(records))


def validate_quotes(responses: DataFrame) -> DataFrame:
    """Parse `price` from each quote response, setting a rejection `reason` on invalid responses.

    Only rejected responses retain their body.
    """
    is_valid = col("reason").isNull()
    validated = (
        with_json_object(responses, "document", col("body"), wire.QUOTE_FIELDS)
        .withColumn("price", json_number(col("document.quote.latestPrice")))
        .withColumn("reason", _rejection_reason(col("document")))
        .withColumn("price", when(is_valid, col("price")))
        .withColumn("body", when(~is_valid, col("body")))
    )
    result_cols = ("price", "body", "reason")
    return prevent_filter_pushdown(
        validated.select("fetch_id", "symbol", "ts", *result_cols), *result_cols
    )


def quotes_to_ticks(validated: DataFrame) -> DataFrame:
    """Convert quote responses that passed validation to ticks, using `fetch_id` as `tick_id`."""
    ticks = validated.filter(col("reason").isNull())
    return ticks.select(col("fetch_id").alias("tick_id"), "symbol", "ts", "price")


def get_rejected_quotes(validated: DataFrame) -> DataFrame:
    """Return the quote responses that failed validation, with their body and rejection reason."""
    return validated.filter(col("reason").isNotNull()).drop("price")


def encode_ticks(ticks: DataFrame, whole_prices: bool = True) -> DataFrame:
    """Encode ticks as tick topic records. Each record retains the full timestamp and the tick ID."""
    payload = wire.tick_payload(col("symbol"), col("price"), col("ts"), whole_prices)
    return _build_records(ticks, col("tick_id"), col("ts"), payload)


def encode_stats(stats: DataFrame, timestamp_col: str = "window_end") -> DataFrame:
    """Encode window stats as stats topic records, using `timestamp_col` as the message time."""
    return _build_window_records(stats, wire.stats_payload(col(timestamp_col)))


def encode_signals(
    signals: DataFrame, timestamp_col: str = "window_end", traced: bool = False
) -> DataFrame:
    """Encode scored windows as signal topic records, using `timestamp_col` as the message time."""
    return _build_window_records(
        signals, wire.signal_payload(col(timestamp_col), traced)
    )


def decode_results(records: DataFrame) -> DataFrame:
    """Parse stats or signal payloads into columns, with the message time as `window_end`."""
    fields = wire.result_fields(col("document"))
    fields["window_end"] = timestamp_seconds(fields.pop("point_time"))
    parsed = with_json_object(records, "document", col("payload"), wire.RESULT_FIELDS)
    return parsed.withColumns(fields).drop("document", "payload")


def decode_traced_signals(records: DataFrame) -> DataFrame:
    """Decode signals like `decode_results`, adding the trace fields `margin` and `model_id`."""
    traced = records.withColumn(
        "trace", from_json("payload", f"struct<{wire.TRACE_FIELDS}>")
    )
    return decode_results(traced).select("*", "trace.*").drop("trace")


def wrap_envelopes(records: DataFrame) -> DataFrame:
    """Wrap records tagged with a `topic` in envelopes for the dashboard feed."""
    envelope = wire.envelope(col("topic"), col("payload"))
    return records.select("topic", *RECORD_ID, "ts", envelope.alias("envelope"))


def route_envelopes(
    feed: DataFrame, message_col: str = "message", topics: TopicNames = TopicNames()
) -> DataFrame:
    """Unwrap the envelopes in `message_col` and parse each payload with its topic's schema.

    `topic` is mapped to ticks, stats or signals. Messages that are malformed, have no symbol or come
    from other topics are dropped. The feed's other columns are passed through.
    """
    passthrough_cols = [
        name for name in feed.columns if name not in (message_col, "topic")
    ]
    topic_map = create_map(
        *(
            lit(topic_name)
            for pair in zip(topics, MESSAGE_FIELDS)
            for topic_name in pair
        )
    )
    unwrapped = with_json_object(
        feed, "wrapper", col(message_col), wire.ENVELOPE_FIELDS
    ).select(
        *passthrough_cols,
        try_element_at(topic_map, col("wrapper.topic")).alias("topic"),
        json_string(col("wrapper.value")).alias("payload"),
    )
    topic, payload = col("topic"), col("payload")
    supported_messages = prevent_filter_pushdown(unwrapped, "topic", "payload").filter(
        topic.isNotNull()
    )

    parsed = wire.with_parsed_tick(supported_messages, when(topic == "ticks", payload))
    parsed = with_json_object(
        parsed, "result", when(topic != "ticks", payload), wire.RESULT_FIELDS
    )
    fields = {
        "symbol": col("tick.symbol"),
        "point_time": parse_minute(col("tick.minute")).cast("double"),
        "price": col("tick.price"),
    }
    for name, value in wire.result_fields(col("result")).items():
        source_topics = [
            topic_name
            for topic_name in ("stats", "signals")
            if name in MESSAGE_FIELDS[topic_name]
        ]
        fields[name] = when(topic.isin(source_topics), value).otherwise(
            fields.get(name)
        )
    routed = parsed.withColumns(fields).select(*passthrough_cols, "topic", *fields)
    return prevent_filter_pushdown(routed, *fields).filter(has_symbol())


def _rejection_reason(document: Column) -> Column:
    return (
        when(document.isNull(), "malformed")
        .when(~has_symbol(), "missing_symbol")
        .when(col("price").isNull(), "bad_price")
    )


def _build_window_records(windows: DataFrame, payload: Column) -> DataFrame:
    return _build_records(
        windows, unix_seconds("window_end"), col("window_end"), payload
    )


def _build_records(
    df: DataFrame, offset: Column, ts: Column, payload: Column
) -> DataFrame:
    return df.select(
        col("symbol").alias("key"),
        lit(0).cast("bigint").alias("partition_no"),
        offset.alias("msg_offset"),
        ts.alias("ts"),
        payload.alias("payload"),
    )
