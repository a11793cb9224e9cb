"""Test message encoding, decoding and validation. All payloads, including malformed ones, are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import (
    timestamp_at,
    make_input_df,
    collect_sorted_rows,
    make_tick_rows,
)
from tickloom.functions.times import format_clock_time
from tickloom.operators import messages
from tickloom.sources.topics import KafkaTopic, TopicNames, from_kafka, to_kafka

TICK_TEMPLATE = '{"StockSymbol":"A","LastTradePrice":%s}'

FINITE_PRICES = st.floats(allow_nan=False, allow_infinity=False)

EXPECTED_BY_PAYLOAD = {
    f"[{TICK_TEMPLATE % 1},{TICK_TEMPLATE % 2}]": 1.0,
    f"[{TICK_TEMPLATE % 1},7,[],null]": 1.0,
    f" [ {TICK_TEMPLATE % '-0.5e1'} ]\n": -5.0,
    "[%s]" % (TICK_TEMPLATE % '" 10.5 "'): 10.5,
    '[{"StockSymbol":"A","LastTradePrice":1,"LastTradePrice":2}]': 2.0,
    '[{"\\u0053tockSymbol":"A","LastTradePrice":0}]': 0.0,
    **{
        f"[{TICK_TEMPLATE % price}]": "bad_price"
        for price in ("1e999", "true", "null", "[1]", '{"a":1}')
    },
    **{
        "[%s]" % (TICK_TEMPLATE % f'"{text}"'): "bad_price"
        for text in ("1,234.50", "NaN", "", "1d", "0x10", "1e999")
    },
    '[{"StockSymbol":"A"}]': "bad_price",
    '[{"LastTradePrice":1}]': "missing_symbol",
    '[{"StockSymbol":7,"LastTradePrice":1}]': "missing_symbol",
    '[{"StockSymbol":"","LastTradePrice":"x"}]': "missing_symbol",
    **dict.fromkeys(
        ["[]", "oops", "", "[null]", TICK_TEMPLATE % 1, f"[[{TICK_TEMPLATE % 1}]]"],
        "malformed",
    ),
    **{
        f"[{TICK_TEMPLATE % 1}]{suffix}": "malformed"
        for suffix in ("x", "]", "}", ",1", ',"a":1', "[]")
    },
    **{
        f"[{TICK_TEMPLATE % price}]": "malformed"
        for price in ("NaN", "01", "+1", "'1'", "1,")
    },
    f"[{TICK_TEMPLATE % 1},]": "malformed",
    f'[{TICK_TEMPLATE % 1}],[{{"end_of_the_tickloom_document":true}}]': "malformed",
    f'[{TICK_TEMPLATE % 1}],"end_of_the_tickloom_document"': "malformed",
    f"[{TICK_TEMPLATE % 1},{{": "malformed",
}


def get_validation_results(spark, payloads):
    records_df = make_input_df(
        spark,
        "tick_records",
        [(i, 0, timestamp_at(0), text) for i, text in enumerate(payloads)],
    )
    validated_rows = collect_sorted_rows(
        messages.validate_tick_records(records_df), "msg_offset", "reason", "price"
    )
    return [reason or price for _, reason, price in validated_rows]


def test_validation_returns_price_or_rejection_reason(spark):
    assert (
        dict(
            zip(EXPECTED_BY_PAYLOAD, get_validation_results(spark, EXPECTED_BY_PAYLOAD))
        )
        == EXPECTED_BY_PAYLOAD
    )


@pytest.mark.parametrize(
    "whole",
    [
        '[{"StockSymbol":"A\\n","x":[1,{"y":"z"}],"LastTradePrice":1.5},{"StockSymbol":{}}]',
        '[{"StockSymbol":"AB","LastTradePrice":-12,"LastTradeDateTime":"2024-01-01T00:00Z"}]',
    ],
)
def test_malformed_payload_detection_matches_python_json_parser(spark, whole):
    def has_tick_structure(text):
        try:
            value = json.loads(text)
        except ValueError:
            return False
        return isinstance(value, list) and bool(value) and isinstance(value[0], dict)

    positions = range(len(whole) + 1)
    mutated_payloads = [whole[:i] for i in positions]
    for replacement in ["", *'[]{}",:\\\t0']:
        mutated_payloads += [
            whole[:i] + replacement + whole[i + num_deleted :]
            for i in positions
            for num_deleted in (0, 1)
        ]
    assert [
        v != "malformed" for v in get_validation_results(spark, mutated_payloads)
    ] == list(map(has_tick_structure, mutated_payloads))


def test_encoded_prices_are_truncated_toward_zero_without_scientific_notation(spark):
    expected_by_price = {
        101.9: "101",
        -3.7: "-3",
        -0.4: "0",
        34481520.0: "34481520",
        1e20: "1" + "0" * 20,
    }
    ticks_df = make_input_df(
        spark,
        "tick_history",
        make_tick_rows(*(('[A"/Ø]', 61.5, price) for price in expected_by_price)),
    )
    template = '[{"StockSymbol":"[A\\"/Ø]","LastTradePrice":%s,"LastTradeDateTime":"2024-01-01T00:01Z"}]'
    encoded_rows = collect_sorted_rows(
        messages.encode_ticks(ticks_df), "msg_offset", "payload"
    )
    assert [payload for _, payload in encoded_rows] == [
        template % text for text in expected_by_price.values()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(st.text(min_size=1), FINITE_PRICES), min_size=20))
def test_full_precision_ticks_round_trip_through_encoding_and_envelopes(spark, quotes):
    ticks_df = make_input_df(
        spark,
        "tick_history",
        make_tick_rows(*((symbol, 0, price) for symbol, price in quotes)),
    )
    records_df = messages.encode_ticks(ticks_df, whole_prices=False)
    feed_df = messages.wrap_envelopes(records_df.withColumn("topic", lit("prices")))
    routed_df = messages.route_envelopes(
        feed_df, "envelope", TopicNames(ticks="prices")
    )
    expected = collect_sorted_rows(ticks_df, "tick_id", "symbol", "price")
    assert (
        collect_sorted_rows(
            messages.decode_ticks(records_df), "msg_offset", "symbol", "price"
        )
        == expected
    )
    assert collect_sorted_rows(routed_df, "msg_offset", "symbol", "price") == expected


def test_result_messages_have_expected_field_order(spark):
    window_df = spark.createDataFrame(
        [("A", timestamp_at(10), 103.0, 5.0, None, 1)],
        "symbol string, window_end timestamp, average double, variance double, trend double, prediction int",
    )
    stats = json.loads(messages.encode_stats(window_df).first().payload)
    signal = json.loads(messages.encode_signals(window_df).first().payload)
    key_fields = [("symbol", "A"), ("timestamp", timestamp_at(10).timestamp())]
    assert list(stats.items()) == [*key_fields, ("average", 103), ("variance", 5)]
    signal_fields = [
        ("variance", 5),
        ("average", 103),
        ("trend", None),
        ("prediction", "1"),
    ]
    assert list(signal.items()) == key_fields + signal_fields


def test_clock_labels_floor_to_the_second(spark):
    expected_labels = {
        47109.9: "13:05:09",
        0.0: "00:00:00",
        -0.001: "23:59:59",
        86400 * 2.0**60: "00:00:00",
    }
    actual_labels = (
        spark.range(1)
        .select(*(format_clock_time(lit(seconds)) for seconds in expected_labels))
        .first()
    )
    assert list(actual_labels) == list(expected_labels.values())


def test_records_map_to_and_from_kafka_schema(spark):
    kafka_df = spark.createDataFrame(
        [(b"A", "Ø".encode(), "ticks", 3, 17, timestamp_at(1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp,"
        " timestampType int",
    )
    assert collect_sorted_rows(from_kafka(kafka_df)) == [
        ("A", 3, 17, timestamp_at(1), "Ø")
    ]
    assert to_kafka(from_kafka(kafka_df)).first().asDict() == {"key": "A", "value": "Ø"}
    options = KafkaTopic(
        spark, "broker.invalid:9092", "ticks", {"startingOffsets": "latest"}
    ).read_options
    assert (options["subscribe"], options["startingOffsets"]) == ("ticks", "latest")


@pytest.mark.parametrize(
    "names", [("", "b", "c"), ("a", None, "c"), ("a", "a", "c"), ("../a", "b", "c")]
)
def test_rejects_missing_duplicate_or_unsafe_topic_names(names):
    with pytest.raises(ValueError):
        TopicNames(*names)
