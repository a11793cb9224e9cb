"""Tests on small inputs with hand-computed expected results."""

import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    timestamp_at,
    make_input_df,
    collect_sorted_rows,
    run_duckdb_sql,
    make_tick_rows,
)
from tickloom.operators import examples, outcomes, stats, watchlist
from tickloom.operators.backtest import backtest
from tickloom.operators.bars import get_request_dates
from tickloom.operators.outliers import compute_clipped_stats
from tickloom.operators.ticks import clean_ticks
from tickloom.plans import dashboard
from tickloom.plans.stats_sql import CLIPPED_STATS
from tickloom.sources.tables import Tables

TICKS = [
    ("AAA", 0, 100),
    ("BBB", 1, 50),
    ("AAA", 3, 102),
    ("BBB", 4, 50),
    ("AAA", 6, 104),
    ("AAA", 9, 106),
    ("AAA", 10, 93),
    ("CCC", 12, 7),
]

# Prices that climb by 1 to a peak at index 36 and then fall.
PEAK_PRICE_SERIES = [136 - abs(i - 36) for i in range(45)]


def ticks(spark, rows):
    return clean_ticks(make_input_df(spark, "tick_history", make_tick_rows(*rows)))


def bars(spark, prices):
    rows = [
        (i, "A", datetime.date(2024, 1, 1), timestamp_at(i), price, 1)
        for i, price in enumerate(prices)
    ]
    return make_input_df(spark, "minute_bars", rows)


def test_boundary_tick_belongs_to_next_window(spark):
    expected = [
        ("AAA", timestamp_at(5), 2, 101, 1),
        ("AAA", timestamp_at(10), 2, 105, 1),
        ("AAA", timestamp_at(15), 1, 93, 0),
        ("BBB", timestamp_at(5), 2, 50, 0),
        ("CCC", timestamp_at(15), 1, 7, 0),
    ]
    assert_rows_equal(
        collect_sorted_rows(stats.tumbling_stats(ticks(spark, TICKS))), expected
    )


def test_trend_is_regression_slope_of_position_on_price(spark):
    expected = [
        ("AAA", timestamp_at(10), 4, 103, 5, 0.5),
        *(("AAA", timestamp_at(end), 5, 101, 20, -0.1) for end in (20, 30)),
        ("AAA", timestamp_at(40), 1, 93, 0, None),
        *(("BBB", timestamp_at(end), 2, 50, 0, None) for end in (10, 20, 30)),
        *(("CCC", timestamp_at(end), 1, 7, 0, None) for end in (20, 30, 40)),
    ]
    assert_rows_equal(
        collect_sorted_rows(stats.sliding_stats(ticks(spark, TICKS))), expected
    )


def test_variance_is_numerically_stable_at_large_prices(spark):
    large_price_df = ticks(spark, [("A", 60 * i, 1_000_000_001 + i) for i in range(3)])
    assert stats.compute_price_moments(
        large_price_df
    ).first().variance == pytest.approx(2 / 3)
    assert stats.roll_up_stats(large_price_df).filter(
        "resolution = 'day'"
    ).first().variance == pytest.approx(2 / 3)
    features_df = examples.compute_rolling_features(
        bars(spark, [1e9 + i for i in range(30)])
    )
    assert_rows_equal(
        collect_sorted_rows(features_df, "variance", "trend"), [(899 / 12, 1)]
    )


def test_window_length_must_be_a_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        stats.sliding_stats(ticks(spark, TICKS), length=25, slide=10)


def test_clipping_stops_after_ten_iterations_regardless_of_chunk_size(spark):
    prices = [1.0] * 30 + [100.0**power for power in range(1, 13)]
    ticks_df = ticks(spark, [("A", i, price) for i, price in enumerate(prices)])
    for chunk_levels in (1000, 2):
        clipped_df = compute_clipped_stats(ticks_df, chunk_levels=chunk_levels)
        assert collect_sorted_rows(clipped_df, "kept", "dropped", "rounds") == [
            (32, 10, 10)
        ]


def test_clipped_stats_match_reference_for_large_and_small_daily_groups(
    spark, awkward_dir
):
    ticks_df = clean_ticks(Tables(spark, awkward_dir).read("tick_history"))
    assert_results_equal(
        compute_clipped_stats(ticks_df, chunk_levels=20),
        run_duckdb_sql(awkward_dir, CLIPPED_STATS),
    )


def test_examples_require_full_window_and_label_unchanged_price_as_zero(spark):
    examples_df = examples.build_bar_examples(bars(spark, PEAK_PRICE_SERIES))
    assert collect_sorted_rows(examples_df, "bar_id", "label") == list(
        zip(range(29, 35), [1, 1, 0, 0, 0, 0])
    )
    first_features = collect_sorted_rows(
        examples_df.filter("bar_id = 29"), "x_mean", "x_variance", "x_trend"
    )
    assert_rows_equal(first_features, [(0.836776, 0.547497, 0.007308)], absolute=1e-6)


def test_folds_are_contiguous_with_larger_folds_first(spark):
    labelled_df = bars(spark, [1] * 10).withColumn(
        "label", (col("bar_id") < 7).cast("int")
    )
    folds = [
        fold
        for _, fold in collect_sorted_rows(
            examples.with_folds(labelled_df), "bar_id", "fold"
        )
    ]
    assert folds == [0, 0, 1, 1, 2, 3, 4] + [0, 1, 2]


def test_true_negative_counts_toward_accuracy_only(spark):
    predictions_df = make_input_df(
        spark,
        "prediction_log",
        [
            (i, "A", timestamp_at(30 + i), prediction)
            for i, prediction in enumerate("101001")
        ],
    )
    ticks_df = ticks(
        spark, [("A", i, price) for i, price in enumerate(PEAK_PRICE_SERIES)]
    )
    outcomes_df = outcomes.compute_prediction_outcomes(
        outcomes.filter_valid_predictions(predictions_df), ticks_df
    )
    assert_rows_equal(
        collect_sorted_rows(outcomes.compute_hit_rates(outcomes_df)),
        [("A", 6, 1, 1 / 6, 1 / 2)],
    )


def test_consecutive_trades_continue_across_segments(spark, tiny_segments):
    ticks_df = ticks(spark, [("A", i, i * i) for i in range(300)])
    predictions_df = make_input_df(
        spark,
        "prediction_log",
        [(i, "A", timestamp_at(4 + i // 3), "1") for i in range(900)],
    )
    trades_df = backtest(outcomes.filter_valid_predictions(predictions_df), ticks_df)
    expected = [
        (trade_no, buy_idx**2, (buy_idx + 10) ** 2 - 9)
        for trade_no, buy_idx in enumerate(range(3, 290, 10), 1)
    ]
    assert (
        collect_sorted_rows(trades_df, "trade_no", "buy_price", "total_profit")
        == expected
    )


def test_watchlist_filter_keeps_history_and_subscription_filter_is_point_in_time(spark):
    requests = [
        ("AAA", 0, "add"),
        ("AAA", 1, "add"),
        ("BBB", 2, "add"),
        ("CCC", 3, "remove"),
    ]
    requests += [("", 4, "add"), ("AAA", 6, "remove"), ("AAA", 10, "add")]
    commands_df = make_input_df(
        spark,
        "watch_commands",
        [(s, symbol, timestamp_at(s), op) for symbol, s, op in requests],
    )
    ticks_df = ticks(spark, TICKS)
    assert collect_sorted_rows(watchlist.get_active_watchlist(commands_df)) == [
        ("AAA", timestamp_at(10)),
        ("BBB", timestamp_at(2)),
    ]
    assert collect_sorted_rows(
        watchlist.filter_watched(ticks_df, commands_df), "tick_id"
    ) == [(i,) for i in range(7)]
    subscribed_rows = collect_sorted_rows(
        watchlist.filter_subscribed(ticks_df, commands_df), "tick_id", "command_id"
    )
    assert subscribed_rows == [(0, 0), (2, 0), (3, 2), (6, 10)]
    sizes = collect_sorted_rows(
        watchlist.compute_command_outcomes(commands_df), "command_id", "watchlist_size"
    )
    assert [size for _, size in sizes] == [1, 1, 2, 2, 2, 1, 2]


def test_request_dates_span_month_boundary():
    assert get_request_dates("2020-03-01", 3) == [20200228, 20200229, 20200301]


def test_unknown_metric_raises(spark, awkward_dir):
    with pytest.raises(ValueError, match="unknown metric"):
        dashboard.select_metric(spark, awkward_dir, "volume")
