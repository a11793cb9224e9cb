"""Approximate aggregates must match the exact results within their stated error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import timestamp_at, write_input_tables, collect_sorted_rows
from tickloom.plans import stats


@pytest.fixture(scope="module")
def ticks():
    """Generate enough ticks and symbols per hour to force every sketch to compress, plus one isolated tick."""
    rng = random.Random(3)
    rows = [(-1, "LONE", timestamp_at(-1), 5.0, timestamp_at(-2))]
    for tick_id in range(240_000):
        symbol = rng.choice(["HOT", f"P{int(rng.paretovariate(0.6))}", f"U{tick_id}"])
        event_seconds = rng.uniform(0, 3 * 3600)
        received_seconds = event_seconds + rng.expovariate(0.2) - 1
        rows.append(
            (
                tick_id,
                symbol,
                timestamp_at(event_seconds),
                rng.lognormvariate(3, 1),
                timestamp_at(received_seconds),
            )
        )
    return rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, ticks):
    invalid_ticks = [
        (-2, None, timestamp_at(-1), 1.0, timestamp_at(20)),
        (-3, "NAN", timestamp_at(-1), float("nan"), timestamp_at(20)),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("sketches"),
        tick_history=ticks + ticks[:9000] + invalid_ticks,
    )


def hour(tick):
    return tick[2].replace(minute=0, second=0, microsecond=0)


def group_values_by_key(ticks, key_fn, value_fn):
    groups = defaultdict(list)
    for tick in ticks:
        groups[key_fn(tick)].append(value_fn(tick))
    return groups


def assert_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )


def test_price_quantiles(spark, data_dir, ticks):
    prices = group_values_by_key(
        ticks, lambda tick: (tick[1], tick[2].date()), lambda tick: tick[3]
    )
    result = collect_sorted_rows(stats.approx_price_quantiles(spark, data_dir))
    assert len(result) == len(prices)
    for symbol, day, tick_count, *estimates in result:
        assert tick_count == len(prices[symbol, day])
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert_quantile(estimate, prices[symbol, day], quantile, 0.01)


def test_delivery_lag_includes_invalid_rows(spark, data_dir, ticks):
    lags = group_values_by_key(
        ticks, hour, lambda tick: (tick[4] - tick[2]) // tick[2].resolution
    )
    lags[timestamp_at(-3600)] += [21_000_000] * 2
    result = collect_sorted_rows(stats.approx_delivery_lag(spark, data_dir))
    assert len(result) == len(lags)
    for start, tick_count, slow_count, *estimates in result:
        assert (tick_count, slow_count) == (
            len(lags[start]),
            sum(lag > 10**7 for lag in lags[start]),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.99, 0.999)):
            assert_quantile(estimate, lags[start], quantile, 0.0005)


def test_active_symbols(spark, data_dir, ticks):
    symbols = group_values_by_key(
        ticks, lambda tick: ("hour", hour(tick)), lambda tick: tick[1]
    )
    symbols |= group_values_by_key(
        ticks, lambda tick: ("day", hour(tick).replace(hour=0)), lambda tick: tick[1]
    )
    result = collect_sorted_rows(stats.approx_active_symbols(spark, data_dir))
    assert len(result) == len(symbols)
    for resolution, start, tick_count, estimate in result:
        assert tick_count == len(symbols[resolution, start])
        assert estimate == pytest.approx(len(set(symbols[resolution, start])), rel=0.03)


def test_busiest_symbols(spark, data_dir, ticks):
    result = collect_sorted_rows(stats.approx_busiest_symbols(spark, data_dir))
    reported = {
        (start, symbol): (total, estimate) for start, symbol, total, estimate in result
    }
    for start, symbols in group_values_by_key(
        ticks, hour, lambda tick: tick[1]
    ).items():
        total = len(symbols)
        for symbol, count in Counter(symbols).items():
            if (start, symbol) in reported:
                assert count >= 0.005 * total
                assert reported.pop((start, symbol)) == (
                    total,
                    pytest.approx(count, abs=0.001 * total),
                )
            else:
                assert count < 0.01 * total
    assert not reported
