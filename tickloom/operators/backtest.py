"""Backtest a strategy that buys on up predictions and holds one share at a time.

Whether a signal opens a trade depends on all earlier trades, which no window function can express.
However, the only state carried into a segment of a long series is its entry delay: the number of ticks
until the open position closes. Each segment is therefore first simulated for every possible delay, the
small results are chained per symbol, and all segments are then replayed in parallel with their actual delay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tickloom.defaults import HORIZON
from tickloom.operators.outcomes import compute_prediction_outcomes
from tickloom.operators.segments import SEGMENT
from tickloom.operators.series import Series, row_number, running_sum
from tickloom.session import materialize

_SIGNAL_SERIES = Series(["symbol"], ["window_end", "prediction_id"])
_SEGMENT_KEYS = ["symbol", SEGMENT]


def backtest(
    predictions: DataFrame, ticks: DataFrame, hold_ticks: int = HORIZON
) -> DataFrame:
    """Buy at each up prediction's anchor tick and sell `hold_ticks` later, unless a position is already open."""
    running_tick_count = running_sum(col("tick").isNotNull().cast("int"))
    up_predictions = predictions.where(col("prediction") == 1)
    signals = materialize(
        compute_prediction_outcomes(
            up_predictions, ticks, hold_ticks, anchor_no=running_tick_count
        ).select(
            "symbol",
            *_SIGNAL_SERIES.order,
            "anchor_no",
            col("anchor_price").alias("buy_price"),
            col("later_price").alias("sell_price"),
        )
    )
    trades = materialize(
        _select_entry_signals(
            _with_entry_delays(signals, hold_ticks), hold_ticks
        ).select(signals.columns)
    )
    cumulative_profit = running_sum(col("sell_price") - col("buy_price"))
    return _SIGNAL_SERIES.annotate(
        trades, trade_no=row_number(), total_profit=cumulative_profit
    ).select(
        "symbol", "trade_no", "prediction_id", "buy_price", "sell_price", "total_profit"
    )


def _with_entry_delays(signals: DataFrame, hold_ticks: int) -> DataFrame:
    """Add each signal's segment and `delay`, the ticks from the segment's first anchor until a trade can open."""
    segments = _SIGNAL_SERIES.segments(signals)
    if segments is None:
        return signals.withColumns({SEGMENT: lit(0), "delay": lit(0)})

    def propagate_delays(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values(SEGMENT)
        exit_tick, delays = 0, []
        for first_anchor, exits in zip(summaries["first_anchor"], summaries["exits"]):
            delays.append(max(0, exit_tick - first_anchor))
            exit_tick = exits[delays[-1]]
        return summaries[_SEGMENT_KEYS].assign(delay=delays)

    # One row per segment of a long series, so the size is bounded by the planned number of segments.
    summaries = _compute_segment_exits(
        segments.assign(signals, long_only=True), hold_ticks
    )
    delays = summaries.groupBy("symbol").applyInPandas(
        propagate_delays, f"symbol string, {SEGMENT} bigint, delay bigint"
    )
    return (
        segments.assign(signals)
        .join(broadcast(delays), _SEGMENT_KEYS, "left")
        .fillna({"delay": 0})
    )


def _compute_segment_exits(signals: DataFrame, hold_ticks: int) -> DataFrame:
    """Compute the exit tick of each segment's last trade for every entry delay from 0 to `hold_ticks`."""

    def simulate_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        for key, segment_rows in groupby(rows, itemgetter(0, 1)):
            first_anchor, exits = None, []
            for _, _, anchor in segment_rows:
                if first_anchor is None:
                    first_anchor, exits = anchor, range(anchor, anchor + hold_ticks + 1)
                exits = [
                    anchor + hold_ticks if anchor >= exit_tick else exit_tick
                    for exit_tick in exits
                ]
            yield pd.DataFrame([(*key, first_anchor, exits)])

    anchors = signals.select(*_SEGMENT_KEYS, "anchor_no").repartition(*_SEGMENT_KEYS)
    return anchors.sortWithinPartitions(*anchors.columns).mapInPandas(
        simulate_segments,
        f"symbol string, {SEGMENT} bigint, first_anchor bigint, exits array<bigint>",
    )


def _select_entry_signals(signals: DataFrame, hold_ticks: int) -> DataFrame:
    """Keep the signals that occur while no position is open, scanning each segment one batch at a time."""

    def filter_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_segment, exit_tick = None, 0
        for batch in batches:
            entry_mask = []
            rows = batch[[*_SEGMENT_KEYS, "delay", "anchor_no"]].itertuples(
                index=False, name=None
            )
            for *segment, delay, anchor in rows:
                if segment != current_segment:
                    current_segment = segment
                    exit_tick = anchor + delay
                entry_mask.append(anchor >= exit_tick)
                if entry_mask[-1]:
                    exit_tick = anchor + hold_ticks
            yield batch.loc[entry_mask]

    sorted_signals = signals.repartition(*_SEGMENT_KEYS).sortWithinPartitions(
        *_SEGMENT_KEYS, *_SIGNAL_SERIES.order
    )
    return sorted_signals.mapInPandas(filter_entries, signals.schema)
