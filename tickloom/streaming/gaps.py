"""Incrementally detect gaps in each symbol's tick feed.

The state table has one row per symbol and non-empty hour. It holds the hour's bursts (sessions of ticks
with no gap above the threshold) and the last tick before that hour. A new tick can only extend, merge or
add bursts, so it updates its own hour and at most the next non-empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    count_if,
    element_at,
    inline,
    lag,
    lit,
    sort_array,
    struct,
)

from tickloom.defaults import WINDOW_SECONDS
from tickloom.functions import times
from tickloom.operators.ticks import valid_ticks
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.stored import KeyedTable
from tickloom.streaming.run import StreamRun

_TICK_STRUCT = "struct<ts: timestamp, tick_id: bigint, price: double>"
_HOUR_KEYS = ["symbol", "hour"]


class FeedGaps:
    """Tracks gaps longer than `seconds` between consecutive ticks of a symbol."""

    def __init__(self, folder: Folder, seconds: int = WINDOW_SECONDS):
        schema = f"symbol string, hour timestamp, previous {_TICK_STRUCT}, bursts array<struct<first: {_TICK_STRUCT}, last: {_TICK_STRUCT}>>"
        self._hours = KeyedTable(folder / "feed_gaps", schema, keys=_HOUR_KEYS)
        self._seconds = seconds

    def start(self, run: StreamRun, tick_history: DataFrame) -> None:
        run.start("feed_gaps", valid_ticks(tick_history), self._update)

    def read(self) -> DataFrame:
        previous_ticks = array_prepend("bursts.last", col("previous")).alias("previous")
        burst_boundaries = self._hours.read().select(
            "symbol", inline(arrays_zip(previous_ticks, "bursts.first"))
        )
        return burst_boundaries.filter(self._after_silence()).select(
            "symbol",
            col("previous.ts").alias("silent_from"),
            col("first.ts").alias("silent_until"),
            col("previous.price").alias("last_price"),
            col("first.price").alias("next_price"),
        )

    def _update(self, ticks: DataFrame, commit: str) -> None:
        # A gap cannot fit in one time bucket, so pre-aggregate to one row per symbol and bucket at any tick rate.
        tick = struct("ts", "tick_id", "price")
        hour = times.period_start("ts", times.HOUR).alias("hour")
        new_bursts = (
            ticks.groupBy("symbol", hour, times.period_start("ts", self._seconds))
            .agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
            .select(*_HOUR_KEYS, "first", "last")
        )
        with cached(new_bursts):
            existing_hours = self._hours.read().join(
                new_bursts.select("symbol").distinct(), "symbol", "semi"
            )
            affected_keys = new_bursts.select(*_HOUR_KEYS).distinct()
            existing_bursts = existing_hours.join(
                affected_keys, _HOUR_KEYS, "semi"
            ).select(*_HOUR_KEYS, inline("bursts"))
            merged_hours = existing_hours.join(
                affected_keys, _HOUR_KEYS, "anti"
            ).unionByName(
                self._merged(new_bursts.unionByName(existing_bursts)).withColumn(
                    "touched", lit(True)
                ),
                allowMissingColumns=True,
            )
            previous_tick = lag(element_at("bursts.last", -1)).over(
                Window.partitionBy("symbol").orderBy("hour")
            )
            linked_hours = merged_hours.withColumns(
                {
                    "relinked": ~col("previous").eqNullSafe(previous_tick),
                    "previous": previous_tick,
                }
            )
            self._hours.upsert(linked_hours.filter("touched or relinked"), commit)

    def _merged(self, bursts: DataFrame) -> DataFrame:
        """Merge bursts that overlap or lie within the gap threshold of each other, per symbol and hour."""
        hour_window = Window.partitionBy(*_HOUR_KEYS).orderBy("first")
        preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
        cumulative_window = hour_window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            bursts.withColumn("previous", F.max("last").over(preceding_window))
            .withColumn(
                "burst", count_if(self._after_silence()).over(cumulative_window)
            )
            .groupBy(*_HOUR_KEYS, "burst")
            .agg(
                struct(
                    F.min("first").alias("first"), F.max("last").alias("last")
                ).alias("edges")
            )
            .groupBy(*_HOUR_KEYS)
            .agg(sort_array(collect_list("edges")).alias("bursts"))
        )

    def _after_silence(self) -> Column:
        return (
            times.micros_between("previous.ts", "first.ts")
            > self._seconds * times.MICROS_PER_SECOND
        )
