"""Windows over a tick stream that are published once, when they close.

A late tick shifts the position of every later tick, so a window's trend cannot be computed from running
sums. Its ticks are buffered until it closes, each stored once in a date-partitioned log rather than in
streaming state. Closing reads the relevant range of the log and applies the batch operators.
"""

from __future__ import annotations

import math
import time
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tickloom.defaults import SLIDE_SECONDS, STATS_SECONDS, WINDOW_SECONDS
from tickloom.functions import times
from tickloom.functions.joins import lookup
from tickloom.functions.prices import mean_and_variance, trend_slope
from tickloom.operators.series import Series, row_number
from tickloom.sources.folders import Folder
from tickloom.sources.ledger import JsonStateStore
from tickloom.sources.stored import AppendTable

# Maximum ticks per commit when publishing a backlog. Days are never split, so a single day may exceed it.
TICKS_PER_COMMIT = 1_000_000_000

# A batch's event time is this percentile of its tick timestamps. Later timestamps may be incorrect.
_TRUSTED_FRACTION = 0.9


@dataclass(frozen=True)
class ClosedWindows:
    """The windows closed in one commit: all their `ticks`, and a predicate on `window_end` that selects them."""

    ticks: DataFrame
    series: Series
    is_due: Column

    def tumbling_stats(self) -> DataFrame:
        ticks = self._due(self.ticks, times.period_end("ts", STATS_SECONDS))
        return ticks.groupBy("symbol", "window_end").agg(*mean_and_variance())

    def sliding_stats(self, *aggs: Column) -> DataFrame:
        """Return each window's mean, variance, trend and extra `aggs`, which may use a tick's `position`."""
        ticks = self._due(
            self.series.annotate(self.ticks, position=row_number()),
            _explode_window_ends(),
        )
        return ticks.groupBy("symbol", "window_end").agg(
            *mean_and_variance(), trend_slope().alias("trend"), *aggs
        )

    def new_ticks(self) -> DataFrame:
        """Return ticks whose first sliding window closes in this commit. Each appears once across commits."""
        return self._due(self.ticks, times.period_end("ts", SLIDE_SECONDS))

    def _due(self, ticks: DataFrame, window_end: Column) -> DataFrame:
        return ticks.withColumn("window_end", window_end).filter(self.is_due)


# Publishes closed windows under a commit ID that stays the same when they are replayed after a crash.
Publisher = Callable[[ClosedWindows, str], None]


class _LogPartition(NamedTuple):
    """Metadata for one date partition of a logged batch. It is `fresh` until the next close completes."""

    commit: str
    first: int
    last: int
    ticks: int
    fresh: bool

    @property
    def last_window_end(self) -> int:
        return self.last - self.last % SLIDE_SECONDS + WINDOW_SECONDS


@dataclass
class _Progress:
    """Persisted progress of the tick log. Times are epoch seconds.

    Attributes:
        batch: the commit ID of the last logged batch.
        reached: the event time of the last batch that contained an on-time tick.
        closed_until: the watermark. Windows ending by this time are published, except those of fresh ticks.
        parts: the log partitions that still have an open window.
        closing: the ID and cutoff of a pending close. It is persisted before anything is
            published, so that a restart publishes the same windows under the same commit IDs.
        held: logged batches that cannot advance event time until their delivery is complete.
        held_for: the sequence number of the delivery that the held batches are waiting for.
    """

    batch: str | None = None
    reached: int | None = None
    closed_until: int | None = None
    parts: list[_LogPartition] = field(default_factory=list)
    closing: tuple[str, int] | None = None
    held: list[str] = field(default_factory=list)
    held_for: int = 0

    def __post_init__(self) -> None:
        self.parts = [_LogPartition(*part) for part in self.parts]


class TickLog:
    """Logs a stream's ticks in `folder` and passes each closed window to the `publishers` once.

    With `lateness` set, a window closes once two consecutive batches are that many seconds past its end,
    so a bad timestamp cannot close it early. Ticks with timestamps before the watermark are then late.
    Otherwise, windows stay open until `close_all`, and a subsequent tick is late only if one of its
    windows was already published for its symbol. In both cases, late ticks are stored in `late_ticks`.

    `ids` are the columns that identify a tick, and duplicate rows count once. `order_by` sorts a symbol's
    ticks. Set `clocked` if `ts` is ingestion time. A second batch is then not needed to confirm the time,
    and no tick is late: it is assigned to the earliest open windows.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        ids: Sequence[str],
        publishers: Sequence[Publisher],
        lateness: int | None = None,
        order_by: Sequence[str] = ("ts",),
        clocked: bool = False,
    ):
        self._log = AppendTable(
            folder / "tick_log",
            StructType(list(schema)).add("trade_date", "date"),
            ["trade_date"],
        )
        self._late = AppendTable(folder / "late_ticks", schema)
        self._ledger = JsonStateStore(folder / "window_progress")
        self._progress = _Progress(**self._ledger.read({}))
        self._ids = list(ids)
        self._series = Series(["symbol"], [*order_by, *ids], ids)
        self._publishers = publishers
        self._lateness = lateness
        self._clocked = clocked

    def add(self, ticks: DataFrame, commit: str, delivery: int | None = None) -> None:
        """Log one micro-batch and publish the windows that it closes.

        Micro-batches with the same `delivery` number may overlap in event time. They close no windows
        until `end_delivery`, which treats them as a single batch.
        """
        self._finish_closing()
        progress = self._progress
        if progress.batch == commit or commit in progress.held:
            return
        self._log.append(
            self._punctual(ticks, commit).withColumn(
                "trade_date", times.utc_date("ts")
            ),
            commit,
        )
        progress.batch, progress.parts = commit, progress.parts + self._measure(commit)
        if delivery is None:
            self._move_time([commit])
        else:
            progress.held, progress.held_for = [*progress.held, commit], max(
                progress.held_for, delivery
            )
        self._ledger.write(asdict(progress))
        self._finish_closing()

    def end_delivery(self, delivery: int) -> None:
        """Publish the windows closed by a complete delivery, unless a crash left a later one partially logged."""
        self._finish_closing()
        progress = self._progress
        if progress.held and delivery >= progress.held_for:
            self._move_time(progress.held)
            progress.held, progress.held_for = [], 0
            self._ledger.write(asdict(progress))
            self._finish_closing()

    def close_all(self) -> None:
        """Publish every window that is still open."""
        self._finish_closing()
        if self._progress.parts:
            self._plan_closing(
                max(part.last_window_end for part in self._progress.parts)
            )
            self._ledger.write(asdict(self._progress))
            self._finish_closing()

    def counted(self) -> DataFrame:
        """Return the distinct ticks accepted into published or open windows."""
        return self._log.read().drop("trade_date").distinct()

    def set_aside(self) -> DataFrame:
        """Return the distinct late ticks, excluding duplicates of accepted ticks."""
        return self._late.read().distinct().join(self._log.read(), self._ids, "anti")

    def _punctual(self, ticks: DataFrame, commit: str) -> DataFrame:
        """Append late ticks to `late_ticks` and return the on-time ticks."""
        if self._progress.closed_until is None:
            return ticks
        if self._clocked:
            return ticks.withColumn(
                "ts", greatest("ts", _timestamp_literal(self._progress.closed_until))
            )
        is_before_watermark = col("ts") < _timestamp_literal(
            self._progress.closed_until
        )
        epoch_seconds = unix_seconds("ts")
        min_ts, max_ts = (
            ticks.filter(is_before_watermark)
            .agg(F.min(epoch_seconds), F.max(epoch_seconds))
            .first()
        )
        if min_ts is None:
            return ticks
        if self._lateness is not None:
            self._late.append(ticks.filter(is_before_watermark), commit)
            return ticks.filter(~is_before_watermark)

        unpublished = {
            commit,
            *(part.commit for part in self._progress.parts if part.fresh),
        }
        logged = self._logged(
            set(self._log.commits()) - unpublished,
            min_ts - WINDOW_SECONDS,
            max_ts + WINDOW_SECONDS,
        )
        published = logged.select(
            "symbol", _explode_window_ends().alias("window_end")
        ).distinct()
        published = published.filter(
            col("window_end") <= _timestamp_literal(self._progress.closed_until)
        )
        windowed_ticks = ticks.filter(is_before_watermark).withColumn(
            "window_end", _explode_window_ends()
        )
        late_ticks = lookup(windowed_ticks, published, published.columns, "semi")
        self._late.append(late_ticks.select(ticks.columns).distinct(), commit)
        return ticks.join(self._late.read([commit]), self._ids, "anti")

    def _measure(self, commit: str) -> list[_LogPartition]:
        """Return the time range and tick count of each date partition in a logged batch."""
        logged = self._log.read([commit])
        seconds = unix_seconds("ts")
        daily_stats = (
            logged.groupBy("trade_date")
            .agg(F.min(seconds), F.max(seconds), count("*"))
            .drop("trade_date")
        )
        return [
            _LogPartition(commit, *row, fresh=True) for row in daily_stats.collect()
        ]

    def _move_time(self, commits: Sequence[str]) -> None:
        """If `lateness` is set, update event time from the combined `commits` and plan the resulting close."""
        if self._lateness is None:
            return
        # Use an exact percentile over per-second counts, because an approximation would depend on file layout.
        percentile = expr(
            f"percentile_disc({_TRUSTED_FRACTION}) WITHIN GROUP (ORDER BY unix_seconds(ts))"
        )
        event_time = self._log.read(commits).agg(percentile.cast("bigint")).first()[0]
        if event_time is None:
            return
        confirmed_time = event_time if self._clocked else self._progress.reached
        self._progress.reached = event_time
        if confirmed_time is not None:
            now = event_time if self._clocked else int(time.time())
            self._plan_closing(min(event_time, confirmed_time, now) - self._lateness)

    def _plan_closing(self, cutoff: int) -> None:
        progress = self._progress
        cutoff -= cutoff % math.gcd(STATS_SECONDS, SLIDE_SECONDS)
        if progress.closed_until is None or cutoff > progress.closed_until:
            progress.closing = uuid.uuid4().hex, cutoff
        elif any(
            part.fresh and part.first < progress.closed_until for part in progress.parts
        ):
            progress.closing = uuid.uuid4().hex, progress.closed_until

    def _finish_closing(self) -> None:
        progress = self._progress
        if progress.closing is None:
            return
        close_id, cutoff = progress.closing
        for index, (start, end) in enumerate(
            _plan_commit_ranges(progress.parts, cutoff)
        ):
            windows = self._windows_ending(start, end)
            for publish in self._publishers:
                publish(windows, f"{close_id}-{index}")
        progress.parts = [
            part._replace(fresh=False)
            for part in progress.parts
            if part.last_window_end > cutoff
        ]
        progress.closed_until, progress.closing = cutoff, None
        self._ledger.write(asdict(progress))

    def _windows_ending(self, start: int, end: int) -> ClosedWindows:
        """Return the unpublished windows with `start < window_end <= end`."""
        parts = self._progress.parts
        closed_until = self._progress.closed_until
        published_until = start if closed_until is None else max(start, closed_until)
        fresh, older = (
            {p.commit for p in parts if p.fresh == is_fresh and p.first < end}
            for is_fresh in (True, False)
        )
        ticks = self._logged(fresh, start - WINDOW_SECONDS, end).withColumn(
            "due_after", _timestamp_literal(start)
        )
        if older:
            lookback_ticks = self._logged(older, published_until - WINDOW_SECONDS, end)
            ticks = ticks.unionByName(
                lookback_ticks.withColumn(
                    "due_after", _timestamp_literal(published_until)
                )
            )
        deduplicated = ticks.groupBy(self._late.schema.names).agg(
            F.max("due_after").alias("due_after")
        )
        is_due = (col("window_end") > col("due_after")) & (
            col("window_end") <= _timestamp_literal(end)
        )
        return ClosedWindows(deduplicated, self._series, is_due)

    def _logged(self, commits: set[str], start: int, end: int) -> DataFrame:
        start_ts = _timestamp_literal(start)
        end_ts = _timestamp_literal(end)
        date_filter = col("trade_date").between(
            times.utc_date(start_ts), times.utc_date(end_ts)
        )
        ticks = self._log.read(sorted(commits)).filter(
            date_filter & (col("ts") >= start_ts) & (col("ts") < end_ts)
        )
        return ticks.drop("trade_date")


def _plan_commit_ranges(
    partitions: Sequence[_LogPartition], cutoff: int
) -> list[tuple[int, int]]:
    """Split the range from the first logged day to `cutoff` into commits of bounded size, on day boundaries."""
    ticks_per_day = Counter()
    for part in partitions:
        if part.first < cutoff:
            ticks_per_day[part.first - part.first % times.DAY] += part.ticks
    range_starts, tick_count = [], 0
    for day_start in sorted(ticks_per_day):
        if not range_starts or tick_count + ticks_per_day[day_start] > TICKS_PER_COMMIT:
            range_starts.append(day_start)
            tick_count = 0
        tick_count += ticks_per_day[day_start]
    return list(pairwise([*range_starts, cutoff]))


def _timestamp_literal(second: int) -> Column:
    return timestamp_seconds(lit(second))


def _explode_window_ends() -> Column:
    return explode(times.sliding_window_ends("ts", WINDOW_SECONDS, SLIDE_SECONDS))
