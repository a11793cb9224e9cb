"""Window functions over ordered series that stay parallel under key skew.

    tick_series = Series(keys=["symbol"], order=["ts", "tick_id"])
    tick_series.annotate(ticks, row_num=row_number(), lead_price=ahead("price", 10))

Short series use an ordinary Spark window. Long ones are split into segments: bounded columns use
overlap rows copied across segment boundaries, and running columns are combined with the partial
aggregates of the other segments. Either way the rows are shuffled once and the results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, greatest, lit

from tickloom.operators.segments import (
    IS_COPY,
    SEGMENT,
    FrameBounds,
    Segments,
    plan_segments,
)

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class BoundedColumn:
    """A column computed over a bounded window frame."""

    over: Callable[[WindowSpec], Column]
    reach: FrameBounds


@dataclass(frozen=True)
class RunningColumn:
    """A column computed by a mergeable aggregate over an unbounded window frame."""

    over: Callable[[WindowSpec], Column]
    segment_total: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def ahead(column: str, offset: int = 1, skip_nulls: bool = False) -> BoundedColumn:
    """Return the value `offset` rows later (lead). With `skip_nulls`, count only non-null rows."""
    lead = expr(
        f"lead(`{column}`, {offset}) {'ignore' if skip_nulls else 'respect'} nulls"
    )
    return BoundedColumn(
        lead.over, FrameBounds(after=offset, among=column if skip_nulls else None)
    )


def behind(column: str, offset: int = 1, skip_nulls: bool = False) -> BoundedColumn:
    """Return the value `offset` rows earlier (lag). With `skip_nulls`, count only non-null rows."""
    lag = expr(
        f"lag(`{column}`, {offset}) {'ignore' if skip_nulls else 'respect'} nulls"
    )
    return BoundedColumn(
        lag.over, FrameBounds(before=offset, among=column if skip_nulls else None)
    )


def rolling(aggregate: Column, before: int, after: int = 0) -> BoundedColumn:
    """Aggregate over the current row, `before` preceding rows and `after` following rows."""
    return BoundedColumn(
        lambda window: aggregate.over(window.rowsBetween(-before, after)),
        FrameBounds(before, after),
    )


def running_sum(value: Column) -> RunningColumn:
    """Return the cumulative sum of `value`, including the current row."""
    return RunningColumn(
        over=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        segment_total=F.sum(value),
        carry=lambda total, segment_window: F.sum(total).over(
            segment_window.rowsBetween(_START, -1)
        ),
        combine=lambda local, carry: coalesce(carry + local, local, carry),
    )


def row_number() -> RunningColumn:
    """Return the 1-based row number within each series."""
    return running_sum(lit(1))


def series_length() -> RunningColumn:
    """Return the row count of the current row's series."""
    return RunningColumn(
        over=lambda window: F.count("*").over(window.rowsBetween(_START, _END)),
        segment_total=F.count("*"),
        carry=lambda total, segment_window: F.sum(total).over(
            segment_window.rowsBetween(_START, _END)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


def preceding_max(column: str) -> RunningColumn:
    """Return the running maximum of `column`, excluding the current row."""
    return RunningColumn(
        over=lambda window: F.max(column).over(window.rowsBetween(_START, -1)),
        segment_total=F.max(column),
        carry=lambda total, segment_window: F.max(total).over(
            segment_window.rowsBetween(_START, -1)
        ),
        combine=greatest,
    )


@dataclass(frozen=True)
class Series:
    """A series specification: partition by `keys` and sort by `order`, which must have no ties or nulls.

    `identity` optionally names a unique key within a series that is cheaper to compute than `order`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    identity: Sequence[str] = ()

    def segments(
        self, df: DataFrame, frame_bounds: Sequence[FrameBounds] = ()
    ) -> Segments | None:
        """Plan segment boundaries for the long series in `df`, or return None if none need splitting."""
        return plan_segments(
            df, self.keys, self.order, self.identity or self.order, frame_bounds
        )

    def annotate(
        self, df: DataFrame, **columns: BoundedColumn | RunningColumn
    ) -> DataFrame:
        """Add the named window columns to `df`."""
        bounded = {
            name: c for name, c in columns.items() if isinstance(c, BoundedColumn)
        }
        running = {
            name: c for name, c in columns.items() if isinstance(c, RunningColumn)
        }
        segments = self.segments(
            df, _merge_frame_bounds([c.reach for c in bounded.values()])
        )
        if segments is None:
            return self._windowed(df, self.keys, columns)

        segment_keys = [*self.keys, SEGMENT]
        if bounded:
            overlapping = segments.assign_with_overlap(df)
            result = self._windowed(overlapping, segment_keys, bounded).filter(
                ~col(IS_COPY)
            )
        else:
            result = segments.assign(df)
        if running:
            # Safe to broadcast: one row per segment of a long series, bounded by the planned segment count.
            carries = self._carries(segments.assign(df, long_only=True), running)
            combined = {
                n: c.combine(col(n), col(f"_carried_{n}")) for n, c in running.items()
            }
            result = (
                self._windowed(result, segment_keys, running)
                .join(broadcast(carries), segment_keys, "left")
                .withColumns(combined)
            )
        return result.select(*dict.fromkeys([*df.columns, *columns]))

    def last(self, df: DataFrame, count: int, number: str | None = None) -> DataFrame:
        """Keep the last `count` rows of each series. If set, `number` names a 1-based row number column.

        Spark limits every input partition to `count` rows per series before the shuffle.
        """
        window = Window.partitionBy(*self.keys)
        recency_rank = F.row_number().over(window.orderBy(*map(desc, self.order)))
        latest = df.withColumn("_age", recency_rank).filter(col("_age") <= count)
        if number:
            latest = latest.withColumn(
                number, F.max("_age").over(window) - col("_age") + 1
            )
        return latest.drop("_age")

    def _windowed(
        self,
        df: DataFrame,
        partition_keys: Sequence[str],
        columns: dict[str, BoundedColumn | RunningColumn],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        return df.withColumns(
            {name: column.over(window) for name, column in columns.items()}
        )

    def _carries(
        self, segmented_df: DataFrame, running: dict[str, RunningColumn]
    ) -> DataFrame:
        totals = [column.segment_total.alias(name) for name, column in running.items()]
        segment_window = Window.partitionBy(*self.keys).orderBy(SEGMENT)
        carries = [
            column.carry(col(name), segment_window).alias(f"_carried_{name}")
            for name, column in running.items()
        ]
        segment_keys = [*self.keys, SEGMENT]
        return (
            segmented_df.groupBy(*segment_keys)
            .agg(*totals)
            .select(*segment_keys, *carries)
        )


# Partitioning and ordering for the output of `interleave`.
INTERLEAVED_SERIES = Series(["symbol"], ["ts", "_side", "_id"])


def interleave(
    left: DataFrame, left_id_column: str, right: DataFrame, right_id_column: str
) -> DataFrame:
    """Union two event types into one timeline per symbol, where `left` sorts first on equal `ts`.

    Applying `behind` or `ahead` to the timeline gives an as-of join without generating candidate pairs.
    """
    left = left.withColumns({"_side": lit(0), "_id": col(left_id_column)})
    right = right.withColumns({"_side": lit(1), "_id": col(right_id_column)})
    return left.unionByName(right, allowMissingColumns=True)


def _merge_frame_bounds(frame_bounds: Sequence[FrameBounds]) -> list[FrameBounds]:
    """Merge the bounds into one frame per `among` column, wide enough to cover them all."""
    merged: dict[str | None, FrameBounds] = {}
    for bounds in frame_bounds:
        existing = merged.get(bounds.among, bounds)
        merged[bounds.among] = FrameBounds(
            max(existing.before, bounds.before),
            max(existing.after, bounds.after),
            bounds.among,
        )
    return list(merged.values())
