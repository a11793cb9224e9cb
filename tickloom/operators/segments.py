"""Mitigate data skew by splitting long series into segments, so no task holds all of a hot symbol's rows.

Segment boundaries are chosen from a small hash-based sample, by rank rather than by time, so they can
also split a burst of rows with the same timestamp. The sample only determines the boundaries: every
row is processed, and results do not depend on where the boundaries are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.evaluation import prevent_filter_pushdown

# Session config key for the minimum target segment size, in rows.
SEGMENT_ROWS_SETTING = "spark.tickloom.segmentRows"
DEFAULT_SEGMENT_ROWS = 20_000

# Target number of segments per shuffle partition. The partition count is capped at MAX_PARTITIONS,
# which limits the size of the boundary table regardless of data volume.
SEGMENTS_PER_PARTITION = 4
MAX_PARTITIONS = 16_384

# Sampled rows per segment: the number used to estimate series length, and the minimum to choose boundaries.
_LENGTH_SAMPLES = 32
_BOUNDARY_SAMPLES = 128

# Each series' sample is sorted in a single task. Segments are enlarged if it would exceed this many rows.
MAX_SERIES_SAMPLE = 4_000_000

# Approximate upper limit on overlap rows copied into an adjacent segment, as a fraction of its size.
_OVERLAP_FRACTION = 1 / 8

SEGMENT = "_segment"
IS_COPY = "_is_copy"


@dataclass(frozen=True)
class FrameBounds:
    """Preceding and following row counts of a window frame. If `among` is given, rows where it is null are skipped."""

    before: int = 0
    after: int = 0
    among: str | None = None

    def counts(self) -> Column:
        return col(self.among).isNotNull() if self.among else lit(True)


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for the long series in one DataFrame. Other series are not split.

    `table` has one row per long series, with its sorted row ranges in `_stretches`. All rows in a range
    belong to the same segment and are required by the same neighbouring segments.
    """

    keys: Sequence[str]
    order: Sequence[str]
    reaches: Sequence[FrameBounds]
    table: DataFrame
    most_stretches: int

    def assign(self, df: DataFrame, long_only: bool = False) -> DataFrame:
        """Add each row's `SEGMENT`. With `long_only`, keep only the series that are split."""
        located = self._locate(df, "inner" if long_only else "left")
        return located.withColumn(SEGMENT, coalesce("_stretch.home", lit(0))).drop(
            "_stretch"
        )

    def assign_with_overlap(self, df: DataFrame) -> DataFrame:
        """Add each row's `SEGMENT` and replicate the row, flagged `IS_COPY`, to other segments whose frames need it."""
        row_range = col("_stretch")
        primary_segment = coalesce(row_range["home"], lit(0))

        def get_offsets(bound: str) -> list[Column]:
            return [
                when(frame.counts(), row_range[f"{bound}_{index}"] - primary_segment)
                for index, frame in enumerate(self.reaches)
            ]

        offsets = sequence(
            least(lit(0), *get_offsets("first")), greatest(lit(0), *get_offsets("last"))
        )
        return (
            self._locate(df, "left")
            .withColumn("_shift", explode(offsets))
            .withColumns(
                {SEGMENT: primary_segment + col("_shift"), IS_COPY: col("_shift") != 0}
            )
            .drop("_stretch", "_shift")
        )

    def _locate(self, df: DataFrame, how: str) -> DataFrame:
        """Find each row's range (`_stretch`) by binary search, unrolled so that Spark can use codegen."""
        df = df.join(broadcast(self.table), list(self.keys), how)
        df = df.withColumns({"_place": struct(*self.order), "_at": lit(0)})
        sort_key, index = col("_place"), col("_at")
        for power in reversed(range(self.most_stretches.bit_length())):
            probe_index = index + 2**power
            should_advance = get("_stretches", probe_index)["start"] <= sort_key
            df = df.withColumn(
                "_at", when(should_advance, probe_index).otherwise(index)
            )
        located = df.withColumn("_stretch", get("_stretches", index))
        return prevent_filter_pushdown(
            located.drop("_stretches", "_place", "_at"), "_stretch"
        )


def plan_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    id_cols: Sequence[str],
    reaches: Sequence[FrameBounds] = (),
) -> Segments | None:
    """Choose segment boundaries for the series in `df`, or return None if no series needs splitting.

    Rows are sampled by a hash of `id_cols`. That filter is pushed down below deduplication and parsing,
    so planning costs little more than a scan.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    num_partitions = min(
        MAX_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    lengths = _find_long_series(df, keys, id_cols, min_rows, num_partitions)
    if not lengths:
        return None

    overlap_rows = sum(frame.before + frame.after for frame in reaches)
    samples_per_segment = max(_BOUNDARY_SAMPLES, overlap_rows / _OVERLAP_FRACTION)
    segment_rows = max(
        min_rows,
        sum(lengths.values()) / (SEGMENTS_PER_PARTITION * num_partitions),
        max(lengths.values()) * samples_per_segment / MAX_SERIES_SAMPLE,
    )
    segment_counts = [math.ceil(length / segment_rows) for length in lengths.values()]
    long_series = spark.createDataFrame(
        pa.table({"_series": list(lengths), "_pieces": segment_counts})
    )
    fraction = samples_per_segment / segment_rows
    sample = _sample_by_hash(df, id_cols, fraction).join(
        broadcast(long_series), xxhash64(*keys) == col("_series")
    )
    ranges = _stretch_table(sample, keys, order, reaches).toArrow()
    max_ranges = max(map(len, ranges["_stretches"]), default=0)
    return Segments(keys, order, reaches, spark.createDataFrame(ranges), max_ranges)


def _find_long_series(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    min_rows: int,
    num_partitions: int,
) -> dict[int, float]:
    """Return estimated row counts, by key hash, for series that would fill more than half a partition."""
    fraction = min(1.0, _LENGTH_SAMPLES / min_rows)
    longest_series = (
        _sample_by_hash(df, id_cols, fraction)
        .select(xxhash64(*keys).alias("series"))
        .rollup("series")
        .agg((count("*") / fraction).alias("length"))
        .orderBy(desc("length"), "series")
        .limit(1 + 2 * num_partitions)
    )
    lengths = dict(longest_series.collect())
    total_rows = lengths.pop(None, 0)
    skew_threshold = max(2 * min_rows, total_rows / (2 * num_partitions))
    return {
        key_hash: length
        for key_hash, length in lengths.items()
        if length > skew_threshold
    }


def _sample_by_hash(
    df: DataFrame, id_cols: Sequence[str], fraction: float
) -> DataFrame:
    if fraction >= 1:
        return df
    return df.filter(xxhash64(*id_cols) < int((fraction - 0.5) * 2**64))


def _stretch_table(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reaches: Sequence[FrameBounds],
) -> DataFrame:
    """Split each sampled series into equal-sized segments and record which segments require each row range.

    Rows that are n apart in the sample are at least n apart in the full data. A lag or lead of n over the
    sample therefore gives a conservative bound on the overlap that an n-row frame needs in either direction.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy(*order)
    relative_rank = (row_number().over(ordered_window) - 1) / count("*").over(
        series_window
    )
    sample = sample.withColumn("home", floor(relative_rank * col("_pieces")))

    def get_segment_at_offset(
        window_function: str, offset: int, frame: FrameBounds, default: Column
    ) -> Column:
        if not offset:
            return col("home")
        segment_expr = (
            f"if(`{frame.among}` is null, null, home)" if frame.among else "home"
        )
        neighbour_segment = expr(
            f"{window_function}({segment_expr}, {offset}) ignore nulls"
        ).over(ordered_window)
        return coalesce(neighbour_segment, default)

    overlap_bounds = {}
    for index, frame in enumerate(reaches):
        last_segment = col("_pieces") - 1
        overlap_bounds[f"first_{index}"] = get_segment_at_offset(
            "lag", frame.after, frame, lit(0)
        )
        overlap_bounds[f"last_{index}"] = get_segment_at_offset(
            "lead", frame.before, frame, last_segment
        )

    row_range = struct("start", "home", *overlap_bounds)
    return (
        sample.withColumns(overlap_bounds)
        .groupBy(*keys, "home", *overlap_bounds)
        .agg(F.min(struct(*order)).alias("start"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(row_range)).alias("_stretches"))
    )
