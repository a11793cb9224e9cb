"""Splitting a series into segments must distribute its rows without changing the results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.support import collect_sorted_rows, setting
from tickloom.operators import segments as cutting
from tickloom.operators.segments import SEGMENT, SEGMENT_ROWS_SETTING, FrameBounds
from tickloom.operators.series import (
    Series,
    ahead,
    behind,
    preceding_max,
    rolling,
    row_number,
    running_sum,
    series_length,
)

SERIES = Series(["name"], ["instant", "id"])


def make_skewed_events(spark, num_rows):
    """Build events with half the rows in one series, most sharing one `instant`. `rare` is mostly null."""
    return spark.range(num_rows).selectExpr(
        "if(id % 2 = 0, 'hot', concat('cold', id % 101)) as name",
        "if(id % 10 < 7, 500, pmod(hash(id), 1000)) as instant",
        "id",
        "pmod(hash(id, 1), 50) - 20 as value",
        "if(pmod(hash(id, 2), 90) = 0, id, null) as rare",
    )


def reference_series_columns(rows):
    """Yield the expected rows for `test_annotate_matches_reference_implementation` in plain Python."""
    for name in sorted({row[0] for row in rows}):
        series = sorted(row for row in rows if row[0] == name)
        values = [row[3] for row in series]
        for i, row in enumerate(series):
            rare_before = [other[4] for other in series[:i] if other[4] is not None]
            rare_after = [other[4] for other in series[i + 1 :] if other[4] is not None]
            yield (
                *row,
                values[i + 10] if i + 10 < len(series) else None,
                values[i - 1] if i else None,
                rare_before[-1] if rare_before else None,
                rare_after[2] if len(rare_after) > 2 else None,
                sum(values[max(0, i - 29) : i + 3]),
                i + 1,
                len(series),
                sum(values[: i + 1]),
                max(rare_before, default=None),
            )


@pytest.mark.parametrize(
    "segment_rows, partitions", [(10**6, 8), (700, 8), (40, 8), (1, 150)]
)
def test_annotate_matches_reference_implementation(spark, segment_rows, partitions):
    events_df = make_skewed_events(spark, 4000)
    with (
        setting(spark, SEGMENT_ROWS_SETTING, segment_rows),
        setting(spark, "spark.sql.shuffle.partitions", partitions),
    ):
        annotated_df = SERIES.annotate(
            events_df,
            later=ahead("value", 10),
            previous=behind("value"),
            last_rare=behind("rare", skip_nulls=True),
            third_next_rare=ahead("rare", 3, skip_nulls=True),
            nearby_sum=rolling(F.sum("value"), before=29, after=2),
            number=row_number(),
            length=series_length(),
            total=running_sum(col("value")),
            record=preceding_max("rare"),
        )
        assert collect_sorted_rows(annotated_df) == list(
            reference_series_columns(collect_sorted_rows(events_df))
        )


def test_short_series_are_not_segmented(spark):
    assert SERIES.segments(make_skewed_events(spark, 4000)) is None


def test_many_series_of_similar_length_are_not_segmented(spark, tiny_segments):
    assert (
        SERIES.segments(make_skewed_events(spark, 40_000).filter("name <> 'hot'"))
        is None
    )


def test_skewed_series_is_split_evenly_with_bounded_overlap(spark):
    events_df = make_skewed_events(spark, 600_000)
    segments = SERIES.segments(events_df, [FrameBounds(before=29, after=10)])
    segmented_df = segments.assign_with_overlap(events_df)
    sizes = [
        count
        for (count,) in collect_sorted_rows(
            segmented_df.groupBy("name", SEGMENT).count(), "count"
        )
    ]
    assert max(sizes) < 0.06 * 600_000
    assert 600_000 < sum(sizes) < 1.1 * 600_000


def test_segment_table_size_is_bounded_by_partition_count(spark, tiny_segments):
    segments = SERIES.segments(make_skewed_events(spark, 200_000))
    assert segments.table.agg(F.sum(size("_stretches"))).first()[0] <= 2 * 4 * 8


def test_sample_size_per_series_is_bounded(spark, tiny_segments, monkeypatch):
    original_stretch_table = cutting._stretch_table
    sample_sizes = []

    def record_sample_size(sample_df, *args):
        sample_sizes.append(sample_df.filter("name = 'hot'").count())
        return original_stretch_table(sample_df, *args)

    monkeypatch.setattr(cutting, "_stretch_table", record_sample_size)
    monkeypatch.setattr(cutting, "MAX_SERIES_SAMPLE", 500)
    events_df = make_skewed_events(spark, 4000)
    annotated_df = SERIES.annotate(events_df, later=ahead("value", 10))
    assert collect_sorted_rows(annotated_df) == [
        row[:6] for row in reference_series_columns(collect_sorted_rows(events_df))
    ]
    assert 400 < max(sample_sizes) < 600


def test_last_returns_latest_rows_per_series_with_row_numbers(spark):
    events_df = spark.range(108).selectExpr(
        "if(id < 105, 'long', 'short') as name", "0 as instant", "id"
    )
    latest_rows = collect_sorted_rows(
        SERIES.last(events_df.repartition(5), 100, number="number"),
        "name",
        "id",
        "number",
    )
    assert latest_rows == [("long", i, i - 4) for i in range(5, 105)] + [
        ("short", 104 + n, n) for n in (1, 2, 3)
    ]
