"""Replay results must not depend on how a backlog is split across files and micro-batches."""

from functools import partial

from pyspark.sql.functions import col

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    write_input_tables,
    make_tick_records,
    collect_sorted_rows,
    setting,
)
from tickloom.plans.training import online_retraining
from tickloom.session import BATCH_BYTES_SETTING
from tickloom.streaming import replay


def test_files_with_overlapping_time_ranges_match_single_batch_signals(
    spark, data_dir, folder, crash
):
    records = make_tick_records(
        *(
            ("AB"[second % 2], second, 50 + second * second % 23)
            for second in range(300)
        )
    )
    write_input_tables(
        data_dir,
        svm_models=[(1, "up", timestamp_at(0), 1.0, 1.0)],
        tick_records=records[::2],
    )
    write_input_tables(data_dir, tick_records=records[1::2])

    def collect_signals(output_dir):
        result = online_retraining(spark, str(data_dir), output_dir.path)
        assert not (
            output_dir / "late_ticks"
        ).exists(), (
            f"{spark.read.parquet((output_dir / 'late_ticks').path).count()} late"
        )
        return collect_sorted_rows(
            result, "symbol", "window_end", "label", "prediction", "margin"
        )

    with setting(spark, BATCH_BYTES_SETTING, 1):
        # Simulate a crash between the two micro-batches of the second delivery.
        crash(partial(collect_signals, folder / "by_file"), after="tick_log", nth=4)
        per_file_signals = collect_signals(folder / "by_file")
    assert len(per_file_signals) == 64
    assert_rows_equal(per_file_signals, collect_signals(folder / "at_once"))


def test_chunk_boundaries_are_recomputed_unless_replay_was_interrupted(spark, folder):
    def iter_chunk_sizes(num_rows):
        backlog_df = spark.range(num_rows)
        return (
            backlog_df.filter(predicate).count()
            for _, predicate in replay.iter_backlog_chunks(
                folder, backlog_df, col("id"), 3
            )
        )

    assert list(iter_chunk_sizes(0)) == [0, 0, 0]
    assert next(iter_chunk_sizes(30)) == 10
    assert list(iter_chunk_sizes(36)) == [10, 10, 16]
    assert list(iter_chunk_sizes(90)) == list(iter_chunk_sizes(90)) == [30 + 20, 20, 20]
