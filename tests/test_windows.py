"""Test that windows are published exactly once and every valid tick is either aggregated or quarantined as late."""

import datetime
from functools import partial

import pytest

from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    timestamp_at,
    make_input_df,
    write_input_tables,
    make_tick_records,
    collect_sorted_rows,
    run_duckdb_sql,
    make_tick_rows,
)
from tickloom.ml.models import KernelModel, NoModelError
from tickloom.operators.messages import decode_results
from tickloom.operators.ticks import valid_ticks
from tickloom.plans import streams, streams_sql
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FileTopic
from tickloom.streaming import analytics, windows
from tickloom.streaming.run import StreamRun
from tickloom.streaming.windows import TickLog

MODEL_ROWS = [(1, "up", timestamp_at(0), 1.0, 1.0)]


def test_ticks_of_any_date_are_published_exactly_once_in_daily_commits(
    spark, data_dir, folder, crash, monkeypatch
):
    monkeypatch.setattr(windows, "TICKS_PER_COMMIT", 1)
    year_starts = [
        datetime.datetime(year, 1, 1, tzinfo=datetime.UTC)
        for year in (1970, 2024, 7000, 9999)
    ]
    seconds = [
        (year_start - timestamp_at(0)).total_seconds() + offset
        for year_start in year_starts
        for offset in (-12.5, -1, 0, 7)
    ]
    write_input_tables(
        data_dir,
        svm_models=MODEL_ROWS,
        tick_records=make_tick_records(
            *(("A", s, i * i) for i, s in enumerate(seconds[:-2]))
        ),
    )
    run_job = partial(streams.tick_stream_job, spark, str(data_dir), folder.path)
    crash(run_job, after="topics/stats", nth=3)
    assert_results_equal(
        run_job(), run_duckdb_sql(data_dir, streams_sql.RESULT_MESSAGES)
    )
    assert len((folder / "topics" / "stats").names("commit=")) == 7


def test_pending_ticks_are_logged_once_and_not_held_in_state(spark, data_dir, folder):
    write_input_tables(
        data_dir,
        svm_models=MODEL_ROWS,
        tick_records=make_tick_records(("A", 1, 5), ("A", 2, 6)),
    )
    assert streams.signal_stream_job(
        spark, str(data_dir), folder.path, final=False
    ).isEmpty()
    assert spark.read.parquet((folder / "tick_log").path).count() == 2
    assert not (folder / "checkpoints" / "windows" / "state").exists()


def test_only_ticks_in_published_windows_are_quarantined_after_final_run(
    spark, data_dir, folder
):
    initial_ticks = make_tick_records(("A", 1, 5), ("A", 500, 6))
    accepted_ticks = make_tick_records(
        ("A", 99, 7), ("B", 2, 8), ("B", 525, 9), ("A", 999, 1), first_offset=2
    )
    late_ticks = make_tick_records(("A", 3, 999), first_offset=9)
    streams.tick_stream_job(
        spark,
        write_input_tables(data_dir, svm_models=MODEL_ROWS, tick_records=initial_ticks),
        folder.path,
        runs=1,
    )
    streams.tick_stream_job(
        spark,
        write_input_tables(data_dir, tick_records=accepted_ticks[:2] + late_ticks),
        folder.path,
        final=False,
    )
    result = streams.tick_stream_job(
        spark, write_input_tables(data_dir, tick_records=accepted_ticks), folder.path
    )
    reference_dir = write_input_tables(
        data_dir / "counted",
        svm_models=MODEL_ROWS,
        tick_records=initial_ticks + accepted_ticks,
    )
    assert_results_equal(
        result, run_duckdb_sql(reference_dir, streams_sql.RESULT_MESSAGES)
    )
    assert collect_sorted_rows(
        spark.read.parquet((folder / "late_ticks").path), "price"
    ) == [(999,)]


def test_live_windows_close_as_event_time_advances_and_quarantine_late_ticks(
    spark, data_dir, folder
):
    records = Tables(spark, write_input_tables(data_dir)).stream("tick_records")
    stats_topic = FileTopic(folder, "stats")
    signals_topic = FileTopic(folder, "signals")
    batches = [
        [(1, 10), (12, 20)],
        [(3, 30), (60, 40)],
        [(200, 0)],
        [(2, 999), (201, 0)],
    ]
    with StreamRun(folder / "checkpoints", lateness=10, every="0 seconds") as run:
        tick_log = analytics.start_analytics(
            run, records, KernelModel(1.0, 1.0, []), stats_topic, signals_topic, folder
        )
        for batch_id, batch in enumerate(batches):
            write_input_tables(
                data_dir,
                tick_records=make_tick_records(
                    *(("A", *t) for t in batch), first_offset=10 * batch_id
                ),
            )
            run.catch_up()
        run.stop()
    published = collect_sorted_rows(
        decode_results(stats_topic.read()), "window_end", "average"
    )
    assert published == [
        (timestamp_at(5), 20),
        (timestamp_at(15), 20),
        (timestamp_at(65), 40),
    ]
    published = collect_sorted_rows(
        decode_results(signals_topic.read()), "window_end", "average", "trend"
    )
    assert_rows_equal(
        published[:3],
        [
            (timestamp_at(10), 20, 0.05),
            (timestamp_at(20), 20, 0.05),
            (timestamp_at(30), 20, 0.05),
        ],
    )
    assert [window_end for window_end, _, _ in published[3:]] == [
        timestamp_at(40),
        timestamp_at(70),
        timestamp_at(80),
        timestamp_at(90),
    ]
    assert (
        collect_sorted_rows(tick_log.set_aside(), "price") == [(999,)]
        and tick_log.counted().count() == 6
    )


def test_future_dated_tick_does_not_close_windows(spark, folder):
    batches = [
        [("A", 1, 1)],
        [("X", 86400, 9)],
        [("A", 2, 2), ("A", 3, 3)],
        [("X", 86401, 9)],
        [("A", 4, 6)],
    ]
    batch_dfs = [
        valid_ticks(
            make_input_df(
                spark, "tick_history", make_tick_rows(*batch, first_id=10 * i)
            )
        )
        for i, batch in enumerate(batches)
    ]
    published = []

    def publish(closed_windows, _):
        published.extend(
            collect_sorted_rows(
                closed_windows.tumbling_stats(), "symbol", "n", "average"
            )
        )

    tick_log = TickLog(folder, batch_dfs[0].schema, ["tick_id"], [publish], lateness=0)
    for batch_id, batch_df in enumerate(batch_dfs):
        tick_log.add(batch_df, f"batch-{batch_id}")
    tick_log.close_all()
    assert published == [("A", 4, 3), ("X", 2, 9)] and tick_log.set_aside().isEmpty()


def test_interrupted_or_repeated_repair_publishes_missing_messages_exactly_once(
    spark, awkward_dir, folder, crash
):
    run_job = partial(streams.result_topic_repair_job, spark, awkward_dir, folder.path)
    crash(run_job, after="topics/stats", nth=2)
    expected = run_duckdb_sql(awkward_dir, streams_sql.REPAIRED_MESSAGES)
    existing = run_duckdb_sql(
        awkward_dir,
        "SELECT DISTINCT * FROM result_records WHERE topic IN ('stats', 'signals')",
    )
    outcomes = expected["outcome"].to_pylist()
    assert set(outcomes) == {"repaired", "present", "unexpected"}
    for _ in range(2):
        assert_results_equal(run_job(), expected)
        stored_count = sum(
            FileTopic(folder / "topics", name).read().count()
            for name in ("stats", "signals")
        )
        assert stored_count == existing.num_rows + outcomes.count("repaired")


def test_repair_raises_without_a_model(spark, data_dir):
    with pytest.raises(NoModelError):
        streams.result_topic_repair_job(spark, write_input_tables(data_dir))
