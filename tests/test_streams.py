"""Streaming results must match batch results regardless of arrival order, batching or restarts."""

import random
from functools import partial

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_results_equal,
    timestamp_at,
    write_input_tables,
    make_tick_records,
    collect_sorted_rows,
    run_duckdb_sql,
    setting,
    make_tick_rows,
)
from tests.test_jobs_match_sql import REFERENCE_SQL_BY_JOB
from tickloom.ml.models import ModelStore, NoModelError, load_latest_model, read_catalog
from tickloom.operators.messages import decode_results
from tickloom.plans import (
    dashboard,
    ingest,
    ingest_sql,
    streams,
    streams_sql,
    training,
    watchlist,
)
from tickloom.plans.common_sql import TICKS, period_end
from tickloom.plans.dashboard_sql import CHART_SERIES_FROM_QUOTES
from tickloom.plans.examples_sql import WINDOW_EXAMPLES
from tickloom.session import BATCH_BYTES_SETTING, SHUFFLE_PARTITIONS_SETTING
from tickloom.sources.stored import KeyedTable
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FileTopic
from tickloom.streaming import analytics
from tickloom.streaming.run import StreamRun
from tickloom.streaming.service import start_service

STREAMED_TABLES = {
    ingest.quote_producer_job: ["quote_responses"],
    ingest.topic_relay_job: ["tick_records", "result_records"],
    ingest.tick_archive_load: ["tick_records", "tick_history"],
    ingest.tick_archive_retention_job: ["tick_history"],
    dashboard.live_dashboard_job: ["feed_envelopes"],
    streams.stream_watched_stats: ["tick_history"],
    watchlist.watchlist_stream_job: ["watch_commands"],
    streams.stream_late_tick_stats: ["tick_history"],
    streams.stream_stats_upsert: ["tick_history"],
    streams.stream_last_30_ticks: ["tick_history"],
    streams.stream_feed_gaps: ["tick_history"],
    streams.stream_hit_rate: ["tick_history", "prediction_log"],
    dashboard.dashboard_series_job: ["feed_envelopes"],
    dashboard.stream_latest_points: ["feed_envelopes"],
}


def write_micro_batches(data_dir, streamed_tables, count=3):
    """Write the edge-case tables, splitting `streamed_tables` into `count` out-of-order batches.

    After writing each batch, yield whether it is the last.
    """
    tables = make_edge_case_tables()
    write_input_tables(
        data_dir,
        **{
            name: table for name, table in tables.items() if name not in streamed_tables
        },
    )
    for batch_index in range(count):
        write_input_tables(
            data_dir,
            **{name: tables[name][batch_index::count] for name in streamed_tables},
        )
        yield batch_index == count - 1


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_reference_sql_after_out_of_order_input_and_crash(
    spark, data_dir, folder, crash, job
):
    run = partial(job, spark, str(data_dir), folder.path)
    for batch_index, _ in enumerate(
        write_micro_batches(data_dir, STREAMED_TABLES[job])
    ):
        result = crash(run) if batch_index == 1 else run()
    assert_results_equal(result, run_duckdb_sql(data_dir, REFERENCE_SQL_BY_JOB[job]))
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job, streamed",
    [
        (streams.stream_model_swap, "tick_history"),
        (streams.tick_stream_job, "tick_records"),
        (dashboard.service_score_job, "tick_records"),
        (dashboard.quotes_to_dashboard_job, "quote_responses"),
    ],
)
def test_windows_stay_open_until_the_final_run(
    spark, data_dir, folder, crash, job, streamed
):
    for is_last in write_micro_batches(data_dir, [streamed], count=2):
        run = partial(job, spark, str(data_dir), folder.path, final=is_last)
        if is_last:
            crash(run, after="tick_log")
        result = run()
    assert_results_equal(result, run_duckdb_sql(data_dir, REFERENCE_SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job, query, streamed",
    [
        (streams.signal_stream_job, "windows", ["tick_records"]),
        (streams.stream_watched_stats, "gate", ["tick_history", "watch_commands"]),
    ],
)
def test_one_file_per_batch_matches_reference_sql(
    spark, data_dir, folder, job, query, streamed
):
    num_batches = len(list(write_micro_batches(data_dir, streamed)))
    with setting(spark, BATCH_BYTES_SETTING, 1):
        assert_results_equal(
            job(spark, str(data_dir), folder.path),
            run_duckdb_sql(data_dir, REFERENCE_SQL_BY_JOB[job]),
        )
    assert len((folder / "checkpoints" / query / "commits").names()) >= num_batches


def test_cluster_stream_uses_default_state_partition_count_when_unset(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with setting(spark, SHUFFLE_PARTITIONS_SETTING, 8):
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        result = streams.stream_stats_upsert(
            spark,
            write_input_tables(data_dir, **make_edge_case_tables()),
            str(data_dir / "out"),
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    assert_results_equal(
        result,
        run_duckdb_sql(data_dir, REFERENCE_SQL_BY_JOB[streams.stream_stats_upsert]),
    )
    state_dirs = (data_dir / "out" / "checkpoints").glob("*/state/[0-9]*")
    assert {len(list(state_dir.glob("[0-9]*"))) for state_dir in state_dirs} == {
        max(32, spark.sparkContext.defaultParallelism)
    }


def test_analytics_publishes_and_quarantines_exactly_once_after_crash(
    spark, data_dir, folder, crash
):
    tables = Tables(spark, data_dir)
    stats_topic = FileTopic(folder, "stats")
    signals_topic = FileTopic(folder, "signals")

    def run_analytics(final):
        model = load_latest_model(read_catalog(tables))
        with StreamRun(folder / "checkpoints", final=final) as run:
            records_df = tables.stream("tick_records")
            analytics.start_analytics(
                run, records_df, model, stats_topic, signals_topic, folder
            )

    for _ in write_micro_batches(data_dir, ["tick_records"], count=2):
        run_analytics(final=False)
    crash(lambda: run_analytics(final=True), after="signals")
    run_analytics(final=True)

    for topic, sql in [
        (stats_topic, streams_sql.STATS_MESSAGES),
        (signals_topic, streams_sql.SIGNAL_MESSAGES),
    ]:
        expected = run_duckdb_sql(data_dir, sql)
        assert_results_equal(
            decode_results(topic.read()).select(expected.column_names), expected
        )
    quarantined_df = spark.read.parquet((folder / "tick_quarantine").path).drop(
        "commit"
    )
    assert_results_equal(
        quarantined_df, run_duckdb_sql(data_dir, ingest_sql.REJECTED_RECORDS)
    )


def test_service_with_bounded_state_drops_no_on_time_records(spark, data_dir, folder):
    inputs = make_edge_case_tables()
    quotes = inputs.pop("quote_responses")
    tables = Tables(spark, write_input_tables(data_dir, **inputs))
    model = load_latest_model(read_catalog(tables))
    before_cutoff = pc.field("ts") < timestamp_at(3600)
    for predicate, final in [(before_cutoff, False), (~before_cutoff, True)]:
        write_input_tables(data_dir, quote_responses=quotes.filter(predicate))
        with StreamRun(
            folder / "checkpoints", lateness=10, memory=3600, final=final
        ) as run:
            read_commands, topic_factory = partial(
                tables.read, "watch_commands"
            ), partial(FileTopic, folder)
            series_table = start_service(
                run,
                tables.stream("quote_responses"),
                read_commands,
                model,
                topic_factory,
                folder,
            )
    expected = run_duckdb_sql(data_dir, CHART_SERIES_FROM_QUOTES)
    assert_results_equal(series_table.read().select(expected.column_names), expected)


def test_tick_stream_job_raises_without_model(spark, data_dir):
    with pytest.raises(NoModelError):
        streams.tick_stream_job(spark, write_input_tables(data_dir))


def test_retried_messages_are_deduplicated_across_restarts(spark, data_dir, folder):
    first_batch = [
        (0, 0, timestamp_at(1), "same"),
        (1, 0, timestamp_at(1), "same"),
        (2, 0, timestamp_at(1), None),
        (3, 0, timestamp_at(9e5), ""),
    ]
    second_batch = [
        (0, 1, timestamp_at(1), "same"),
        (1, 1, timestamp_at(2), "same"),
        (2, 1, timestamp_at(1), "same "),
    ]
    for records in (first_batch, second_batch):
        result = ingest.stream_retry_dedup(
            spark, write_input_tables(data_dir, tick_records=records), folder.path
        )
    expected = [
        (timestamp_at(1), "same"),
        (timestamp_at(1), "same "),
        (timestamp_at(2), "same"),
        (timestamp_at(9e5), ""),
    ]
    assert collect_sorted_rows(result, "ts", "payload") == expected
    assert set(
        collect_sorted_rows(result, "msg_offset", "partition_no", "ts", "payload")
    ) <= {*first_batch, *second_batch}


def test_ticks_beyond_allowed_lateness_are_quarantined_once(spark, awkward_dir, folder):
    streams.stream_late_tick_stats(spark, awkward_dir, folder.path)
    late_ticks_sql = f"FROM ({TICKS}) WHERE received_at >= {period_end('ts', 5)} + INTERVAL 10 SECOND"
    assert_results_equal(
        spark.read.parquet((folder / "late_ticks").path).drop("commit"),
        run_duckdb_sql(awkward_dir, late_ticks_sql),
    )


def test_late_ticks_are_filtered_by_watchlist_as_of_event_time(spark, data_dir, folder):
    batches = [
        ([(1, "A", timestamp_at(0), "add")], make_tick_rows(("A", 1, 10), ("B", 1, 5))),
        (
            [(2, "A", timestamp_at(4), "remove"), (3, "B", timestamp_at(5), "add")],
            make_tick_rows(("A", 4, 99), first_id=10),
        ),
        (
            [],
            make_tick_rows(("A", 3, 20), ("B", 4, 99), ("B", 5, 7), first_id=20)
            + make_tick_rows(("A", 1, 10)),
        ),
    ]
    for commands, ticks in batches:
        write_input_tables(data_dir, watch_commands=commands, tick_history=ticks)
        result = streams.stream_watched_stats(spark, str(data_dir), folder.path)
    assert collect_sorted_rows(result) == [
        ("A", timestamp_at(5), 2, 15, 25),
        ("B", timestamp_at(10), 1, 7, 0),
    ]


def test_sparse_late_ticks_update_earlier_daily_scores(spark, data_dir, folder, crash):
    rng = random.Random(5)
    symbols = [f"S{i}" for i in range(30)]

    def random_offset_seconds():
        return rng.randrange(0, 6 * 86400, 1800)

    ticks = make_tick_rows(
        *(
            (rng.choice(symbols), random_offset_seconds(), rng.random())
            for _ in range(1300)
        )
    )
    predictions = [
        (i, rng.choice(symbols), timestamp_at(random_offset_seconds()), "1")
        for i in range(3000)
    ]
    run = partial(streams.stream_hit_rate, spark, str(data_dir), folder.path)
    write_input_tables(
        data_dir, tick_history=ticks[60:], prediction_log=predictions[20:]
    )
    run()
    write_input_tables(data_dir, tick_history=ticks[30:60])
    crash(run, after="hourly_scores")
    write_input_tables(
        data_dir, tick_history=ticks[:30], prediction_log=predictions[:20]
    )
    assert_results_equal(run(), run_duckdb_sql(data_dir, streams_sql.DAILY_SCORES))


def test_running_stream_switches_to_newly_saved_model(spark, data_dir, folder):
    tables = Tables(
        spark,
        write_input_tables(
            data_dir, svm_models=[(1, "old", timestamp_at(20), 1.0, -1.0)]
        ),
    )
    with StreamRun(folder / "checkpoints", lateness=0, every="0 seconds") as run:
        load_catalog = partial(read_catalog, tables)
        signals_table = analytics.start_model_swap(
            run, tables.stream("tick_history"), load_catalog, folder
        )
        for tick_id, second in enumerate([1, 35, 36, 100, 101]):
            if second == 100:
                write_input_tables(
                    data_dir, svm_models=[(2, "new", timestamp_at(50), 1.0, 1.0)]
                )
            write_input_tables(
                data_dir,
                tick_history=make_tick_rows(("A", second, 1), first_id=tick_id),
            )
            run.catch_up()
        run.stop()
    expected = [
        (10, None, None),
        (20, 1, 0),
        (30, 1, 0),
        (40, 1, 0),
        (50, 2, 1),
        (60, 2, 1),
    ]
    scored_rows = collect_sorted_rows(
        signals_table.read(), "window_end", "model_id", "prediction"
    )
    assert scored_rows == [(timestamp_at(end), *rest) for end, *rest in expected]


def test_retraining_labels_every_window_and_uses_new_models(
    spark, tmp_path, data_dir, folder, crash
):
    tables = make_edge_case_tables()
    sorted_records = collect_sorted_rows(tables.pop("tick_records"), "ts", "payload")
    records = [
        (offset, offset % 3, *record) for offset, record in enumerate(sorted_records)
    ]
    on_time_dir = write_input_tables(
        tmp_path / "punctual", tick_records=records, **tables
    )
    late_records = make_tick_records(("HOT", 1, 999), first_offset=len(records))

    landing_dir = tmp_path / "landed"
    run = partial(
        training.online_retraining, spark, str(landing_dir), folder.path, deliveries=2
    )
    write_input_tables(landing_dir, tick_records=records[:400], **tables)
    crash(partial(run, final=False), after="training_summary")
    write_input_tables(landing_dir, tick_records=records[400:] + late_records)
    signals_df = run()
    expected_windows = run_duckdb_sql(on_time_dir, streams_sql.SIGNAL_MESSAGES)
    assert collect_sorted_rows(
        signals_df, "symbol", "window_end"
    ) == collect_sorted_rows(expected_windows, "symbol", "window_end")
    assert collect_sorted_rows(
        spark.read.parquet((folder / "late_ticks").path), "symbol", "price"
    ) == [("HOT", 999)]

    tick_history_sql = f"""
        SELECT row_number() OVER (ORDER BY partition_no, msg_offset) AS tick_id, symbol, ts, price,
               ts AS received_at FROM ({ingest_sql.DECODED_TICKS})
    """
    expected_examples = run_duckdb_sql(
        write_input_tables(
            data_dir, tick_history=run_duckdb_sql(on_time_dir, tick_history_sql)
        ),
        WINDOW_EXAMPLES,
    )
    label_columns = ("symbol", "window_end", "label")
    assert collect_sorted_rows(
        signals_df.filter(col("label").isNotNull()), *label_columns
    ) == collect_sorted_rows(expected_examples, *label_columns)
    summary_df = KeyedTable(folder / "training_summary", "n bigint").read()
    assert summary_df.agg(F.sum("n")).first()[0] == expected_examples.num_rows

    saved_model_ids = [
        model_id
        for _, model_id in collect_sorted_rows(
            ModelStore(folder / "models").history(), "saved_at", "model_id"
        )
    ]
    used_model_ids = list(
        dict.fromkeys(
            model_id
            for _, model_id in collect_sorted_rows(signals_df, "window_end", "model_id")
        )
    )
    assert (
        len(used_model_ids) > 1
        and used_model_ids == saved_model_ids[: len(used_model_ids)]
    )


def test_processing_time_windows_ignore_event_time_and_set_sent_at(
    spark, data_dir, folder
):
    def fake_clock():
        """Return a Unix timestamp that advances 20 seconds per commit to the ticks topic."""
        return timestamp_at(
            1 + 20 * len((folder / "topics" / "ticks").names("commit="))
        ).timestamp()

    run = partial(
        streams.live_broker_job,
        spark,
        str(data_dir),
        folder.path,
        pause=0,
        clock=fake_clock,
    )
    records = make_tick_records(
        *(("A", -1000 * price, price) for price in (1, 3, 5, 7, 9, 11, 13))
    )
    write_input_tables(
        data_dir,
        tick_records=records[:6],
        svm_models=[(1, "up", timestamp_at(0), 1.0, 1.0)],
    )
    published_df = run()
    stats = collect_sorted_rows(
        published_df.filter("topic = 'stats'"), "window_end", "sent_at", "average"
    )
    assert stats == [
        (timestamp_at(25), timestamp_at(41), 2),
        (timestamp_at(45), timestamp_at(61), 6),
        (timestamp_at(65), timestamp_at(61), 10),
    ]
    signals = collect_sorted_rows(
        published_df.filter("topic = 'signals'"), "window_end", "average"
    )
    assert signals == [
        (timestamp_at(end), mean)
        for end, mean in zip(range(30, 100, 10), [2, 2, 4, 6, 8, 10, 10])
    ]

    write_input_tables(data_dir, tick_records=records[6:])
    updated_stats = collect_sorted_rows(
        run(deliveries=1).filter("topic = 'stats'"), "window_end", "sent_at", "average"
    )
    assert updated_stats == [*stats, (timestamp_at(95), timestamp_at(81), 13)]


def test_new_tick_rewrites_only_adjacent_gaps(spark, data_dir, folder):
    initial_ticks = make_tick_rows(*(("A", 7200 * i, 1) for i in range(50)))
    for ticks in (initial_ticks, make_tick_rows(("A", 3600, 2), first_id=100)):
        result = streams.stream_feed_gaps(
            spark, write_input_tables(data_dir, tick_history=ticks), folder.path
        )
    assert_results_equal(result, run_duckdb_sql(data_dir, streams_sql.FEED_GAPS))
    commit_counts_df = (
        spark.read.parquet((folder / "feed_gaps").path).groupBy("commit").count()
    )
    assert [row_count for _, row_count in collect_sorted_rows(commit_counts_df)] == [
        50,
        2,
    ]
