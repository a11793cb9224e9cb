"""Tests for stored tables under reruns, replays and failures."""

import datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    timestamp_at,
    write_input_tables,
    collect_sorted_rows,
    run_duckdb_sql,
    setting,
    make_tick_rows,
)
from tickloom.plans import (
    bars,
    examples,
    ingest,
    ingest_sql,
    scoring,
    stats,
    training,
    watchlist,
)
from tickloom.plans.examples_sql import REFRESHED_EXAMPLES
from tickloom.session import CHECKPOINT_DIR_SETTING, materialize
from tickloom.sources import stored
from tickloom.sources.stored import AppendTable, KeyedTable
from tickloom.sources.tiered import TieredArchive

SCHEMA = "name string, value bigint"

REJECTED_QUOTES_SQL = f"SELECT fetch_id, status AS reason FROM ({ingest_sql.QUOTE_STATUSES}) WHERE status <> 'ok'"
REJECTED_COMMANDS_SQL = """
    SELECT *, CASE WHEN symbol <> '' THEN 'unknown_op' ELSE 'missing_symbol' END AS reason
    FROM watch_commands WHERE (symbol <> '' AND op IN ('add', 'remove')) IS NOT TRUE
"""
REJECTED_RESPONSES_SQL = """
    SELECT response_id, body, CASE WHEN symbol <> '' THEN 'malformed' ELSE 'missing_symbol' END AS reason
    FROM bar_responses WHERE request_date BETWEEN 20190401 AND 20190430
    AND (symbol <> '' AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY') IS NOT TRUE
"""


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_append_is_idempotent_per_commit_name(folder, rows):
    table = AppendTable(folder, SCHEMA)
    assert table.read().isEmpty()
    for value, commit in enumerate(["first", "second", "first"]):
        table.append(rows(("a", value)), commit)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_upsert_replaces_all_matching_rows_and_is_idempotent(folder, rows):
    table = KeyedTable(folder, SCHEMA, keys=["name"])
    table.upsert(rows(("a", 1), ("a", 2), ("b", 3)), "first")
    table.upsert(rows(("a", 4), ("c", 5)), "second")
    table.upsert(rows(("b", 99)), "second")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(stored.load(folder, ["name"]))
        == [("a", 4), ("b", 3), ("c", 5)]
    )
    with pytest.raises(ValueError, match="name its keys"):
        stored.load(folder)


def test_deleted_keys_remain_absent_until_upserted_again(folder, rows, monkeypatch):
    monkeypatch.setattr(stored, "COMPACTION_INTERVAL", 3)
    table = KeyedTable(folder, SCHEMA, keys=["name"])
    steps = [
        ("abc", "", "abc"),
        ("", "a", "bc"),
        ("b", "bz", "bc"),
        ("d", "c", "bd"),
        ("a", "d", "ab"),
    ]
    for upserted, deleted, remaining in steps:
        table.upsert(
            rows(*((name, 1) for name in upserted)),
            delete=rows(*((name, 0) for name in deleted)),
        )
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(stored.load(folder, ["name"]))
            == [(name, 1) for name in remaining]
        )
    assert len(folder.names("generation=")) > 1


def test_load_returns_output_of_latest_run(spark, awkward_dir, sample_dir, folder):
    stats.ticks_to_bars(spark, sample_dir, folder.path)
    latest_df = stats.ticks_to_bars(spark, awkward_dir, folder.path)
    assert all("/trade_date=" in path for path in latest_df.inputFiles())
    assert_results_equal(
        stored.load(folder / "tick_bars").select(latest_df.columns), latest_df
    )


def test_compaction_starts_a_new_generation_with_the_same_rows(
    folder, rows, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACTION_INTERVAL", 3)
    table = KeyedTable(folder, SCHEMA, keys=["name"])
    expected = {}
    for value, name in enumerate("abcaadab"):
        table.upsert(rows((name, value)), f"batch-{value}")
        table.upsert(rows((name, -1)), f"batch-{value}")
        expected[name] = value
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(folder.names("generation=")) > 1


def test_partially_failed_write_leaves_table_unchanged(spark, folder, rows):
    fail_last_task_expr = "if(id < 7, id, raise_error('lost')) as value"
    failing_df = spark.range(0, 8, 1, 8).selectExpr("'a' as name", fail_last_task_expr)
    append_table = AppendTable(folder / "a", SCHEMA)
    keyed_table = KeyedTable(folder / "k", SCHEMA, keys=["name"])
    for table, write in [
        (append_table, append_table.append),
        (keyed_table, keyed_table.upsert),
        (keyed_table, keyed_table.replace),
    ]:
        write(rows(("a", 1)))
        with pytest.raises(PySparkException):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False),
        setting(spark, CHECKPOINT_DIR_SETTING, tmp_path),
    ):
        materialized_df = materialize(spark.range(10))
    assert materialized_df.agg(F.sum("id")).first()[0] == 45
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "job",
    [
        stats.tumbling_stats,
        scoring.signal_backfill,
        scoring.model_store,
        ingest.tick_replay,
        ingest.tick_archive_load,
        ingest.tick_archive_retention_job,
        bars.bars_range_scan,
        bars.bar_history_merge,
        examples.training_set_refresh,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, folder, job):
    first_result = job(spark, awkward_dir, folder.path).toArrow()
    assert_results_equal(job(spark, awkward_dir, folder.path), first_result)


@pytest.mark.parametrize(
    "job, name, sql",
    [
        (ingest.quarantine_ticks, "valid_ticks", ingest_sql.DECODED_TICKS),
        (ingest.tick_archive_load, "tick_quarantine", ingest_sql.REJECTED_RECORDS),
        (ingest.quote_producer_job, "quote_quarantine", REJECTED_QUOTES_SQL),
        (watchlist.watchlist_stream_job, "rejected_commands", REJECTED_COMMANDS_SQL),
        (training.model_training_job, "rejected_responses", REJECTED_RESPONSES_SQL),
    ],
    ids=["valid ticks", "records", "quotes", "commands", "responses"],
)
def test_side_output_matches_reference_sql(spark, awkward_dir, folder, job, name, sql):
    job(spark, awkward_dir, folder.path)
    expected = run_duckdb_sql(awkward_dir, sql)
    assert expected.num_rows
    assert_results_equal(
        spark.read.parquet((folder / name).path).select(expected.column_names), expected
    )


def test_incremental_refresh_matches_full_recompute(spark, data_dir, folder):
    timestamps = [
        timestamp_at(86400 * day + 60 * minute)
        for day in range(6)
        for minute in range(50)
    ]
    history = [
        (i, "A", ts.date(), ts, 100.0 + i * 7 % 11, 1)
        for i, ts in enumerate(timestamps)
    ]
    for new_bars in (
        history[:100],
        history[100:150],
        history[150:250],
        history[250:270],
        history[270:],
    ):
        result = examples.training_set_refresh(
            spark, write_input_tables(data_dir, minute_bars=new_bars), folder.path
        )
        assert_results_equal(result, run_duckdb_sql(data_dir, REFRESHED_EXAMPLES))


def test_retention_removes_expired_ticks_and_compacts_remaining_partitions(
    spark, sample_dir, folder
):
    ingest.tick_archive_retention_job(spark, sample_dir, folder.path, loads=4)
    files = spark.read.parquet((folder / "tiered_archive" / "ticks").path).inputFiles()
    dates = [path.split("trade_date=")[1][:10] for path in files]
    assert min(dates) == "2019-05-01" and len(dates) == len(set(dates))
    assert not TieredArchive(folder / "tiered_archive").superseded()


def test_late_ticks_merge_into_summary_exactly_once_after_retention_crash(
    spark, data_dir, folder, crash
):
    run = partial(
        ingest.tick_archive_retention_job,
        spark,
        str(data_dir),
        folder.path,
        cutoff="2024-01-02",
    )
    initial_ticks = make_tick_rows(
        ("A", 1, 3e6 + 1), ("A", 2, 3e6 + 3), ("A", 86400, 5)
    )
    write_input_tables(data_dir, tick_history=initial_ticks)
    run()
    write_input_tables(
        data_dir,
        tick_history=[
            *initial_ticks,
            *make_tick_rows(("A", 59, 3e6 + 8), ("A", 86401, 7), first_id=10),
        ],
    )
    crash(run, after="summaries")
    expected = [
        (
            "A",
            timestamp_at(0),
            "summary",
            1,
            3,
            3e6 + 4,
            pytest.approx(26 / 3),
            3e6 + 1,
            3e6 + 8,
        ),
        ("A", timestamp_at(86400), "ticks", 2, 2, 6, 1, 5, 7),
    ]
    assert collect_sorted_rows(run()) == expected

    archive = TieredArchive(folder / "tiered_archive")
    archive.upkeep(datetime.date(2024, 1, 3))
    assert collect_sorted_rows(archive.minutes(), "tier", "n") == [
        ("summary", 2),
        ("summary", 3),
    ]
    assert archive.superseded() and all(
        superseded_dir.exists() for superseded_dir in archive.superseded()
    )
