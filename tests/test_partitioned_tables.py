"""Test that streaming jobs return the same rows for partitioned and unpartitioned input tables."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    timestamp_at,
    write_input_tables,
    make_tick_records,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tests.test_jobs_match_sql import REFERENCE_SQL_BY_JOB, run_selected_jobs
from tickloom.plans import dashboard, ingest, streams, training, watchlist
from tickloom.sources.stored import AppendTable
from tickloom.sources.tables import SCHEMAS, Tables
from tickloom.streaming.run import StreamRun

JOBS = [
    dashboard.dashboard_series_job,
    dashboard.live_dashboard_job,
    ingest.quote_producer_job,
    training.online_retraining,
    training.train_then_score_stream,
    streams.live_broker_job,
    dashboard.quotes_to_dashboard_job,
    streams.result_topic_repair_job,
    dashboard.service_score_job,
    streams.signal_stream_job,
    streams.stats_stream_job,
    streams.stream_feed_gaps,
    streams.stream_hit_rate,
    streams.stream_last_30_ticks,
    streams.stream_late_tick_stats,
    dashboard.stream_latest_points,
    streams.stream_model_swap,
    ingest.stream_retry_dedup,
    streams.stream_stats_upsert,
    streams.stream_watched_stats,
    ingest.tick_archive_load,
    ingest.tick_archive_retention_job,
    ingest.topic_relay_job,
    streams.tick_stream_job,
    watchlist.watchlist_stream_job,
]

# Deterministic columns for jobs without reference SQL: unaffected by model fitting or which resent record is kept.
FIXED_COLUMNS = (
    "source",
    "topic",
    "symbol",
    "row_id",
    "window_end",
    "ts",
    "payload",
    "label",
)


def write_partitioned_table(data_dir, name, table, load_ids):
    """Append rows partitioned by `load` (not in any schema) and, if the table has it, `partition_no`."""
    partition_columns = ["load", *({"partition_no"} & set(table.column_names))]
    pq.write_to_dataset(
        table.append_column("load", [load_ids]),
        data_dir / f"{name}.parquet",
        partition_cols=partition_columns,
    )


@pytest.fixture(scope="module")
def partitioned_runs(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    for name, table in make_edge_case_tables().items():
        write_partitioned_table(data_dir, name, table, np.arange(len(table)) % 2)
    return run_selected_jobs(request, spark, str(data_dir))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_reference_on_partitioned_input(
    spark, awkward_dir, partitioned_runs, job
):
    result = partitioned_runs[job].result()
    assert result.num_rows
    if job in REFERENCE_SQL_BY_JOB:
        assert_results_equal(
            result, run_duckdb_sql(awkward_dir, REFERENCE_SQL_BY_JOB[job])
        )
    else:
        deterministic_columns = [
            name for name in FIXED_COLUMNS if name in result.column_names
        ]
        assert collect_sorted_rows(
            result, *deterministic_columns
        ) == collect_sorted_rows(job(spark, awkward_dir), *deterministic_columns)


def test_resumed_stream_reads_new_partitions_once_and_preserves_partition_values(
    spark, data_dir, folder
):
    records = make_tick_records(("A", 0, 1), ("B", 1, 2), ("C", 2, 3))
    source_table = make_arrow_table(
        "tick_records",
        [(offset, 7 + offset, ts, payload) for offset, _, ts, payload in records],
    )
    sink_table = AppendTable(folder / "copied", SCHEMAS["tick_records"])
    for load_id in range(len(source_table)):
        write_partitioned_table(
            data_dir, "tick_records", source_table.slice(load_id, 1), [load_id]
        )
        stream_df = Tables(spark, data_dir).stream("tick_records")
        assert stream_df.columns == source_table.column_names
        with StreamRun(folder / "checkpoints") as run:
            run.start("copy", stream_df, sink_table.append)
    assert_results_equal(sink_table.read(), source_table)


def test_live_producer_reads_partitioned_input(spark, data_dir):
    tables = make_edge_case_tables()
    records = make_arrow_table(
        "tick_records", make_tick_records(("A", 0, 1), ("A", 60, 3))
    )
    write_partitioned_table(data_dir, "tick_records", records, [0, 1])
    write_input_tables(
        data_dir,
        svm_models=tables["svm_models"],
        support_vectors=tables["support_vectors"],
    )
    messages_df = streams.live_broker_job(
        spark, str(data_dir), deliveries=1, pause=0, clock=timestamp_at(100).timestamp
    )
    stats = collect_sorted_rows(
        messages_df.filter("topic = 'stats'"),
        "symbol",
        "window_end",
        "average",
        "variance",
    )
    assert stats == [("A", timestamp_at(105), 2.0, 1.0)]
