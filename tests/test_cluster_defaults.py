"""Test that streaming jobs run on a cluster when the shuffle partition count is unset."""

import pytest

from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_duckdb_sql,
    setting,
)
from tests.test_jobs_match_sql import REFERENCE_SQL_BY_JOB, run_selected_jobs
from tickloom.plans import dashboard, ingest, streams, training, watchlist
from tickloom.session import (
    BATCH_BYTES_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    get_batch_limit,
    get_stream_partitions,
)

JOBS = [
    dashboard.dashboard_series_job,
    dashboard.live_dashboard_job,
    ingest.quote_producer_job,
    training.online_retraining,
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


@pytest.fixture(scope="module")
def cluster_runs(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch, setting(
        spark, SHUFFLE_PARTITIONS_SETTING, 8
    ):
        patch.setattr(spark.sparkContext, "master", "yarn")
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_reference_with_default_partitions(
    spark, awkward_dir, cluster_runs, job
):
    result = cluster_runs[job].result()
    assert result.num_rows
    if job in REFERENCE_SQL_BY_JOB:
        assert_results_equal(
            result, run_duckdb_sql(awkward_dir, REFERENCE_SQL_BY_JOB[job])
        )
    else:
        key_columns = [
            name
            for name in ("symbol", "window_end", "ts", "payload")
            if name in result.column_names
        ]
        assert collect_sorted_rows(result, *key_columns) == collect_sorted_rows(
            job(spark, awkward_dir), *key_columns
        )


@pytest.mark.parametrize(
    "master, cores, expected", [("local[2]", 2, 2), ("yarn", 2, 32), ("yarn", 500, 500)]
)
def test_partition_count_and_batch_size_scale_with_cores_unless_configured(
    spark, monkeypatch, master, cores, expected
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    with setting(spark, SHUFFLE_PARTITIONS_SETTING, 5):
        assert get_stream_partitions(spark) == 5
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
        assert get_stream_partitions(spark) == expected
        assert get_batch_limit(spark, BATCH_BYTES_SETTING) == str(expected * 32 * 2**20)
