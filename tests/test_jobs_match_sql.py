"""Test that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_results_equal,
    write_input_tables,
    run_duckdb_sql,
    setting,
)
from tickloom.operators.segments import SEGMENT_ROWS_SETTING
from tickloom.plans import (
    bars,
    bars_sql,
    dashboard,
    dashboard_sql,
    examples,
    examples_sql,
    ingest,
    ingest_sql,
    outcomes,
    outcomes_sql,
    scoring,
    scoring_sql,
    stats,
    stats_sql,
    streams,
    streams_sql,
    watchlist,
    watchlist_sql,
)

REFERENCE_SQL_BY_JOB = {
    ingest.quote_producer_job: ingest_sql.PRODUCED_MESSAGES,
    ingest.quote_ingest: ingest_sql.QUOTE_STATUSES,
    ingest.quote_outages: ingest_sql.QUOTE_OUTAGES,
    ingest.decode_ticks: ingest_sql.DECODED_TICKS,
    ingest.quarantine_ticks: ingest_sql.REJECTED_RECORDS,
    ingest.tick_replay: ingest_sql.REPLAYED_MESSAGES,
    ingest.tick_archive_load: ingest_sql.ARCHIVE_SUMMARY,
    ingest.tick_archive_retention_job: ingest_sql.RETAINED_MINUTES,
    ingest.topic_relay_job: ingest_sql.RELAYED_ENVELOPES,
    ingest.topic_offset_audit: ingest_sql.OFFSET_AUDIT,
    watchlist.active_watchlist: watchlist_sql.ACTIVE_WATCHLIST,
    watchlist.subscription_intervals: watchlist_sql.SUBSCRIPTIONS,
    watchlist.command_outcomes: watchlist_sql.COMMAND_OUTCOMES,
    watchlist.watchlist_filter: watchlist_sql.TICKS_OF_WATCHED_SYMBOLS,
    watchlist.subscription_gate: watchlist_sql.SUBSCRIBED_TICKS,
    watchlist.poll_coverage: watchlist_sql.POLL_COVERAGE,
    watchlist.watchlist_stream_job: watchlist_sql.LAST_COMMANDS,
    stats.price_moments: stats_sql.PRICE_MOMENTS,
    stats.tumbling_stats: stats_sql.TUMBLING_STATS,
    stats.sliding_stats: stats_sql.SLIDING_STATS,
    stats.ordered_prices: stats_sql.ORDERED_PRICES,
    stats.daily_price_trend: stats_sql.DAILY_TRENDS,
    stats.arrival_batch_stats: stats_sql.ARRIVAL_BATCH_STATS,
    stats.stats_rollup: stats_sql.STATS_ROLLUP,
    stats.ticks_to_bars: stats_sql.MINUTE_BARS,
    stats.most_volatile_symbols: stats_sql.MOST_VOLATILE_SYMBOLS,
    stats.price_spikes: stats_sql.PRICE_SPIKES,
    stats.clipped_price_stats: stats_sql.CLIPPED_STATS,
    bars.concat_history: bars_sql.BAR_HISTORY,
    bars.bars_range_scan: bars_sql.WATCHED_BARS_IN_RANGE,
    bars.bar_history_merge: bars_sql.MERGED_DAYS,
    bars.bar_days_to_refetch: bars_sql.DAYS_TO_REFETCH,
    examples.forward_label: examples_sql.FORWARD_LABELS,
    examples.rolling_features: examples_sql.ROLLING_FEATURES,
    examples.training_set: examples_sql.BAR_EXAMPLES,
    examples.stratified_folds: examples_sql.FOLDS,
    examples.window_training_set: examples_sql.WINDOW_EXAMPLES,
    examples.training_set_refresh: examples_sql.REFRESHED_EXAMPLES,
    examples.feature_scale_report: examples_sql.FEATURE_SCALES,
    scoring.predict_direction: scoring_sql.BAR_PREDICTIONS,
    scoring.signal_backfill: scoring_sql.ARCHIVE_SIGNALS,
    scoring.truncation_effect: scoring_sql.TRUNCATION_EFFECT,
    scoring.model_store: scoring_sql.NAMED_MODEL_MARGINS,
    scoring.model_comparison: scoring_sql.MODEL_COMPARISON,
    scoring.model_replay_score: scoring_sql.REPLAY_SCORES,
    outcomes.prediction_outcomes: outcomes_sql.PREDICTION_OUTCOMES,
    outcomes.hit_rate: outcomes_sql.HIT_RATES,
    outcomes.horizon_sweep: outcomes_sql.HORIZON_SWEEP,
    outcomes.signal_backtest: outcomes_sql.TRADES,
    streams.stats_stream_job: streams_sql.STATS_MESSAGES,
    streams.signal_stream_job: streams_sql.SIGNAL_MESSAGES,
    streams.tick_stream_job: streams_sql.RESULT_MESSAGES,
    streams.result_topic_repair_job: streams_sql.REPAIRED_MESSAGES,
    streams.stream_model_swap: streams_sql.SIGNALS_BY_ACTIVE_MODEL,
    streams.stream_late_tick_stats: streams_sql.ON_TIME_STATS,
    streams.stream_stats_upsert: streams_sql.DAILY_STATS,
    streams.stream_last_30_ticks: streams_sql.LAST_TICK_FRAMES,
    streams.stream_watched_stats: streams_sql.WATCHED_STATS,
    streams.stream_hit_rate: streams_sql.DAILY_SCORES,
    streams.stream_feed_gaps: streams_sql.FEED_GAPS,
    dashboard.route_topics: dashboard_sql.ROUTED_MESSAGES,
    dashboard.metric_series: dashboard_sql.METRIC_POINTS,
    dashboard.select_metric: dashboard_sql.WINDOW_AVERAGE_SERIES,
    dashboard.latest_points: dashboard_sql.LATEST_POINTS,
    dashboard.dashboard_snapshot: dashboard_sql.SNAPSHOT,
    dashboard.aligned_series: dashboard_sql.ALIGNED_PRICES,
    dashboard.dashboard_score_job: dashboard_sql.FEED_SCORES,
    dashboard.dashboard_series_job: dashboard_sql.WATCHED_CHART_SERIES,
    dashboard.live_dashboard_job: dashboard_sql.SUBSCRIPTION_SERIES,
    dashboard.service_score_job: dashboard_sql.SERVICE_SCORES,
    dashboard.quotes_to_dashboard_job: dashboard_sql.CHART_SERIES_FROM_QUOTES,
    dashboard.stream_latest_points: dashboard_sql.LATEST_POINTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_selected_jobs(request, spark, data_dir):
    """Run the selected tests' jobs concurrently in one session. Each future holds a job's result or exception."""
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def only_models_dir(tmp_path_factory):
    tables = make_edge_case_tables()
    model_tables = {name: tables[name] for name in ("svm_models", "support_vectors")}
    return write_input_tables(tmp_path_factory.mktemp("only_models"), **model_tables)


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with setting(spark, SEGMENT_ROWS_SETTING, 12):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, only_models_dir):
    return run_selected_jobs(request, spark, only_models_dir)


@parametrize_jobs
def test_matches_sql_on_sample_data(sample_dir, sample_runs, job):
    assert_results_equal(
        sample_runs[job].result(), run_duckdb_sql(sample_dir, REFERENCE_SQL_BY_JOB[job])
    )


@parametrize_jobs
def test_matches_sql_on_segmented_edge_case_data(awkward_dir, awkward_runs, job):
    expected = run_duckdb_sql(awkward_dir, REFERENCE_SQL_BY_JOB[job])
    assert expected.num_rows
    assert_results_equal(awkward_runs[job].result(), expected)


@parametrize_jobs
def test_matches_sql_on_empty_tables(only_models_dir, empty_runs, job):
    assert_results_equal(
        empty_runs[job].result(),
        run_duckdb_sql(only_models_dir, REFERENCE_SQL_BY_JOB[job]),
    )
