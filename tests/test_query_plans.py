"""Tests for physical plan properties that affect job scalability."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, spark_partition_id

from tests.support import (
    timestamp_at,
    write_input_tables,
    get_physical_plan,
    setting,
    make_tick_rows,
)
from tickloom.functions.joins import lookup
from tickloom.plans import (
    bars,
    dashboard,
    examples,
    ingest,
    outcomes,
    scoring,
    stats,
    watchlist,
)


@pytest.mark.parametrize(
    "job",
    [
        stats.sliding_stats,
        stats.stats_rollup,
        watchlist.poll_coverage,
        examples.rolling_features,
        scoring.predict_direction,
        outcomes.horizon_sweep,
        dashboard.aligned_series,
        bars.bar_days_to_refetch,
    ],
)
def test_jobs_avoid_python_udfs_and_cross_joins(spark, awkward_dir, tiny_segments, job):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not [
        node
        for node in ("EvalPython", "InPandas", "Cartesian", "NestedLoop")
        if node in plan
    ]


def test_scans_push_down_filters_and_prune_columns(spark, sample_dir):
    plan = get_physical_plan(stats.sliding_stats(spark, sample_dir))
    assert "PushedFilters: [IsNotNull" in plan and "received_at" not in plan
    assert "payload" not in get_physical_plan(
        ingest.topic_offset_audit(spark, sample_dir)
    )


def test_sliding_windows_reuse_the_shuffle_by_symbol(spark, sample_dir):
    assert (
        get_physical_plan(stats.sliding_stats(spark, sample_dir)).count(
            "hashpartitioning"
        )
        == 2
    )


def test_payload_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(ingest.decode_ticks(spark, sample_dir)).count('{"pair":') == 1
    )


@pytest.mark.parametrize("job", [dashboard.latest_points, stats.most_volatile_symbols])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, job):
    assert ", Partial" in get_physical_plan(job(spark, sample_dir))


@pytest.fixture
def like_large_data(spark):
    """Disable static auto-broadcast and partition coalescing, and lower the skew threshold to 10 kB."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        yield


@pytest.mark.parametrize("job", [watchlist.watchlist_filter, stats.price_spikes])
def test_skewed_join_partition_is_split(spark, tmp_path, like_large_data, job):
    for batch_index in range(4):
        hot_ticks = [("HOT", 20, price) for price in range(3000)]
        cold_ticks = [(f"S{i % 50}", i % 30, i) for i in range(500)]
        write_input_tables(
            tmp_path,
            tick_history=make_tick_rows(
                *hot_ticks, *cold_ticks, first_id=batch_index * 10**6
            ),
        )
    result = job(
        spark,
        write_input_tables(
            tmp_path, watch_commands=[(1, "HOT", timestamp_at(0), "add")]
        ),
    )
    result.collect()
    assert "skew=true" in get_physical_plan(result)


def walk_plan(plan):
    """Yield every node of an executed physical plan."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from walk_plan(plan.children().apply(i))


def test_each_baseline_is_aggregated_by_a_single_task(spark, tmp_path):
    prices = [
        (f"S{n}", second, 500 if second == 95 else 100 + second % 2)
        for n in range(20)
        for second in range(100)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        spikes_df = stats.price_spikes(
            spark,
            write_input_tables(tmp_path, tick_history=make_tick_rows(*prices) * 2),
        )
        assert [(row.price, row.average) for row in spikes_df.collect()] == [
            (500, 100.5)
        ] * 20
    nodes = walk_plan(spikes_df._jdf.queryExecution().executedPlan())
    [partial_agg] = [
        node for node in nodes if "partial_var_pop" in node.simpleString(25)
    ]
    assert partial_agg.metrics().apply("numOutputRows").value() == 20 * 12


@pytest.mark.parametrize(
    "broadcast_limit", [-1, "1m"], ids=["nothing fits", "only the table fits"]
)
def test_lookup_distributes_hot_key_across_tasks_unlike_plain_join(
    spark, like_large_data, broadcast_limit
):
    def count_hot_key_tasks(joined_df):
        tasks_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("key")
            .agg(collect_set("task"))
        )
        return len(dict(tasks_df.collect())[0])

    skewed_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id % 997) as key", "hash(id) as value"
    )
    lookup_df = (
        spark.range(5000)
        .groupBy((col("id") % 997).alias("key"))
        .agg(F.max("id").alias("bound"))
    )
    exceeds_bound = col("value") > col("bound")
    with setting(
        spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast_limit
    ):
        assert (
            count_hot_key_tasks(skewed_df.join(lookup_df, "key").where(exceeds_bound))
            == 1
        )
        assert (
            count_hot_key_tasks(
                lookup(skewed_df, lookup_df, ["key"]).where(exceeds_bound)
            )
            == 8
        )


def test_range_scan_reads_only_matching_date_partitions(spark, awkward_dir, folder):
    files = bars.bars_range_scan(
        spark, awkward_dir, folder.path, end_date="2019-04-01", days=2
    ).inputFiles()
    dates = {
        path.split("request_date=")[1][:8] for path in files if "request_date=" in path
    }
    assert dates == {"20190331", "20190401"}
