"""Test that replay batches records by their arrival time within each topic partition."""

from functools import partial

from tests.support import (
    timestamp_at,
    make_input_df,
    write_input_tables,
    make_tick_records,
    collect_sorted_rows,
    setting,
)
from tickloom.plans.streams import live_broker_job
from tickloom.session import BATCH_BYTES_SETTING
from tickloom.streaming import replay


def test_replay_emits_one_window_per_five_seconds_of_arrivals(spark, data_dir, folder):
    records = make_tick_records(
        *(("A", 5 * i + 1, i) for i in range(20)), ("A", -3600, 21), ("A", 97, 7)
    )
    write_input_tables(
        data_dir,
        tick_records=records[:21:2],
        svm_models=[(1, "up", timestamp_at(0), 1.0, 1.0)],
    )
    write_input_tables(data_dir, tick_records=records[1:21:2] + records[20:21])
    run = partial(live_broker_job, spark, str(data_dir), folder.path)
    with setting(spark, BATCH_BYTES_SETTING, 1):
        stats = collect_sorted_rows(
            run().filter("topic = 'stats'"), "window_end", "sent_at", "average"
        )
    assert len(stats) == 20
    assert stats == [
        (timestamp_at(end), timestamp_at(end), mean)
        for end, mean in zip(range(5, 105, 5), [*range(19), 20])
    ]

    write_input_tables(data_dir, tick_records=records[21:])
    updated_stats = collect_sorted_rows(
        run().filter("topic = 'stats'"), "window_end", "sent_at", "average"
    )
    assert updated_stats == [*stats, (timestamp_at(125), timestamp_at(125), 7)]


def test_arrival_time_is_non_decreasing_within_partition(spark):
    sent_records = [
        (0, 0, 5),
        (1, 0, 90),
        (2, 0, 7),
        (10**6, 0, 8),
        (10**9, 0, 9),
        (10**9 + 1, 0, 95),
        (3, 1, 6),
    ]
    records_df = make_input_df(
        spark,
        "tick_records",
        [
            (offset, partition, timestamp_at(s), None)
            for offset, partition, s in sent_records
        ],
    )
    arrivals = collect_sorted_rows(
        replay.with_arrival_time(records_df), "partition_no", "msg_offset", "ts"
    )
    assert [ts for *_, ts in arrivals] == [
        timestamp_at(second) for second in (5, 90, 90, 90, 90, 95, 6)
    ]
