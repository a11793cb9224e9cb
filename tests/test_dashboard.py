"""Test dashboard table updates as symbols are added or removed and new ticks arrive."""

import json
from functools import partial

from tests.support import (
    timestamp_at,
    write_input_tables,
    make_tick_records,
    collect_sorted_rows,
)
from tickloom.plans import dashboard
from tickloom.sources.stored import load
from tickloom.sources.topics import TopicNames

TOPICS = TopicNames("px", "px-stats", "px-signals")


def make_average_envelopes(
    *points: tuple[str, int], topic: str = TOPICS.stats
) -> list[tuple]:
    """Build envelopes from (symbol, seconds) tuples, reusing the seconds as the envelope ID and the average."""
    payloads = (
        (s, json.dumps({"symbol": symbol, "timestamp": s, "average": s}))
        for symbol, s in points
    )
    return [
        (s, timestamp_at(s), json.dumps({"topic": topic, "value": payload}))
        for s, payload in payloads
    ]


def test_remove_archives_series_and_add_starts_empty_series(
    spark, data_dir, folder, crash
):
    run = partial(
        dashboard.live_dashboard_job,
        spark,
        str(data_dir),
        folder.path,
        TOPICS,
        deliveries=1,
    )
    add_commands = [(1, "A", timestamp_at(0), "add"), (2, "B", timestamp_at(0), "add")]
    write_input_tables(
        data_dir,
        watch_commands=add_commands,
        feed_envelopes=make_average_envelopes(("A", 1), ("B", 2))
        + make_average_envelopes(("B", 3), topic="stats"),
    )
    run()
    write_input_tables(
        data_dir,
        watch_commands=[
            (3, "A", timestamp_at(10), "remove"),
            (4, "B", timestamp_at(10), "add"),
        ],
    )
    crash(run, after="deleted_series")
    assert collect_sorted_rows(run(), "symbol", "deleted_at", "point_values") == [
        ("A", timestamp_at(10), [1]),
        ("B", None, [2]),
    ]
    assert collect_sorted_rows(load(folder / "live_series", ["symbol"]), "symbol") == [
        ("B",)
    ]

    write_input_tables(
        data_dir,
        watch_commands=[(5, "A", timestamp_at(20), "add")],
        feed_envelopes=make_average_envelopes(("A", 9), ("A", 10), ("A", 20)),
    )
    assert collect_sorted_rows(
        run(), "command_id", "deleted_at", "point_values", "last_envelope_id"
    ) == [
        (1, timestamp_at(10), [1, 9], 9),
        (2, None, [2], 2),
        (5, None, [20], 20),
    ]


def test_next_batch_deletes_charts_for_removed_symbol(spark, data_dir, folder):
    run = partial(
        dashboard.dashboard_series_job, spark, str(data_dir), folder.path, TOPICS
    )
    add_commands = [(1, "A", timestamp_at(0), "add"), (2, "B", timestamp_at(0), "add")]
    write_input_tables(
        data_dir,
        watch_commands=add_commands,
        feed_envelopes=make_average_envelopes(("A", 1), ("B", 2)),
    )
    assert collect_sorted_rows(run(), "symbol", "value") == [("A", 1), ("B", 2)]
    write_input_tables(
        data_dir,
        watch_commands=[(3, "A", timestamp_at(10), "remove")],
        feed_envelopes=make_average_envelopes(("B", 11)),
    )
    assert collect_sorted_rows(run(), "symbol", "value") == [("B", 2), ("B", 11)]


def test_service_resolves_pending_predictions_as_ticks_arrive(spark, data_dir, folder):
    run = partial(dashboard.service_score_job, spark, str(data_dir), folder.path)
    ticks = make_tick_records(("A", 1, 1), *(("A", 100, 2),) * 10)
    write_input_tables(
        data_dir,
        svm_models=[(1, "up", timestamp_at(0), 1.0, 1.0)],
        tick_records=ticks[:1],
    )
    assert collect_sorted_rows(run()) == [("A", 1, 1, 0, 3, 0, None)]
    write_input_tables(data_dir, tick_records=ticks)
    assert collect_sorted_rows(run()) == [("A", 11, 2, 3, 3, 3, 1)]
    assert set(
        collect_sorted_rows(spark.read.parquet((folder / "feed").path), "topic")
    ) == {(name,) for name in TOPICS}
