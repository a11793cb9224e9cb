"""Streaming analytics that consume the tick topic and publish to the stats and signal topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from tickloom.ml.models import KernelModel
from tickloom.ml.scoring import score, score_by_model_id, with_model_as_of
from tickloom.operators import messages
from tickloom.operators.examples import with_features
from tickloom.operators.messages import RECORD_ID
from tickloom.operators.ticks import valid_ticks
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable
from tickloom.sources.topics import Topic
from tickloom.streaming.run import StreamRun
from tickloom.streaming.windows import ClosedWindows, Publisher, TickLog

MODEL_SIGNAL_SCHEMA = "symbol string, window_end timestamp, model_id bigint, margin double, prediction int"

# Returns the current time in epoch seconds, like `time.time`.
Clock = Callable[[], float]


def start_analytics(
    run: StreamRun,
    records: DataFrame,
    model: KernelModel,
    stats_topic: Topic,
    signals_topic: Topic,
    folder: Folder,
    clock: Clock | None = None,
) -> TickLog:
    """Publish stats and signals from one stream of tick records, quarantining invalid records.

    Windows use event time by default, so replays are deterministic. With a `clock`, they use
    processing time instead, and each message is timestamped when it is published.
    """
    publishers = [
        make_stats_publisher(stats_topic, clock),
        make_signal_publisher(signals_topic, model, clock),
    ]
    return start_windows(run, records, folder, publishers, clock)


def start_windows(
    run: StreamRun,
    records: DataFrame,
    folder: Folder,
    publishers: Sequence[Publisher],
    clock: Clock | None = None,
    delivery: int | None = None,
) -> TickLog:
    """Decode records once, routing valid ticks to a log shared by `publishers` and the rest to `tick_quarantine`.

    If `records` is a backlog chunk, `delivery` is its index and windows stay open until the log's `end_delivery` call.
    """

    def extract_ticks(df: DataFrame, arrival_time: Column) -> DataFrame:
        ticks = messages.get_accepted_ticks(df)
        return (
            ticks.withColumns({"sent_at": col("ts"), "ts": arrival_time})
            if clock
            else ticks
        )

    def process_batch(batch_df: DataFrame, commit: str) -> None:
        arrival_time = _message_time(clock, otherwise="ts")
        with cached(batch_df):
            quarantine.append_new(
                messages.get_rejected_records(batch_df), RECORD_ID, commit
            )
            tick_log.add(extract_ticks(batch_df, arrival_time), commit, delivery)

    validated_df = messages.validate_tick_records(records)
    quarantine = AppendTable(
        folder / "tick_quarantine", messages.get_rejected_records(validated_df).schema
    )
    schema = extract_ticks(validated_df, col("ts")).schema
    order_by = ["ts", "sent_at"] if clock else ["ts"]
    tick_log = TickLog(
        folder,
        schema,
        RECORD_ID,
        publishers,
        run.lateness,
        order_by,
        clocked=clock is not None,
    )
    run.start("windows", validated_df, process_batch)
    run.at_end_of_input(tick_log.close_all)
    return tick_log


def make_stats_publisher(topic: Topic, clock: Clock | None = None) -> Publisher:
    """Return a publisher that emits one message with the mean and variance per symbol and tumbling window."""

    def publish(closed_windows: ClosedWindows, commit: str) -> None:
        stats = closed_windows.tumbling_stats().withColumn(
            "stamp", _message_time(clock, otherwise="window_end")
        )
        topic.publish(messages.encode_stats(stats, "stamp"), commit)

    return publish


def make_signal_publisher(
    topic: Topic, model: KernelModel, clock: Clock | None = None, traced: bool = False
) -> Publisher:
    """Return a publisher that emits one message with statistics and a prediction per symbol and sliding window.

    With `traced`, each message also includes the margin and the ID of the model that made the prediction.
    """

    def publish(closed_windows: ClosedWindows, commit: str) -> None:
        signals = score(
            with_features(closed_windows.sliding_stats()), model
        ).withColumns(
            {
                "stamp": _message_time(clock, otherwise="window_end"),
                "model_id": lit(model.model_id).cast("bigint"),
            }
        )
        topic.publish(messages.encode_signals(signals, "stamp", traced), commit)

    return publish


def start_model_swap(
    run: StreamRun,
    tick_history: DataFrame,
    load_catalog: Callable[[], DataFrame],
    folder: Folder,
) -> AppendTable:
    """Score windows into `model_signals` with the model active at each window's end, reloading the catalog per batch."""
    table = AppendTable(folder / "model_signals", MODEL_SIGNAL_SCHEMA)

    def write_signals(closed_windows: ClosedWindows, commit: str) -> None:
        with cached(with_features(closed_windows.sliding_stats())) as windows:
            models = load_catalog()
            windows_with_model = with_model_as_of(windows, models, at="window_end")
            table.append(score_by_model_id(windows_with_model, models), commit)

    ticks = valid_ticks(tick_history)
    tick_log = TickLog(folder, ticks.schema, ["tick_id"], [write_signals], run.lateness)
    run.start("model_swap", ticks, tick_log.add)
    run.at_end_of_input(tick_log.close_all)
    return table


def _message_time(clock: Clock | None, otherwise: str) -> Column:
    return timestamp_seconds(lit(clock())) if clock else col(otherwise)
