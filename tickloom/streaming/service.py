"""The end-to-end service as four streaming stages, each reading the previous stage's output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.ml.models import KernelModel
from tickloom.operators.charts import unpivot_metrics
from tickloom.operators.messages import RECORD_ID, route_envelopes
from tickloom.operators.series import Series
from tickloom.sources.folders import Folder
from tickloom.sources.stored import KeyedTable
from tickloom.sources.topics import Topic, TopicNames, subscribe
from tickloom.streaming.analytics import start_analytics
from tickloom.streaming.run import StreamRun
from tickloom.streaming.transport import start_producer, start_relay
from tickloom.streaming.views import start_chart_series

_POINTS_BY_RECORD = Series(["symbol", "metric"], ["ts", *RECORD_ID])


def start_service(
    run: StreamRun,
    responses: DataFrame,
    read_commands: Callable[[], DataFrame],
    model: KernelModel,
    open_topic: Callable[[str], Topic],
    folder: Folder,
    topic_names: TopicNames = TopicNames(),
) -> KeyedTable:
    """Start the producer, analytics, relay and chart stages, and return the chart series table."""
    ticks_topic, stats_topic, signals_topic = topics = [
        open_topic(name) for name in topic_names
    ]
    start_producer(
        run, responses, read_commands, ticks_topic, folder / "quote_quarantine"
    )
    run.settle()
    start_analytics(
        run, ticks_topic.stream(), model, stats_topic, signals_topic, folder
    )
    run.settle()
    feed = start_relay(run, subscribe(topics), topic_names, folder / "feed")
    run.settle()
    points = unpivot_metrics(route_envelopes(feed.stream(), "envelope", topic_names))
    return start_chart_series(run, points.drop("point_time"), _POINTS_BY_RECORD, folder)
