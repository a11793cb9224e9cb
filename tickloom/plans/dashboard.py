"""Jobs that transform the envelope feed into dashboard datasets.

`topics` holds the feed's topic names for ticks, stats and signals.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.ml.models import load_latest_model, read_catalog
from tickloom.operators import charts
from tickloom.operators.messages import MESSAGE_FIELDS, route_envelopes
from tickloom.operators.watchlist import get_active_watchlist
from tickloom.session import cached, resolve_output_folder
from tickloom.sources.stored import save
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FileTopic, TopicNames, subscribe, ensure_key_column
from tickloom.streaming.analytics import start_analytics
from tickloom.streaming.live_charts import LiveCharts
from tickloom.streaming.run import StreamRun
from tickloom.streaming.scoreboard import FeedScores
from tickloom.streaming.service import start_service
from tickloom.streaming.transport import start_relay
from tickloom.streaming.views import start_chart_series

_POINT_COLUMNS = ("symbol", "metric", "point_no", "envelope_id", "point_time", "value")


def route_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Parse the multi-topic feed into one typed table per topic, and return their union."""
    output_path = resolve_output_folder(spark, out_dir)
    with cached(_read_messages(spark, data_dir, topics)) as messages:
        tables = []
        for topic, fields in MESSAGE_FIELDS.items():
            columns = ["envelope_id", "received_at", *fields]
            table = save(
                messages.filter(col("topic") == topic).select(columns),
                output_path / topic,
            )
            tables.append(table.withColumn("topic", lit(topic)))
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return combined.select(messages.columns)


def metric_series(
    spark: SparkSession, data_dir: str, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Unpivot the feed into the dashboard's six series per symbol."""
    points = charts.unpivot_metrics(_read_messages(spark, data_dir, topics))
    return points.select(
        "envelope_id", "metric", "symbol", "received_at", "point_time", "value"
    )


def select_metric(
    spark: SparkSession,
    data_dir: str,
    metric: str = "window_average",
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Return the `metric` series for all symbols, in time order and with formatted time labels."""
    points = charts.select_metric(_read_messages(spark, data_dir, topics), metric)
    return points.select(
        "symbol", "point_no", "envelope_id", "point_time", "time_label", "value"
    )


def latest_points(
    spark: SparkSession, data_dir: str, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Return the latest 100 points of each series by event time, regardless of arrival time."""
    return charts.get_latest_points(metric_series(spark, data_dir, topics)).select(
        *_POINT_COLUMNS
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Return one row per watched symbol with the latest value of each of its six series."""
    watchlist = get_active_watchlist(Tables(spark, data_dir).read("watch_commands"))
    return charts.build_snapshot(_read_messages(spark, data_dir, topics), watchlist)


def aligned_series(
    spark: SparkSession, data_dir: str, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Join each price to the latest dashboard statistics as of its arrival time."""
    return charts.align_with_prices(_read_messages(spark, data_dir, topics))


def dashboard_score_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Save the fraction of each symbol's predictions that were true positives for a price rise."""
    scores = charts.compute_prediction_score(_read_messages(spark, data_dir, topics))
    return save(scores, resolve_output_folder(spark, out_dir) / "scores")


def dashboard_series_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Maintain the last 100 points of each watched symbol's series from the envelope stream."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    with StreamRun(output_path / "checkpoints") as run:
        table = start_chart_series(
            run,
            _stream_points(tables, topics),
            charts.POINTS_BY_ARRIVAL,
            output_path,
            watched=lambda: get_active_watchlist(tables.read("watch_commands")),
        )
    return charts.with_time_labels(table.read().select(*_POINT_COLUMNS))


def live_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: TopicNames = TopicNames(),
    deliveries: int = 3,
) -> DataFrame:
    """Maintain chart series as symbols are added and removed, and return both active and deleted series.

    Landed envelopes and commands are processed together in `deliveries` batches, in time order.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    live_charts = LiveCharts(output_path)
    with StreamRun(output_path / "checkpoints") as run:
        live_charts.start(
            run,
            _stream_points(tables, topics),
            tables.stream("watch_commands", at_once=True),
            deliveries,
        )
    return live_charts.read()


def stream_latest_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Incrementally maintain the result of the `latest_points` job from the envelope stream."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    with StreamRun(output_path / "checkpoints") as run:
        table = start_chart_series(
            run, _stream_points(tables, topics), charts.POINTS_BY_TIME, output_path
        )
    return table.read().select(*_POINT_COLUMNS)


def quotes_to_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    topics: TopicNames = TopicNames(),
) -> DataFrame:
    """Run the end-to-end pipeline from quotes through producer, analytics and relay to chart series."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    with StreamRun(output_path / "checkpoints", final=final) as run:
        series = start_service(
            run,
            tables.stream("quote_responses"),
            lambda: tables.read("watch_commands"),
            load_latest_model(read_catalog(tables)),
            partial(FileTopic, output_path / "topics"),
            output_path,
            topics,
        )
    return series.read().select(
        "symbol", "metric", "point_no", "ts", "value", "prediction"
    )


def service_score_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    topics: TopicNames = TopicNames("px", "px-stats", "px-signals"),
) -> DataFrame:
    """Run ticks through analytics and relay, then score the service's predictions in the relayed feed."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    model = load_latest_model(read_catalog(tables))
    records = tables.stream("tick_records")
    output_topics = [
        FileTopic(output_path / "topics", name)
        for name in (topics.stats, topics.signals)
    ]
    scores = FeedScores(output_path)
    with StreamRun(output_path / "checkpoints", final=final) as run:
        start_analytics(run, records, model, *output_topics, output_path)
        run.settle()
        ticks = ensure_key_column(records).withColumn("topic", lit(topics.ticks))
        feed = start_relay(
            run,
            subscribe(output_topics).unionByName(ticks),
            topics,
            output_path / "feed",
        )
        run.settle()
        scores.start(run, route_envelopes(feed.stream(), "envelope", topics))
    return scores.read()


def _read_messages(spark: SparkSession, data_dir: str, topics: TopicNames) -> DataFrame:
    return route_envelopes(
        Tables(spark, data_dir).read("feed_envelopes"), topics=topics
    )


def _stream_points(tables: Tables, topics: TopicNames) -> DataFrame:
    return charts.unpivot_metrics(
        route_envelopes(tables.stream("feed_envelopes"), topics=topics)
    ).drop("prediction")
