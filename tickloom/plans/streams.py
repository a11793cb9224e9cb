"""Streaming analytics jobs that process all available landed data without dropping late rows.

Jobs that publish each window once accept `final`. Set it to False while more input is expected: the
windows then stay open until a final run on the same `out_dir`. A tick that arrives after one of its
windows was published can no longer update that message, and is written to `late_ticks`.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_seconds, unix_seconds

from tickloom.defaults import SLIDE_SECONDS, STATS_SECONDS, WINDOW_SECONDS
from tickloom.functions import times
from tickloom.ml.models import load_latest_model, read_catalog
from tickloom.ml.scoring import score
from tickloom.operators import messages, reconcile
from tickloom.operators.examples import with_features
from tickloom.operators.series import Series
from tickloom.operators.stats import sliding_stats, tumbling_stats
from tickloom.session import materialize, resolve_output_folder
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FileTopic, KafkaTopic, Topic, TopicNames
from tickloom.streaming import analytics, views
from tickloom.streaming.gaps import FeedGaps
from tickloom.streaming.replay import (
    with_arrival_time,
    plan_chunks,
    make_chunked_writer,
)
from tickloom.streaming.run import StreamRun
from tickloom.streaming.scoreboard import Scoreboard

_STATS_COLUMNS = ("symbol", "window_end", "average", "variance")
_SIGNAL_COLUMNS = (*_STATS_COLUMNS, "trend", "prediction")
_TICKS_BY_RECORD = Series(["symbol"], ["ts", *messages.RECORD_ID], messages.RECORD_ID)


def stats_stream_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, final: bool = True
) -> DataFrame:
    """Publish each symbol's mean and variance over 5-second tumbling windows of raw tick records."""
    records = Tables(spark, data_dir).stream("tick_records")
    out = resolve_output_folder(spark, out_dir)
    topic = FileTopic(out / "topics", "stats")
    with StreamRun(out / "checkpoints", final=final) as run:
        analytics.start_windows(
            run, records, out, [analytics.make_stats_publisher(topic)]
        )
    return _read_published_results(topic).select(*_STATS_COLUMNS)


def signal_stream_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, final: bool = True
) -> DataFrame:
    """Publish each symbol's signal from raw tick records, using a 30-second window with a 10-second slide."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    model = load_latest_model(read_catalog(tables))
    topic = FileTopic(out / "topics", "signals")
    with StreamRun(out / "checkpoints", final=final) as run:
        analytics.start_windows(
            run,
            tables.stream("tick_records"),
            out,
            [analytics.make_signal_publisher(topic, model)],
        )
    return _read_published_results(topic).select(*_SIGNAL_COLUMNS)


def tick_stream_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tick_topic: str = "ticks",
    stats_topic: str = "stats",
    signal_topic: str = "signals",
    runs: int = 2,
    final: bool = True,
) -> DataFrame:
    """Publish to the stats and signal topics from one tick topic, restarting between offset ranges.

    The tick topic is the union of the landed records and any records a producer has published to that topic
    in `out_dir`. The application is started `runs` times, and each run reads the next offset range.
    """
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    topic_names = TopicNames(tick_topic, stats_topic, signal_topic)
    ticks, stats, signals = (FileTopic(out / "topics", name) for name in topic_names)
    model = load_latest_model(read_catalog(tables))
    records = tables.stream("tick_records").unionByName(ticks.stream().drop("key"))
    chunks = plan_chunks(
        out / "checkpoints", tables.read("tick_records"), col("msg_offset"), runs
    )
    for run_number, (checkpoints, chunk_filter) in enumerate(chunks.items(), 1):
        with StreamRun(checkpoints, final=final and run_number == len(chunks)) as run:
            analytics.start_analytics(
                run, records.filter(chunk_filter), model, stats, signals, out
            )
    return _read_published_results(stats, signals).select("topic", *_SIGNAL_COLUMNS)


def live_broker_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brokers: str | None = None,
    deliveries: int = 3,
    pause: int = STATS_SECONDS,
    *,
    clock: analytics.Clock | None = None,
) -> DataFrame:
    """Send landed records to the application, which windows by arrival time and timestamps results on send.

    By default this is a replay on file-backed topics: arrival times come from the table (see
    `with_arrival_time`), and a result's send time is the end of its window.

    With Kafka `brokers` or a `clock`, unsent records go to the running application in `deliveries` chunks
    per micro-batch, in offset order and `pause` seconds apart. Windows and message timestamps then follow that
    clock or the wall clock, so they vary between runs. Do not mix the two modes in the same `out_dir`.
    """
    tables, out = Tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    ticks, stats, signals = (
        KafkaTopic(spark, brokers, name) if brokers else FileTopic(out / "topics", name)
        for name in TopicNames()
    )
    model, checkpoints = load_latest_model(read_catalog(tables)), out / "checkpoints"
    next_publish_time = time.monotonic()

    def publish_chunk(records: DataFrame, commit_id: str) -> None:
        nonlocal next_publish_time
        time.sleep(max(0, next_publish_time - time.monotonic()))
        ticks.publish(records, commit_id)
        next_publish_time = time.monotonic() + pause
        analytics_run.catch_up()

    if brokers or clock:
        with StreamRun(checkpoints, lateness=0, every="0 seconds") as analytics_run:
            log = analytics.start_analytics(
                analytics_run,
                ticks.stream(),
                model,
                stats,
                signals,
                out,
                clock or time.time,
            )
            with StreamRun(checkpoints) as producer_run:
                chunked_writer = make_chunked_writer(
                    publish_chunk, checkpoints / "sent", col("msg_offset"), deliveries
                )
                producer_run.start(
                    "sender", tables.stream("tick_records"), chunked_writer
                )
            analytics_run.catch_up()
            analytics_run.stop()
        log.close_all()
    else:
        ticks.publish(_get_unsent_records(tables.read("tick_records"), ticks.read()))
        with StreamRun(checkpoints, final=True) as analytics_run:
            analytics.start_analytics(
                analytics_run, ticks.stream(), model, stats, signals, out
            )
    published = _read_published_results(stats, signals).withColumnRenamed(
        "window_end", "sent_at"
    )
    return published.select(
        "topic",
        "symbol",
        col("ts").alias("window_end"),
        "sent_at",
        *_SIGNAL_COLUMNS[2:],
    )


def result_topic_repair_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute stats and signals from the tick topic and backfill any missing from the result topics.

    Returns the repair outcome for every symbol and window that was expected or found.
    """
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    model = load_latest_model(read_catalog(tables))
    topics = [FileTopic(out / "topics", name) for name in reconcile.WINDOW_STEPS]
    with StreamRun(out / "checkpoints") as run:
        for topic in topics:
            existing = tables.stream("result_records").filter(
                col("topic") == topic.name
            )
            run.start(
                topic.name,
                run.first_copies(existing, messages.RECORD_ID),
                topic.publish,
            )

    ticks = materialize(messages.decode_ticks(tables.read("tick_records")).distinct())
    signals = score(with_features(sliding_stats(ticks, series=_TICKS_BY_RECORD)), model)
    expected_by_topic = {
        "stats": messages.encode_stats(tumbling_stats(ticks)),
        "signals": messages.encode_signals(signals),
    }
    reports = []
    for topic in topics:
        expected = materialize(expected_by_topic[topic.name])
        step = reconcile.WINDOW_STEPS[topic.name]
        topic.publish(reconcile.find_missing_records(expected, topic.read(), step))
        report = reconcile.build_repair_report(expected, topic.read(), step)
        reports.append(report.select(lit(topic.name).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, reports)


def stream_model_swap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, final: bool = True
) -> DataFrame:
    """Score the signal stream with the model that was active at the end of each window."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    with StreamRun(out / "checkpoints", final=final) as run:
        table = analytics.start_model_swap(
            run, tables.stream("tick_history"), lambda: read_catalog(tables), out
        )
    return table.read()


def stream_late_tick_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute 5-second stats with 10 seconds of allowed lateness; count and quarantine later ticks."""
    out = resolve_output_folder(spark, out_dir)
    with StreamRun(out / "checkpoints") as run:
        table = views.start_on_time_stats(
            run, Tables(spark, data_dir).stream("tick_history"), out
        )
    return table.read()


def stream_stats_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each symbol's daily statistics and last price as ticks arrive, including late ticks."""
    out = resolve_output_folder(spark, out_dir)
    with StreamRun(out / "checkpoints") as run:
        table = views.start_daily_stats(
            run, Tables(spark, data_dir).stream("tick_history"), out
        )
    return table.read()


def stream_last_30_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's mean, variance and trend over its last 30 ticks, the window used in training."""
    out = resolve_output_folder(spark, out_dir)
    with StreamRun(out / "checkpoints") as run:
        table = views.start_tick_frames(
            run, Tables(spark, data_dir).stream("tick_history"), out
        )
    return table.read().drop("ticks")


def stream_watched_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute 5-second stats for watched symbols only, accounting for watchlist changes mid-stream."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    with StreamRun(out / "checkpoints") as run:
        table = views.start_watched_stats(
            run,
            tables.stream("tick_history"),
            tables.stream("watch_commands", at_once=True),
            out,
        )
    return table.read()


def stream_hit_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a daily hit rate per symbol, evaluating each prediction once its tenth subsequent tick arrives."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    scoreboard = Scoreboard(out)
    with StreamRun(out / "checkpoints") as run:
        scoreboard.start(
            run, tables.stream("prediction_log"), tables.stream("tick_history")
        )
    return scoreboard.read()


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the gaps in each symbol's feed that are longer than a signal window."""
    out = resolve_output_folder(spark, out_dir)
    gaps = FeedGaps(out)
    with StreamRun(out / "checkpoints") as run:
        gaps.start(run, Tables(spark, data_dir).stream("tick_history"))
    return gaps.read()


def _get_unsent_records(landed: DataFrame, sent: DataFrame) -> DataFrame:
    """Return unsent records with their arrival times, clamped to fall after windows closed by earlier runs."""
    closed_until = times.add_seconds(
        times.period_start(F.max("ts"), SLIDE_SECONDS), WINDOW_SECONDS
    )
    min_arrival_ts = timestamp_seconds(
        lit(sent.agg(unix_seconds(closed_until)).first()[0]).cast("bigint")
    )
    unsent = with_arrival_time(landed).join(sent, list(messages.RECORD_ID), "anti")
    return unsent.withColumn("ts", greatest("ts", min_arrival_ts))


def _read_published_results(*topics: Topic) -> DataFrame:
    decoded = (
        messages.decode_results(topic.read()).withColumn("topic", lit(topic.name))
        for topic in topics
    )
    return reduce(DataFrame.unionByName, decoded)
