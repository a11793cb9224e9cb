"""Jobs that ingest and publish ticks and audit them for data loss."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tickloom.defaults import RETENTION_CUTOFF
from tickloom.operators import audits, messages
from tickloom.operators.ticks import clean_ticks, valid_ticks
from tickloom.session import cached, resolve_output_folder
from tickloom.sources.stored import save
from tickloom.sources.tables import Tables
from tickloom.sources.tiered import TieredArchive
from tickloom.sources.topics import FileTopic, TopicNames
from tickloom.streaming.replay import plan_chunks
from tickloom.streaming.run import StreamRun
from tickloom.streaming.transport import (
    TickArchive,
    start_producer,
    start_relay,
    start_retry_deduplication,
)


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw tick topic into typed, deduplicated ticks."""
    return messages.decode_ticks(
        Tables(spark, data_dir).read("tick_records")
    ).distinct()


def quarantine_ticks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save valid and rejected tick records to separate tables, and return the rejected records."""
    output_path = resolve_output_folder(spark, out_dir)
    with cached(
        messages.validate_tick_records(Tables(spark, data_dir).read("tick_records"))
    ) as validated_records:
        save(
            messages.get_accepted_ticks(validated_records).distinct(),
            output_path / "valid_ticks",
        )
        return save(
            messages.get_rejected_records(validated_records).distinct(),
            output_path / "rejected_records",
        )


def quote_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save valid quotes as full-precision ticks, quarantine the rest and return each response's status."""
    output_path = resolve_output_folder(spark, out_dir)
    with cached(
        messages.validate_quotes(Tables(spark, data_dir).read("quote_responses"))
    ) as validated_quotes:
        ticks = save(
            messages.quotes_to_ticks(validated_quotes).distinct(),
            output_path / "quoted_ticks",
        )
        rejected_quotes = save(
            messages.get_rejected_quotes(validated_quotes).distinct(),
            output_path / "rejected_quotes",
        )
    accepted_statuses = ticks.withColumnRenamed("tick_id", "fetch_id").withColumn(
        "status", lit("ok")
    )
    rejected_statuses = rejected_quotes.drop("body").withColumnRenamed(
        "reason", "status"
    )
    return accepted_statuses.unionByName(rejected_statuses, allowMissingColumns=True)


def quote_producer_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tick_topic: str = "ticks",
) -> DataFrame:
    """Stream quotes for watched symbols to the tick topic, and return the topic's records."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    topic = FileTopic(output_path / "topics", tick_topic)
    with StreamRun(output_path / "checkpoints") as run:
        start_producer(
            run,
            tables.stream("quote_responses"),
            lambda: tables.read("watch_commands"),
            topic,
            output_path / "quote_quarantine",
        )
    return _read_published_ticks(topic, "fetch_id")


def tick_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tick_topic: str = "ticks",
) -> DataFrame:
    """Publish archived ticks that are not yet on the tick topic, and return the topic's records."""
    topic = FileTopic(resolve_output_folder(spark, out_dir) / "topics", tick_topic)
    ticks = clean_ticks(Tables(spark, data_dir).read("tick_history"))
    unpublished_ticks = ticks.join(
        _read_published_ticks(topic, "tick_id"), "tick_id", "anti"
    )
    topic.publish(messages.encode_ticks(unpublished_ticks))
    return _read_published_ticks(topic, "tick_id")


def tick_archive_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Append the tick topic to the archive in incremental runs, and summarise the archive.

    Each of the `runs` streams a separate offset range with its own checkpoint, so a later call with
    the same `out_dir` loads only new records.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    archive = TickArchive(output_path / "tick_archive")
    with StreamRun(output_path / "checkpoints") as run:
        archive.start_import(run, tables.stream("tick_history"))
    chunks = plan_chunks(
        output_path / "checkpoints",
        tables.read("tick_records"),
        col("msg_offset"),
        runs,
    )
    for checkpoint_dir, chunk_filter in chunks.items():
        with StreamRun(checkpoint_dir) as run:
            archive.start_load(
                run,
                tables.stream("tick_records").filter(chunk_filter),
                output_path / "tick_quarantine",
            )
    return archive.summary()


def tick_archive_retention_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = RETENTION_CUTOFF,
    loads: int = 2,
) -> DataFrame:
    """Apply retention to the archive in `out_dir`, replacing ticks dated before `cutoff` with minute aggregates.

    New ticks are appended in `loads` chunks, in arrival order, with archive maintenance after each.
    Returns the resulting archive's statistics per symbol and minute.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    archive = TieredArchive(output_path / "tiered_archive")
    cutoff_date = datetime.date.fromisoformat(cutoff)
    chunks = plan_chunks(
        output_path / "checkpoints",
        tables.read("tick_history"),
        unix_micros("received_at"),
        loads,
    )
    for checkpoint_dir, chunk_filter in chunks.items():
        with StreamRun(checkpoint_dir) as run:
            ticks = valid_ticks(tables.stream("tick_history").filter(chunk_filter))
            run.start("load", run.first_copies(ticks, ["tick_id"]), archive.add)
        archive.upkeep(cutoff_date)
    return archive.minutes()


def stream_retry_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ticks to a clean topic, deduplicating producer retries, and return that topic's records."""
    output_path = resolve_output_folder(spark, out_dir)
    topic = FileTopic(output_path / "topics", "clean-ticks")
    with StreamRun(output_path / "checkpoints") as run:
        start_retry_deduplication(
            run, Tables(spark, data_dir).stream("tick_records"), topic
        )
    return topic.read().select("ts", "payload", *messages.RECORD_ID)


def topic_relay_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tick_topic: str = "ticks",
    stats_topic: str = "stats",
    signal_topic: str = "signals",
) -> DataFrame:
    """Stream the tick, stats and signal topics into one feed of JSON envelopes, and return the feed."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir)
    topics = TopicNames(tick_topic, stats_topic, signal_topic)
    records = _union_topics(
        tables.stream("tick_records"), tables.stream("result_records"), tick_topic
    )
    with StreamRun(output_path / "checkpoints") as run:
        feed = start_relay(run, records, topics, output_path / "feed")
    return feed.read()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's next offset and its missing, duplicate and out-of-order record counts."""
    tables = Tables(spark, data_dir)
    records = _union_topics(
        tables.read("tick_records"), tables.read("result_records"), "ticks"
    )
    return audits.audit_offsets(records)


def quote_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's outages (consecutive failed polls) and their recovery times."""
    return audits.find_quote_outages(Tables(spark, data_dir).read("quote_responses"))


def _union_topics(
    tick_records: DataFrame, result_records: DataFrame, tick_topic: str
) -> DataFrame:
    non_tick_records = result_records.filter(col("topic") != tick_topic)
    return tick_records.withColumn("topic", lit(tick_topic)).unionByName(
        non_tick_records
    )


def _read_published_ticks(topic: FileTopic, number: str) -> DataFrame:
    return topic.read().select(
        col("msg_offset").alias(number), col("key").alias("symbol"), "ts", "payload"
    )
