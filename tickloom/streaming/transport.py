"""Message transport streams: the producer, the relay, retry deduplication and the archiver."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, unhex

from tickloom.functions.times import utc_date
from tickloom.operators import messages
from tickloom.operators.messages import RECORD_ID
from tickloom.operators.ticks import valid_ticks
from tickloom.operators.watchlist import filter_subscribed
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable
from tickloom.sources.topics import Topic, TopicNames, ensure_key_column
from tickloom.streaming.run import StreamRun

# An archived tick is identified by its original `tick_id`, or by its record's partition and offset.
ARCHIVE_SCHEMA = (
    "tick_id bigint, partition_no bigint, msg_offset bigint,"
    " symbol string, ts timestamp, price double, trade_date date"
)


def start_producer(
    run: StreamRun,
    responses: DataFrame,
    read_commands: Callable[[], DataFrame],
    topic: Topic,
    quarantine_folder: Folder,
    integer_prices: bool = True,
) -> AppendTable:
    """Publish a tick for each quote of a symbol subscribed at that time, and return the quarantine table.

    `read_commands` reloads the command log for every batch, so watchlist changes need no restart.
    """
    validated = run.first_copies(messages.validate_quotes(responses), ["fetch_id"])
    quarantine_table = AppendTable(
        quarantine_folder, messages.get_rejected_quotes(validated).schema
    )

    def publish_batch(batch: DataFrame, commit: str) -> None:
        with cached(batch):
            quarantine_table.append(messages.get_rejected_quotes(batch), commit)
            ticks = filter_subscribed(messages.quotes_to_ticks(batch), read_commands())
            topic.publish(messages.encode_ticks(ticks, integer_prices), commit)

    run.start("producer", validated, publish_batch)
    return quarantine_table


def start_relay(
    run: StreamRun, records: DataFrame, topic_names: TopicNames, feed_folder: Folder
) -> AppendTable:
    """Deduplicate the three topics' records, wrap them in envelopes and append them to the dashboard feed."""
    subscribed = ensure_key_column(records).filter(col("topic").isin(*topic_names))
    envelopes = messages.wrap_envelopes(
        run.first_copies(subscribed, ["topic", "key", *RECORD_ID])
    )
    table = AppendTable(feed_folder, envelopes.schema)
    run.start("relay", envelopes, table.append)
    return table


def start_retry_deduplication(run: StreamRun, records: DataFrame, topic: Topic) -> None:
    """Copy records to `topic`, deduplicating retries by timestamp and payload."""
    # Store a digest per message so that state size does not depend on payload length.
    digest = unhex(sha2("payload", 256))
    hashed = records.filter(col("payload").isNotNull()).withColumn("digest", digest)
    run.start("retry_filter", run.first_copies(hashed, ["ts", "digest"]), topic.publish)


class TickArchive:
    """A date-partitioned archive of individual ticks, loaded incrementally from the tick topic."""

    def __init__(self, folder: Folder):
        self._table = AppendTable(folder, ARCHIVE_SCHEMA, partition_by=["trade_date"])

    def start_import(self, run: StreamRun, history: DataFrame) -> None:
        """Backfill valid ticks from an earlier archive, skipping those already imported."""
        run.start(
            "import",
            valid_ticks(history),
            lambda ticks, commit: self._add(ticks, ["tick_id"], commit),
        )

    def start_load(
        self, run: StreamRun, records: DataFrame, quarantine_folder: Folder
    ) -> AppendTable:
        """Archive valid ticks from records that are not yet loaded, and return the quarantine table."""
        validated = messages.validate_tick_records(records)
        quarantine_table = AppendTable(
            quarantine_folder, messages.get_rejected_records(validated).schema
        )

        def load_batch(batch: DataFrame, commit: str) -> None:
            with cached(batch):
                quarantine_table.append_new(
                    messages.get_rejected_records(batch), RECORD_ID, commit
                )
                self._add(messages.get_accepted_ticks(batch), RECORD_ID, commit)

        run.start("archive", validated, load_batch)
        return quarantine_table

    def summary(self) -> DataFrame:
        """Return total and topic-loaded tick counts, and time and price ranges, per symbol and day."""
        return (
            self._table.read()
            .groupBy("symbol", "trade_date")
            .agg(
                count("*").alias("n"),
                count("msg_offset").alias("loaded"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.min("price").alias("low_price"),
                F.max("price").alias("high_price"),
            )
        )

    def _add(self, ticks: DataFrame, key_columns: Sequence[str], commit: str) -> None:
        null_ids = {
            name: lit(None).cast("bigint")
            for name in ("tick_id", *RECORD_ID)
            if name not in key_columns
        }
        self._table.append_new(
            ticks.withColumns({**null_ids, "trade_date": utc_date("ts")}),
            key_columns,
            commit,
        )
