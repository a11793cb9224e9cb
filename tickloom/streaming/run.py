"""Start, await and stop a group of streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import (
    OPERATOR_DEFAULTS,
    SHUFFLE_PARTITIONS_SETTING,
    apply_defaults,
    get_stream_partitions,
)
from tickloom.sources.folders import Folder

# Writes one micro-batch under a commit ID that is unique per batch and stable across replays.
BatchWriter = Callable[[DataFrame, str], None]

# Store state on executor disks rather than on the heap, unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@dataclass
class StreamRun:
    """One run of a streaming job. A later run with the same `checkpoints` resumes where it stopped.

    As a context manager, it awaits its queries on exit and stops them all if one fails.

    Attributes:
        checkpoints: the root folder for query checkpoints and state.
        lateness: allowed lateness in seconds for windows that are published once. Ticks that exceed it
            are stored separately. None keeps windows open until the input ends.
        memory: deduplication state TTL in seconds for pass-through streams, which never drop a row
            for being late. None retains state indefinitely.
        every: trigger interval for a long-running job, such as "5 seconds". None processes the
            available data and stops.
        final: whether the available data is the end of the input, so open windows are closed too.
    """

    checkpoints: Folder
    lateness: int | None = None
    memory: int | None = None
    every: str | None = None
    final: bool = False
    queries: list[StreamingQuery] = field(default_factory=list, init=False)
    _last_steps: list[Callable[[], None]] = field(default_factory=list, init=False)

    def __post_init__(self) -> None:
        if self.final and self.every:
            raise ValueError("a final run ends with its input and cannot keep running")
        apply_defaults(self.checkpoints.spark, OPERATOR_DEFAULTS)

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def at_end_of_input(self, callback: Callable[[], None]) -> None:
        """In a final run, register `callback` to run after the queries started so far terminate."""
        if self.final:
            self._last_steps.append(callback)

    def first_copies(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Deduplicate on `key_columns`, keeping the first row per key however late it arrives."""
        df = _deduplicate_within_batches(df, key_columns)
        if self.memory is None:
            return df.dropDuplicates(list(key_columns))
        return (
            df.withColumn("_seen_at", current_timestamp())
            .withWatermark("_seen_at", f"{self.memory} seconds")
            .dropDuplicatesWithinWatermark(list(key_columns))
            .drop("_seen_at")
        )

    def start(
        self, name: str, df: DataFrame, batch_writer: BatchWriter, mode: str = "append"
    ) -> None:
        """Start a query that passes each micro-batch of `df` to `batch_writer`."""
        sc = df.sparkSession.sparkContext
        checkpoint = self.checkpoints / name
        uncommitted_batch_ids = set((checkpoint / "offsets").names()) - set(
            (checkpoint / "commits").names()
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if str(batch_id) in uncommitted_batch_ids:
                # The writer may skip a replayed batch, but Spark only saves its state if it is evaluated.
                batch.write.format("noop").mode("append").save()
            batch_writer(
                batch, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        stream_writer = (
            df.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
        )
        with _use_state_defaults(df.sparkSession):
            self.queries.append(stream_writer.start(checkpointLocation=checkpoint.path))

    def settle(self) -> None:
        """Wait for the queries started so far to finish before starting a downstream stage.

        This is a no-op for long-running jobs, whose stages run concurrently.
        """
        if not self.every:
            self.wait()

    def catch_up(self) -> None:
        """Block until the running queries have processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Await all queries, then run the end-of-input callbacks. Raise as soon as a query fails."""
        while not all([query.awaitTermination(1) for query in self.queries]):
            pass
        while self._last_steps:
            self._last_steps.pop(0)()

    def stop(self) -> None:
        """Stop all queries and discard the end-of-input callbacks, since the input has not ended."""
        self._last_steps.clear()
        for query in self.queries:
            query.stop()


def _deduplicate_within_batches(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Spark's streaming deduplication has no map-side step, so it would send every duplicate of a hot
    key to the same task. Only `key_columns` are sent to Python; payloads stay in the JVM.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        indexed = pa.Table.from_struct_array(keys).append_column(
            "_row", [np.arange(len(keys))]
        )
        first_rows = indexed.group_by(key_columns, use_threads=False).aggregate(
            [("_row", "min")]
        )
        mask = np.zeros(len(keys), bool)
        mask[first_rows["_row_min"].to_numpy()] = True
        return pa.array(mask)

    return df.filter(is_first_occurrence.asNondeterministic()(struct(*key_columns)))


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults for stateful queries, which copy the session config on start."""
    with _START_LOCK:
        applied = apply_defaults(
            spark,
            {
                **STATE_DEFAULTS,
                SHUFFLE_PARTITIONS_SETTING: str(get_stream_partitions(spark)),
            },
        )
        try:
            yield
        finally:
            for key in applied:
                spark.conf.unset(key)
