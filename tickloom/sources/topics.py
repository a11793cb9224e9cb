"""Message topics, backed by files or by a Kafka broker.

Both backends share the same record schema, so every streaming job runs on either.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.session import BATCH_RECORDS_SETTING, get_batch_limit
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable

RECORD_SCHEMA = (
    "key string, partition_no bigint, msg_offset bigint, ts timestamp, payload string"
)


@dataclass(frozen=True)
class TopicNames:
    """Names of the three topics that connect the producer, the analytics job and the dashboard."""

    ticks: str = "ticks"
    stats: str = "stats"
    signals: str = "signals"

    def __post_init__(self) -> None:
        if len({_validate_name(name) for name in self}) < 3:
            raise ValueError(
                "the tick, stats and signal topics need three different names"
            )

    def __iter__(self):
        return iter((self.ticks, self.stats, self.signals))


class Topic(Protocol):
    """A named log of records that conform to `RECORD_SCHEMA`."""

    name: str

    def publish(self, records: DataFrame, commit: str | None = None) -> None: ...

    def read(self) -> DataFrame: ...

    def stream(self) -> DataFrame: ...


class FileTopic:
    """A topic stored in the directory `location/name`. Publishing is exactly-once per commit name.

    There is no broker to assign offsets, so records keep their producer-assigned sequence numbers.
    """

    def __init__(self, location: Folder, name: str):
        self.name = _validate_name(name)
        self._table = AppendTable(location / name, RECORD_SCHEMA)

    def publish(self, records: DataFrame, commit: str | None = None) -> None:
        self._table.append(ensure_key_column(records), commit)

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self) -> DataFrame:
        return self._table.stream()


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster; requires Spark's Kafka connector. Publishing is at-least-once.

    The broker assigns partitions, offsets and record timestamps.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, commit: str | None = None) -> None:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(records).write.format("kafka").options(**options).save()

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": get_batch_limit(self.spark, BATCH_RECORDS_SETTING),
            **self.read_options,
        }
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the schema that the Kafka sink expects."""
    return ensure_key_column(records).select("key", col("payload").alias("value"))


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to `RECORD_SCHEMA`."""
    return messages.select(
        col("key").cast("string"),
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("ts"),
        col("value").cast("string").alias("payload"),
    )


def ensure_key_column(records: DataFrame) -> DataFrame:
    """Add a null `key` column if the producer did not supply one."""
    if "key" in records.columns:
        return records
    return records.withColumn("key", lit(None).cast("string"))


def subscribe(topics: Iterable[Topic]) -> DataFrame:
    """Union several topics into one stream, with each record's topic name in `topic`."""
    streams = (topic.stream().withColumn("topic", lit(topic.name)) for topic in topics)
    return reduce(DataFrame.unionByName, streams)


def _validate_name(name: str) -> str:
    if not name or not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(f"not a topic name: {name!r}")
    return name
