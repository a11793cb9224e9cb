"""Input tables in the landing zone and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.session import (
    BATCH_BYTES_SETTING,
    OPERATOR_DEFAULTS,
    apply_defaults,
    get_batch_limit,
)
from tickloom.sources.folders import Folder

SCHEMAS = {
    "watch_commands": "command_id bigint, symbol string, ts timestamp, op string",
    "quote_responses": "fetch_id bigint, symbol string, ts timestamp, body string",
    "tick_records": "msg_offset bigint, partition_no bigint, ts timestamp, payload string",
    "result_records": (
        "msg_offset bigint, partition_no bigint, topic string, ts timestamp, payload string"
    ),
    "feed_envelopes": "envelope_id bigint, received_at timestamp, message string",
    "tick_history": (
        "tick_id bigint, symbol string, ts timestamp, price double, received_at timestamp"
    ),
    "prediction_log": (
        "prediction_id bigint, symbol string, window_end timestamp, prediction string"
    ),
    "bar_responses": (
        "response_id bigint, symbol string, request_date int, fetched_at timestamp, body string"
    ),
    "minute_bars": (
        "bar_id bigint, symbol string, trade_date date, ts timestamp, average double, volume bigint"
    ),
    "svm_models": (
        "model_id bigint, model_name string, saved_at timestamp, gamma double, intercept double"
    ),
    "support_vectors": (
        "vector_id bigint, model_id bigint, weight double,"
        " z_mean double, z_variance double, z_trend double"
    ),
}


class Tables:
    """Reader for the input tables in `data_dir`, each a Parquet file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_defaults(spark, OPERATOR_DEFAULTS)
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str, at_once: bool = False) -> DataFrame:
        """Stream the table's declared columns from existing and newly arriving files.

        A backlog is split into micro-batches of bounded size. With `at_once`, it is all read in the first
        micro-batch, which keeps a small command table from lagging behind the rows it applies to.

        A partitioned table needs at least one file before the stream starts, when Spark infers its partitioning.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if not at_once:
            reader = reader.option(
                "maxBytesPerTrigger", get_batch_limit(self.spark, BATCH_BYTES_SETTING)
            )
        # The file stream source rejects a literal path to a single file but accepts a glob. A directory
        # needs its literal path: with a glob, micro-batches lose their partition column values.
        table = Folder(self.spark, self.data_dir) / f"{name}.parquet"
        path = (
            table.path
            if table.is_directory()
            else f"{self.data_dir}/{{{name}.parquet}}"
        )
        return reader.parquet(path).select(StructType.fromDDL(SCHEMAS[name]).names)
