"""Spark session configuration and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Micro-batch size limits for file sources (bytes) and brokers (records); excess input is deferred to
# the next batch. If unset, they default to these values times the number of shuffle partitions.
BATCH_BYTES_SETTING = "spark.tickloom.batchBytes"
BATCH_RECORDS_SETTING = "spark.tickloom.batchRecords"
_BATCH_LIMITS_PER_PARTITION = {
    BATCH_BYTES_SETTING: 32 * 2**20,
    BATCH_RECORDS_SETTING: 1_000_000,
}

# A checkpoint permanently fixes the number of state partitions, and only a few executors may be up
# when a stream starts. Use at least this many on a cluster, unless the session sets a value explicitly.
MIN_CLUSTER_PARTITIONS = 32

# Settings the operators depend on. Applied to any session that has not already set them.
OPERATOR_DEFAULTS = {
    # A JSON object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Additional settings for sessions created by this package.
APPLICATION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a Spark session for the jobs. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged_settings = {**OPERATOR_DEFAULTS, **APPLICATION_SETTINGS, **(settings or {})}
    return builder.config(map=merged_settings).getOrCreate()


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to the config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_stream_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a new stream: the session's setting, or else one per core."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    default_partitions = max(
        sc.defaultParallelism, 1 if is_local else MIN_CLUSTER_PARTITIONS
    )
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING, str(default_partitions)))


def get_batch_limit(spark: SparkSession, setting: str) -> str:
    """Return the effective value of `BATCH_BYTES_SETTING` or `BATCH_RECORDS_SETTING` for this session."""
    return spark.conf.get(
        setting,
        str(_BATCH_LIMITS_PER_PARTITION[setting] * get_stream_partitions(spark)),
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the path shared by all executors, as configured by `spark.checkpoint.dir`."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = Folder(spark, get_shared_root(spark)) / f"tickloom-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder for a job's tables, topics and checkpoints, defaulting to a new scratch folder."""
    return Folder(spark, path) if path else create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed once and survive executor loss."""
    path = (create_scratch_folder(rows.sparkSession) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` while several outputs are written. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
