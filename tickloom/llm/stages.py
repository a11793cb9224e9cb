"""Run corpus pipeline stages with checkpoints so that a new application can resume after a failure."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tickloom.llm.queries import read
from tickloom.sources.folders import Folder

# A stage takes the Spark session, the previous stage's output documents, and the input table directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    name: str
    path: str
    rows: DataFrame


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
    side_tables: Sequence[str] = (),
) -> list[StageResult]:
    """Apply the named `stages` to `documents` in order, checkpointing each result as Parquet under `out_dir`.

    A stage is skipped if a checkpoint exists for the same `documents` and `side_tables` files and the same
    stage names up to that point. Each result is written to a staging directory and renamed on completion,
    so partial output is never read. Nothing is deleted or overwritten.
    """
    docs_df = read(spark, data_dir, "documents")
    results = []
    lineage = [
        _table_fingerprint(read(spark, data_dir, table))
        for table in ("documents", *side_tables)
    ]
    root = Folder(spark, str(out_dir))
    for number, (name, stage) in enumerate(stages, 1):
        lineage.append(name)
        checkpoint_dir = (
            root
            / f"{number}-{name}-{hashlib.sha256(repr(lineage).encode()).hexdigest()[:16]}"
        )
        if not checkpoint_dir.exists():
            staging_dir = root / f"_draft-{uuid.uuid4().hex}"
            stage(spark, docs_df, data_dir).write.parquet(staging_dir.path)
            staging_dir.rename(checkpoint_dir)
        docs_df = spark.read.parquet(checkpoint_dir.path)
        results.append(StageResult(name, checkpoint_dir.path, docs_df))
    return results


def _table_fingerprint(df: DataFrame) -> str:
    """Return a digest of the path, size and modification time of every file that contains rows of `df`."""
    metadata = df.metadataColumn("_metadata")
    digest = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return str(
        df.select(digest.alias("digest")).distinct().agg(bit_xor("digest")).first()[0]
    )
