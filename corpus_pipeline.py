"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input data directory. All stages
except the last preserve the input schema, and every stage handles empty input.

When run as a script, it checkpoints each stage's output and resumes after the last completed stage:

    spark-submit corpus_pipeline.py --data-dir /data --out-dir /out/corpus
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from tickloom.llm import mixing, pii, queries, simhash
from tickloom.llm.expressions import word_count
from tickloom.llm.stages import run_with_checkpoints
from tickloom.session import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null text is scored as empty; all rows are kept if there are no labels."""
    return docs.filter(
        queries.score_toxicity(docs, sf_dir)["toxic"] <= queries.MAX_TOXICITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Texts with no words form a single cluster. Rows with a null ID are dropped.
    """
    components = simhash.find_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )
    return simhash.deduplicate_by_component(docs, components)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Rows without PII are unchanged."""
    redacted_df = docs.select(
        struct("*").alias("row"),
        pii.redact_spans("text", pii.detect_pii("text")).alias("text"),
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    is_redacted = col("text") != col("row.text")
    return redacted_df.select(
        inline(array(when(is_redacted, updated_row).otherwise(col("row"))))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original ID."""
    return mixing.apply_mix_plan(queries.plan_production_mix(docs, word_count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document pieces into training sequences; `copy` distinguishes copies of a document."""
    return queries.build_production_packing(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run or resume the pipeline, and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out-dir", required=True, help="where the result of every stage is kept"
    )
    args = parser.parse_args(arguments)
    spark = spark or build_session("tickloom corpus")
    for result in run_with_checkpoints(
        spark, STAGES, args.data_dir, args.out_dir, side_tables=["labels"]
    ):
        print(result.name, result.rows.count(), result.path, sep="\t")


if __name__ == "__main__":
    main()
