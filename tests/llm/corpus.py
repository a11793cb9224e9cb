"""Helpers for building small test corpora. All text and personal data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "12 345 !?",
    "x",
    "😀 naïve İstanbul ǅ nbsp em\x00nul",
    "日本語の文章です",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size block copies copy rank fingerprint labels seed start length tile count host verdict".split()


def words(count: int, seed: object, alphabet: str = "abcdefghij") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def make_text(count: int, seed: object, alphabet: str = "abcdefghij") -> str:
    return " ".join(words(count, seed, alphabet))


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, num_partitions: int = 2
) -> DataFrame:
    """Create a cached DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), num_partitions), schema
    )
    extra_columns = {
        name: create_map(lit("extra"), lit(1))
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"dotted.name": lit(1)}).cache()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    return table(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENT_SCHEMA,
        num_partitions,
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
