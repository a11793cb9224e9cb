"""Corpus jobs, each applying one operator to a full table with production settings.

Each job takes a Spark session and a directory containing the Parquet tables `documents` (doc_id, text,
lang, source, n_chars), `labels` (doc_id, quality, toxic) and `embeddings` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    transform,
)

from tickloom.llm import (
    embeddings,
    language,
    mixing,
    packing,
    passages,
    pii,
    simhash,
    tokens,
    toxicity,
)
from tickloom.llm.expressions import word_count
from tickloom.session import materialize

# The labels have a single toxicity category. Junk is predicted first because it has atypical features of its own.
TOXICITY_CATEGORIES = ("junk", "toxic")
MAX_TOXICITY = 0.5

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_COSINE = 0.98

# PII types that are reported regardless of context.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of them and marking the rest `held_out`."""
    docs_df = read(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    prediction = language.detect_language(
        "text", language.fit_language_profiles(docs_df.filter(~is_held_out))
    )
    return docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("nearest")
    ).select(
        "doc_id", "held_out", col("nearest.lang").alias("lang_pred"), "nearest.score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxic and junk probabilities, and whether it is `rejected`."""
    docs_df = read(spark, data_dir, "documents")
    return docs_df.select(
        "doc_id", score_toxicity(docs_df, data_dir).alias("chances")
    ).select(
        "doc_id",
        (col("chances.toxic") > MAX_TOXICITY).alias("rejected"),
        col("chances.toxic").alias("toxic_probability"),
        col("chances.junk").alias("junk_probability"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest for the base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    pii_df = read(spark, data_dir, "documents").select(
        "doc_id", pii.detect_pii("text").alias("found")
    )
    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shared passages of 50 or more words, and its text with later copies removed."""
    docs_df = read(spark, data_dir, "documents")
    return passages.remove_duplicate_passages(
        docs_df, passages.find_duplicate_passages(docs_df)
    ).select(
        "doc_id",
        (F.size("passages") > 0).alias("has_repeats"),
        passages.removed_words("passages").alias("removed_words"),
        "passages",
        "text",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate component."""
    components_df = simhash.find_near_duplicates(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_production_packing(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to near-duplicates with the same label, and the smallest id in its component."""
    return embeddings.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), MIN_COSINE
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs_df = read(spark, data_dir, "documents")
    sizes_df = materialize(
        docs_df.select(
            "doc_id", col("source").cast("string"), word_count("text").alias("size")
        )
    )
    sampled_words = col("size") * col("copies")
    return plan_production_mix(sizes_df, col("size")).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "row.source",
        "copies",
    )


def score_toxicity(docs_df: DataFrame, data_dir: str) -> Column:
    """Fit a classifier chain on the labelled rows of `docs_df` and return the category probabilities of `text`."""
    labels_df = read(docs_df.sparkSession, data_dir, "labels")
    labels_df = labels_df.select("doc_id", (col("quality") == 0).alias("junk"), "toxic")
    return toxicity.category_probabilities(
        "text", toxicity.fit_toxicity_chain(docs_df, labels_df, TOXICITY_CATEGORIES)
    )


def plan_production_mix(docs_df: DataFrame, size: Column) -> DataFrame:
    """Plan the source mix with production settings."""
    return mixing.plan_mix(
        docs_df,
        size,
        mixing.round_robin_weights(SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_REPEATS,
    )


def build_production_packing(docs_df: DataFrame) -> DataFrame:
    """Tokenize and pack documents with production settings, replacing each piece's token ids with a checksum."""
    pieces_df = tokens.tokenize_documents(
        docs_df, tokens.resolve_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "copy",
    )
