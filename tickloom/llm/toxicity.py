"""Multi-label toxicity classification with a chain of logistic regression models.

Each model takes the text features and the probabilities of the preceding categories (Read et
al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities, so label leakage does not cause later models to overweight them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    pandas_udf,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.expressions import sanitize_text
from tickloom.llm.logistic import SparseFeatures, fit_logistic, sigmoid
from tickloom.session import materialize

_WORD_PATTERN = re.compile(r"\w+")

# Word prefixes of these lengths are also used as terms, to match inflected forms and compounds.
_STEM_LENGTHS = (4, 6)

# Length, repetition, all-caps and symbol ratio; see `_featurize_text`.
_NUM_STYLE_FEATURES = 4

# Minimum G statistic for a term to become a feature (p = 0.001).
_MIN_G_STATISTIC = 10.83

# Hash buckets per category, shared by the terms that rank too low for a dedicated feature.
_SHARED_FEATURES = 256


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain.

    Attributes:
        categories: category names, in prediction order.
        terms: maps each word or stem to the index of its presence feature. Terms may share an index.
        weights: one row per category, covering the intercept, style, terms and preceding probabilities.
    """

    categories: tuple[str, ...]
    terms: Mapping[str, int]
    weights: np.ndarray

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        features = _build_feature_matrix(
            _featurize_batch(texts, self.terms), self.terms
        )
        probs = np.zeros((len(texts), len(self.categories)))
        for i, weights in enumerate(self.weights):
            probs[:, i] = sigmoid(
                features.times(weights) + probs @ weights[features.shape[1] :]
            )
        return probs


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 30_000,
    terms_per_category: int = 500,
    n_folds: int = 5,
    penalty: float = 0.3,
) -> ToxicityChain:
    """Fit a chain that predicts `categories` (0 / 1 columns of `labels`) from each `doc_id`'s full `text`.

    At most `max_examples` labelled documents are sampled by id hash. Spark selects the terms that are
    over-represented in each category; only term presence and four style features per example are
    collected to the driver. The top `terms_per_category` terms get dedicated features, and the rest
    are hashed into a fixed number of buckets.

    A null label excludes a document from that category's model only. Rows with a null id are
    ignored, and duplicate ids are merged by taking the maximum text and labels. A category with
    no positive examples has probability 0 for every text.
    """
    if n_folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    examples = materialize(_sample_examples(docs, labels, categories, max_examples))
    terms = _select_terms(examples, len(categories), terms_per_category)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _featurize_batch(batch["text"].to_pylist(), terms)
            yield pa.record_batch(
                [*features.columns, *batch.columns[:-1]],
                [*features.schema.names, *passthrough],
            )

    passthrough = ["doc_id", "fold", "labels"]
    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    with_folds = examples.withColumn(
        "fold", pmod(xxhash64("text"), lit(n_folds))
    ).select(*passthrough, "text")
    schema = "style array<double>, terms array<int>, doc_id long, fold long, labels array<int>"
    table = with_folds.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    targets = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    weights = fit_chain_classifiers(
        _build_feature_matrix(table, terms), targets, table["fold"].to_numpy(), penalty
    )
    return ToxicityChain(tuple(categories), terms, weights)


def category_probabilities(text: Column | str, chain: ToxicityChain) -> Column:
    """Return a struct of per-category probabilities for the full text. Null is treated as empty."""
    fields = ", ".join(f"`{category}` double" for category in chain.categories)

    @pandas_udf(f"struct<{fields}>")
    def run_chain(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.probabilities(texts), columns=chain.categories)

    return run_chain(sanitize_text(text))


def fit_chain_classifiers(
    features: SparseFeatures, targets: np.ndarray, folds: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one model per column of `targets` and return their weights. A target of -1 is a missing label."""
    n_categories = targets.shape[1]
    weights = np.zeros((n_categories, features.shape[1] + n_categories))
    for i, target in enumerate(targets.T):
        weights[i, : features.shape[1]] = _fit_classifier(
            features, target, target >= 0, penalty
        )
        if i + 1 < n_categories:
            out_of_fold_probs = np.zeros(len(target))
            for held_out in (folds == fold_id for fold_id in np.unique(folds)):
                fold_weights = _fit_classifier(
                    features, target, (target >= 0) & ~held_out, penalty
                )
                out_of_fold_probs[held_out] = sigmoid(features.times(fold_weights))[
                    held_out
                ]
            features = features.with_dense(out_of_fold_probs[:, None])
    return weights


def _fit_classifier(
    features: SparseFeatures, target: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    if not np.any(target[train_mask] == 1):
        return np.r_[-np.inf, np.zeros(features.shape[1] - 1)]
    return fit_logistic(features, target == 1, penalty, train_mask)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, sanitize_text("text").alias("text"))
    label_aggs = [
        coalesce(F.max(col(name).cast("boolean").cast("int")), lit(-1))
        for name in categories
    ]
    sample = (
        labels.groupBy(doc_id)
        .agg(array(*label_aggs).alias("labels"))
        .where(array_max("labels") >= 0)
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
    )


def _select_terms(
    examples: DataFrame, n_categories: int, terms_per_category: int
) -> dict[str, int]:
    """Assign a feature index to every term that a G-test finds over-represented in at least one category."""

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for labels, texts in batch.groupby(batch["labels"].map(tuple))["text"]:
                doc_freqs = Counter()
                for text in texts:
                    doc_freqs.update(
                        _extract_terms(set(_WORD_PATTERN.findall(text.lower())))
                    )
                if doc_freqs:
                    columns = {
                        "term": list(doc_freqs),
                        "docs": list(doc_freqs.values()),
                    }
                    yield pd.DataFrame(
                        columns
                        | {f"label_{i}": label for i, label in enumerate(labels)}
                    )

    schema = ", ".join(
        ["term string", "docs long", *(f"label_{i} int" for i in range(n_categories))]
    )
    classes = [(i, label) for i in range(n_categories) for label in (1, 0)]
    class_sizes = examples.agg(
        *(count_if(col("labels")[i] == label) for i, label in classes)
    ).first()
    doc_freqs = [
        F.sum(when(col(f"label_{i}") == label, col("docs")).otherwise(0))
        for i, label in classes
    ]
    term_counts = (
        examples.mapInPandas(count_terms, schema)
        .groupBy("term")
        .agg(array(*doc_freqs).alias("holders"))
    )
    g_statistics = [
        _g_statistic(
            col("holders")[i], col("holders")[i + 1], class_sizes[i], class_sizes[i + 1]
        )
        for i in range(0, len(classes), 2)
    ]
    scored_terms = term_counts.select(
        "term", posexplode(array(*g_statistics)).alias("category", "evidence")
    )
    scored_terms = materialize(scored_terms.where(col("evidence") >= _MIN_G_STATISTIC))
    top_by_category = (
        scored_terms.where(col("category") == i)
        .orderBy(desc("evidence"), "term")
        .limit(terms_per_category)
        for i in range(n_categories)
    )
    top_terms = {row.term for row in reduce(DataFrame.union, top_by_category).collect()}
    best_category = F.max(struct("evidence", "category"))["category"]
    hashed_idx = (
        len(top_terms)
        + best_category * _SHARED_FEATURES
        + pmod(xxhash64("term"), lit(_SHARED_FEATURES))
    )
    hashed_indices = dict(scored_terms.groupBy("term").agg(hashed_idx).collect())
    return hashed_indices | {term: idx for idx, term in enumerate(sorted(top_terms))}


def _g_statistic(pos_freq: Column, neg_freq: Column, n_pos: int, n_neg: int) -> Column:
    """Return a term's G statistic if it is over-represented among the positive examples, otherwise 0."""

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            when(n > 0, n * log(n / max(n_docs, 1))).otherwise(0)
            for n in (doc_freq, n_docs - doc_freq)
        )

    per_class_ll = log_likelihood(pos_freq, n_pos) + log_likelihood(neg_freq, n_neg)
    pooled_ll = log_likelihood(pos_freq + neg_freq, n_pos + n_neg)
    return when(
        pos_freq * n_neg > neg_freq * n_pos, 2 * (per_class_ll - pooled_ll)
    ).otherwise(0)


def _extract_terms(words: set[str]) -> set[str]:
    return words.union(
        *([word[:n] + "-" for word in words if len(word) >= n] for n in _STEM_LENGTHS)
    )


def _featurize_text(
    text: str, terms: Mapping[str, int]
) -> tuple[list[float], list[int]]:
    words = _WORD_PATTERN.findall(text.lower())
    distinct_words = set(words)
    style = [
        math.log1p(len(words)),
        1 - (len(distinct_words) + 1) / (len(words) + 1),
        float(text.isupper()),
        max(0.0, 1 - (sum(map(len, words)) + len(words) + 1) / (len(text) + 1)),
    ]
    return style, sorted(
        {terms[term] for term in terms.keys() & _extract_terms(distinct_words)}
    )


def _featurize_batch(texts: Sequence[str], terms: Mapping[str, int]) -> pa.RecordBatch:
    schema = pa.struct(
        [("style", pa.list_(pa.float64())), ("terms", pa.list_(pa.int32()))]
    )
    return pa.RecordBatch.from_struct_array(
        pa.array([_featurize_text(text, terms) for text in texts], schema)
    )


def _build_feature_matrix(
    features: pa.RecordBatch | pa.Table, terms: Mapping[str, int]
) -> SparseFeatures:
    style = (
        pc.list_flatten(features["style"]).to_numpy().reshape(-1, _NUM_STYLE_FEATURES)
    )
    sizes, term_indices = (
        func(features["terms"]).to_numpy()
        for func in (pc.list_value_length, pc.list_flatten)
    )
    n_term_features = max(terms.values(), default=-1) + 1
    return (
        SparseFeatures.intercept(len(features))
        .with_dense(style)
        .with_sets(sizes, term_indices, n_term_features)
    )
