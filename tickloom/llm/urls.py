"""Allow or block URLs with rules and a trained model, using built-in Spark functions.

The model is a logistic regression on hashed character n-grams of a URL's host and path. Its weights
are embedded in the query plan as a literal, so classifying a table is one projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from tickloom.functions.evaluation import let
from tickloom.llm.expressions import sanitize_text, large_literal, indices
from tickloom.llm.logistic import SparseFeatures, fit_logistic

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for `host` and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"not a verdict: {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic model with one weight per hash bucket of n-grams of the given lengths. Features are L2-normalized."""

    intercept: float
    weights: Sequence[float]
    gram_lengths: Sequence[int]

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = large_literal(list(self.weights), "array<double>")

        def compute_margin(buckets: Column) -> Column:
            weight_sum = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.intercept + weight_sum / sqrt(greatest(size(buckets), lit(1)))

        return 1 / (
            1
            + exp(
                -let(
                    _hash_ngrams(host, path, self.gram_lengths, len(self.weights)),
                    compute_margin,
                )
            )
        )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and path after the first `://`, excluding the query and fragment.

    Both are empty if there is no `://`. The host keeps any user info or port, and only A to Z are lowercased.
    """
    host, path = (
        regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def fit_url_model(
    labelled_urls: DataFrame,
    n_buckets: int = 2**16,
    gram_lengths: Sequence[int] = (3, 4, 5),
    penalty: float = 0.01,
    max_examples: int = 50_000,
) -> UrlModel:
    """Fit a model on at most `max_examples` rows of a small table with `url` and `blocked` columns.

    Rows are sampled by hash after dropping duplicates and rows with nulls. With no training
    examples, the model predicts probability 0.5 for every URL.
    """
    rows = (
        labelled_urls.select("url", col("blocked").cast("boolean"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select(
            _hash_ngrams(*parse_host_and_path("url"), gram_lengths, n_buckets).alias(
                "buckets"
            ),
            "blocked",
        )
        .collect()
    )
    sizes = np.array([len(row.buckets) for row in rows], int)
    bucket_ids = np.array([bucket for row in rows for bucket in row.buckets], int)
    features = SparseFeatures.intercept(len(rows)).with_sets(
        sizes, bucket_ids, n_buckets, sizes.clip(min=1) ** -0.5
    )
    intercept, *weights = (
        fit_logistic(features, np.array([row.blocked for row in rows]), penalty)
        .round(6)
        .tolist()
    )
    return UrlModel(intercept, weights, tuple(gram_lengths))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or overwrite the `host`, `path`, `rule`, `block_probability` and `verdict` columns for each `url`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is null
    and the page is blocked when its probability exceeds `threshold`. A null URL is treated as empty.
    All rows are preserved, including duplicates.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matched_rule = coalesce(
        *(when(rule.fits(host, path), rule.name) for rule in sorted_rules),
        lit(None).cast("string"),
    )
    verdict = coalesce(
        *(when(col("rule") == rule.name, rule.verdict) for rule in rules),
        when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    return (
        pages.withColumns(dict(zip(("host", "path"), parse_host_and_path("url"))))
        .withColumns(
            {
                "rule": matched_rule,
                "block_probability": model.block_probability(host, path),
            }
        )
        .withColumn("verdict", verdict)
    )


def _hash_ngrams(
    host: Column, path: Column, gram_lengths: Sequence[int], n_buckets: int
) -> Column:
    """Return the distinct n-gram hash buckets. Numbers are normalized to 0, since most are page numbers."""

    def get_ngram_buckets(characters: Column, length: int) -> Column:
        def get_bucket(start: Column) -> Column:
            return pmod(
                F.hash(*(characters[start + i] for i in range(length))), lit(n_buckets)
            )

        return transform(indices(size(characters) - (length - 1)), get_bucket)

    normalized_url = regexp_replace(lower(concat(lit("."), host, path)), "[0-9]+", "0")
    return let(
        split(normalized_url, ""),
        lambda characters: array_distinct(
            concat(*(get_ngram_buckets(characters, n) for n in gram_lengths))
        ),
    )
