"""Language identification using rank-order profiles of character n-grams.

A profile lists n-grams by descending frequency. Each text is assigned the language with the smallest
out-of-place distance to its profile (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pandas_udf, pmod, row_number, xxhash64

from tickloom.llm.expressions import sanitize_text

UNDETERMINED = "und"

_LETTER_PATTERN = regex.compile(r"\p{L}")
_WORD_SEPARATOR_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+")

# An n-gram key stores n - 1 in the top three bits and a hash in the remaining 29.
_HASH_BITS = 29
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Chunk size, in characters, for n-gram extraction.
_SLICE = 500_000

# Rank each language's n-grams in this many partitions first, so only the top k of each go to a single task.
_RANKING_PARTITIONS = 8


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks of all profiled n-grams.

    Attributes:
        languages: sorted language labels seen in training.
        grams: sorted keys of the n-grams that appear in at least one profile.
        ranks: matrix with one row per n-gram and one column per language; -1 marks a missing n-gram.
        size: maximum profile length, also used as the distance penalty for a missing n-gram.
        longest_gram: maximum n-gram length in characters; the minimum is 1.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int

    def nearest(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        keys, counts = count_ngrams([text], self.longest_gram)
        profile = keys[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_idx = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        text_ranks = np.flatnonzero(self.grams[ngram_idx] == profile)
        language_ranks = self.ranks[ngram_idx[text_ranks]]
        out_of_place = np.where(
            language_ranks < 0, self.size, np.abs(language_ranks - text_ranks[:, None])
        )
        distances = out_of_place.sum(axis=0) + self.size * (
            len(profile) - len(text_ranks)
        )
        best_idx = distances.argmin()
        return self.languages[best_idx], 1 - distances[best_idx] / (
            self.size * len(profile)
        )


def fit_language_profiles(
    docs: DataFrame, size: int = 1000, max_n: int = 4, max_languages: int = 1000
) -> LanguageProfiles:
    """Build a profile for each `lang` from the `size` most frequent n-grams in its documents' full `text`.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time. Frequency
    ties are broken by key, with shorter n-grams first. Only the profiles are collected to the driver.
    Raises ValueError if their combined size exceeds that of `max_languages` full profiles.
    """
    if not 1 <= max_n <= 8:
        raise ValueError("n-grams have from 1 to 8 characters")

    def count_partition_ngrams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                keys, counts = count_ngrams(texts, max_n)
                yield pd.DataFrame(
                    {"lang": lang, "gram": keys.astype(np.int64), "uses": counts}
                )

    def select_top_ngrams(
        ngrams: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        frequency_window = Window.partitionBy(*partition_cols).orderBy(
            desc("uses"), "gram"
        )
        return ngrams.withColumn("rank", row_number().over(frequency_window)).where(
            col("rank") <= size
        )

    labeled_docs = docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna(subset="lang")
    profiles = (
        labeled_docs.mapInPandas(
            count_partition_ngrams, "lang string, gram long, uses long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .transform(
            select_top_ngrams, "lang", pmod(xxhash64("gram"), lit(_RANKING_PARTITIONS))
        )
        .transform(select_top_ngrams, "lang")
        .limit(max_languages * size + 1)
        .toArrow()
    )
    if len(profiles) > max_languages * size:
        raise ValueError(f"the documents have more than {max_languages} languages")
    return _build_rank_table(profiles, size, max_n)


def detect_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct of the nearest language, `lang`, and a `score` from 0 (no overlap) to 1 (identical ranks).

    Returns `und` with score 0 if the text is null or has no letters, or if `profiles` has no languages.
    Ties are broken by language label in code point order.
    """

    @pandas_udf("lang string, score double")
    def nearest_language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(profiles.nearest, texts), columns=["lang", "score"])

    return nearest_language(sanitize_text(text))


def count_ngrams(texts: Iterable[str], max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and counts of the n-grams in the lowercased, space-padded words of `texts`."""
    totals = None
    buffer = [np.empty(0, np.uint32)]
    num_buffered = 0
    for text in texts:
        for keys in _iter_ngram_keys(text, max_n):
            buffer.append(keys)
            num_buffered += len(keys)
            if num_buffered > max_n * _SLICE:
                totals = _merge_counts(buffer, totals)
                buffer = buffer[:1]
                num_buffered = 0
    return _merge_counts(buffer, totals)


def _iter_ngram_keys(text: str, max_n: int) -> Iterator[np.ndarray]:
    normalized = f" {_WORD_SEPARATOR_PATTERN.sub(' ', text.lower())} "
    for start in range(0, len(normalized), _SLICE):
        code_points = np.frombuffer(
            normalized[start : start + _SLICE + max_n - 1].encode("utf-32-le"), "<u4"
        )
        is_letter = code_points != ord(" ")
        hashes = code_points * _HASH_MULTIPLIER
        within_word = is_letter
        for n in range(1, min(max_n, len(code_points)) + 1):
            if n > 1:
                hashes = (hashes[:-1] + code_points[n - 1 :]) * _HASH_MULTIPLIER
                within_word = (
                    is_letter[:-1] | is_letter[1:]
                    if n == 2
                    else within_word[:-1] & is_letter[n - 2 : -1]
                )
            yield hashes[:_SLICE].compress(within_word[:_SLICE]) >> (
                32 - _HASH_BITS
            ) | (n - 1) << _HASH_BITS


def _merge_counts(
    buffer: list[np.ndarray], totals: tuple[np.ndarray, np.ndarray] | None
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
    if totals is None:
        return keys, counts
    keys, key_idx = np.unique(np.concatenate([totals[0], keys]), return_inverse=True)
    return keys, np.bincount(key_idx, np.concatenate([totals[1], counts])).astype(
        np.int64
    )


def _build_rank_table(profiles: pa.Table, size: int, max_n: int) -> LanguageProfiles:
    languages, language_idx = np.unique(
        profiles["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_idx = np.unique(
        profiles["gram"].to_numpy().astype(np.uint32), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_idx, language_idx] = profiles["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size, max_n)
