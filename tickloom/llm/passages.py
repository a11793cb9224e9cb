"""Deduplicate passages across documents using a sparse word-level suffix array.

Each window of `min_words` words selects a minimiser: the start of its `seed_words`-gram with the
smallest hash. Identical windows select the same offset, so only the suffixes starting at minimisers
are needed, about one in twenty. These are sorted and compared with their neighbours, and each match
is extended left and right until it spans a full window.

The result is exact: a word is in a duplicate passage if and only if some window that covers it also
occurs in another document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.joins import lookup
from tickloom.llm.batches import find_run_starts, rebatch_by_key
from tickloom.llm.expressions import WORD_PATTERN, sanitize_text
from tickloom.session import materialize

_SPAN_SCHEMA = "doc_id long, start long, end long, seen_before boolean"

# Each suffix row carries the words of all windows that selected it. They begin at word offset `start`
# in the document, and `before` of them precede the suffix. In periodic text the same words repeat for
# another `run` words, and a single row represents all of the repeats.
_SUFFIX_FIELDS = ("doc_id", "seed", "start", "before", "run", "words")
_SUFFIX_SCHEMA = (
    "doc_id long, seed long, start long, before long, run long, words binary"
)

# Number of suffixes a task builds or sorts per batch.
_MAX_SUFFIXES_IN_MEMORY = 20_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNIQUE, _FIRST, _SEEN_BEFORE = range(3)


@dataclass(frozen=True)
class _MinimiserSampler:
    min_words: int
    seed_words: int

    @property
    def choices(self) -> int:
        """Number of candidate seed positions in a window."""
        return self.min_words - self.seed_words + 1

    def minimisers(self, words: list[bytes]) -> np.ndarray:
        """Return a (5, n) array: each minimiser's seed hash, position, windows' start and end, and run length."""
        if len(words) < self.min_words:
            return np.empty((5, 0), np.int64)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        seeds = np.zeros(len(words) - self.seed_words + 1, np.uint64)
        for i in range(self.seed_words):
            seeds = seeds * _HASH_MULTIPLIER + hashes[i : i + len(seeds)]
        # Pack the position into the low 32 bits so that the minimum breaks hash ties by leftmost position.
        minima = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = find_run_starts(minima)
        positions = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
        ends = np.append(starts[1:], len(minima)) + (self.min_words - 1)
        return _collapse_repeated_suffixes(
            words, np.array([seeds[positions].view(np.int64), positions, starts, ends])
        )


def _collapse_repeated_suffixes(
    words: list[bytes], minimisers: np.ndarray
) -> np.ndarray:
    """Run-length encode consecutive suffixes whose windows contain identical words."""
    seeds, _, starts, ends = minimisers
    is_run_start = np.ones(len(seeds), bool)
    for i in np.flatnonzero(seeds[1:] == seeds[:-1]).tolist():
        is_run_start[i + 1] = (
            words[starts[i] : ends[i]] != words[starts[i + 1] : ends[i + 1]]
        )
    is_run_end = np.append(is_run_start[1:], True)
    return np.vstack(
        [minimisers[:, is_run_start], starts[is_run_end] - starts[is_run_start]]
    )


def find_duplicate_passages(
    docs_df: DataFrame,
    min_words: int = 50,
    seed_words: int = 10,
    skew_threshold: int = 50_000,
) -> DataFrame:
    """Find the spans of each `doc_id`'s `text` covered by windows that also occur in another document.

    Each row holds a span's `start` and exclusive `end` as word offsets. `seen_before` is true if its
    windows occur in a document with a smaller id. Spans with the same `seen_before` value are maximal;
    spans with different values can overlap. Words are compared exactly, ignoring whitespace between them.

    Null and empty texts, and those shorter than `min_words`, produce no rows. Rows with a null id are
    ignored. Rows that share an id count as one document, which is never matched against itself. Seeds with
    more than `skew_threshold` suffixes are compared window by window instead of being sorted in a single
    task, with the same result.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("a seed needs from 1 to min_words words")
    sampler = _MinimiserSampler(min_words, seed_words)
    texts_df = _select_texts(docs_df)
    seeds_df = materialize(_count_seeds(texts_df, sampler))
    # A seed that occurs in only one document cannot match, so skip building its suffixes.
    shared_df = materialize(
        seeds_df.groupBy("seed")
        .agg(
            (F.sum("uses") > skew_threshold).alias("crowded"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        .where("shared")
    )

    def build_suffixes(keys_df: DataFrame) -> DataFrame:
        doc_seeds_df = (
            lookup(seeds_df, keys_df, ["seed"])
            .groupBy("doc_id")
            .agg(collect_set("seed").alias("seeds"))
        )
        return _extract_suffixes(texts_df.join(doc_seeds_df, "doc_id"), sampler)

    spans_df = _match_by_sorting(
        build_suffixes(shared_df.where("not crowded")), sampler
    )
    if not shared_df.where("crowded").isEmpty():
        spans_df = spans_df.unionByName(
            _match_hot_seeds(build_suffixes(shared_df.where("crowded")), min_words)
        )
    return _merged(spans_df)


def remove_duplicate_passages(docs_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, sorted `passages`, and `text` with `seen_before` passages removed.

    A passage is kept in the first document that contains it. Words are removed with their trailing
    whitespace; everything else, including null texts, is unchanged. Rows with a null id are dropped.
    """

    @pandas_udf("string")
    def remove_udf(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(map(_remove_spans, texts, starts, ends), dtype=object)

    spans = sort_array(collect_list(struct("start", "end", "seen_before")))
    df = _select_texts(docs_df).join(
        passages_df.groupBy("doc_id").agg(spans.alias("passages")), "doc_id", "left"
    )
    removed = F.filter("passages", lambda passage: passage["seen_before"])
    deduped_text = remove_udf(
        when(size(removed) > 0, sanitize_text("text")), removed["start"], removed["end"]
    )
    return df.select(
        "doc_id",
        coalesce("passages", array()).alias("passages"),
        coalesce(deduped_text, "text").alias("text"),
    )


def removed_words(passages: Column | str) -> Column:
    """Count the words that `remove_duplicate_passages` removes, given a document's array of passages."""
    removed = F.filter(passages, lambda passage: passage["seen_before"])
    return aggregate(
        removed,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _select_texts(docs_df: DataFrame) -> DataFrame:
    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts_df.where(col("doc_id").isNotNull())


def _split_words(text: pa.BinaryScalar) -> list[bytes]:
    return (text.as_py() or b"").split()


def _count_seeds(texts_df: DataFrame, sampler: _MinimiserSampler) -> DataFrame:
    """Count each document's suffixes per seed, returning the count as `uses`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            seed_counts = [
                np.unique_counts(sampler.minimisers(_split_words(text))[0])
                for text in batch["text"]
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(seeds) for seeds, _ in seed_counts]
            )
            yield pa.record_batch(
                [doc_ids, *map(np.concatenate, zip(*seed_counts))],
                ["doc_id", "seed", "uses"],
            )

    binary_df = texts_df.withColumn("text", col("text").cast("binary"))
    return binary_df.mapInArrow(count_partition, "doc_id long, seed long, uses long")


def _extract_suffixes(texts_df: DataFrame, sampler: _MinimiserSampler) -> DataFrame:
    """Extract the suffixes of each text that start with one of that row's `seeds`."""

    def iter_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text, seeds in zip(
                batch["doc_id"].to_pylist(), batch["text"], batch["seeds"]
            ):
                words = _split_words(text)
                target_seeds = set(seeds.values.to_numpy().tolist())
                for seed, position, start, end, run in sampler.minimisers(
                    words
                ).T.tolist():
                    if seed in target_seeds:
                        yield doc_id, seed, start, position - start, run, b" ".join(
                            words[start:end]
                        )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_suffixes(batches), _MAX_SUFFIXES_IN_MEMORY):
            yield pa.record_batch(list(map(pa.array, zip(*rows))), list(_SUFFIX_FIELDS))

    return texts_df.withColumn("text", col("text").cast("binary")).mapInArrow(
        extract_partition, _SUFFIX_SCHEMA
    )


def _match_by_sorting(suffixes_df: DataFrame, sampler: _MinimiserSampler) -> DataFrame:
    """Match suffixes by sorting: Spark sorts by seed, then each task sorts by the words that follow."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "seed", _MAX_SUFFIXES_IN_MEMORY):
            yield _matches_to_spans(
                table, _extend_matches(table, sampler), sampler.min_words
            )

    return (
        suffixes_df.repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(match_partition, _SPAN_SCHEMA)
    )


class _LcpIndex:
    """Longest common prefix (LCP) lengths between adjacent rows of word ids in lexicographic order."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
        mismatches = rows[order[1:]] != rows[order[:-1]]
        self._shared = np.r_[
            -1,
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]),
        ]
        self._rank = np.argsort(order)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per row, shared by rows with the same first `prefix_length` words."""
        return np.cumsum(self._shared < prefix_length)[self._rank]


def _extend_matches(suffixes: pa.Table, sampler: _MinimiserSampler) -> np.ndarray:
    """Return the duplicate status of each window, indexed by suffix and left extension length."""
    word_lists = pc.split_pattern(suffixes["words"].combine_chunks(), b" ")
    word_ids = word_lists.values.dictionary_encode().indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    doc_ids = suffixes["doc_id"].to_numpy()
    words_before = suffixes["before"].to_numpy()
    suffix_starts = (offsets[:-1] + words_before)[:, None]
    words_after = np.diff(offsets) - words_before
    # Both indexes read into other suffixes' words, but no valid extension compares that far.
    right_index = _LcpIndex(
        word_ids.take(suffix_starts + np.arange(sampler.min_words), mode="clip")
    )
    left_index = _LcpIndex(
        word_ids.take(suffix_starts - 1 - np.arange(sampler.choices), mode="clip")
    )

    statuses = np.full((len(suffixes), sampler.choices), _UNIQUE, np.int8)
    for left in range(sampler.choices):
        right = sampler.min_words - left
        valid = np.flatnonzero((words_before >= left) & (words_after >= right))
        window_keys = (right_index.classes(right) << 32 | left_index.classes(left))[
            valid
        ]
        ids_by_window = pd.Series(doc_ids[valid]).groupby(window_keys, sort=False)
        min_id, max_id = (
            ids_by_window.transform(agg).to_numpy() for agg in ("min", "max")
        )
        statuses[valid, left] = np.select(
            [doc_ids[valid] > min_id, min_id < max_id], [_SEEN_BEFORE, _FIRST], _UNIQUE
        )
    return statuses


def _matches_to_spans(
    suffixes: pa.Table, statuses: np.ndarray, min_words: int
) -> pa.RecordBatch:
    """Return one span for each run of a suffix's duplicate windows that have the same status."""
    flat = np.pad(statuses, ((0, 0), (0, 1)), constant_values=_UNIQUE).ravel()
    width = statuses.shape[1] + 1
    run_starts = find_run_starts(flat)
    is_duplicate = flat[run_starts] != _UNIQUE
    run_starts, run_lengths = (
        run_starts[is_duplicate],
        np.diff(run_starts, append=len(flat))[is_duplicate],
    )
    suffix_idx, min_extension = np.divmod(run_starts, width)
    last_start = (suffixes["start"].to_numpy() + suffixes["before"].to_numpy())[
        suffix_idx
    ] - min_extension
    return pa.record_batch(
        {
            "doc_id": suffixes["doc_id"].to_numpy()[suffix_idx],
            "start": last_start - (run_lengths - 1),
            "end": last_start + min_words + suffixes["run"].to_numpy()[suffix_idx],
            "seen_before": flat[run_starts] == _SEEN_BEFORE,
        }
    )


def _match_hot_seeds(suffixes_df: DataFrame, min_words: int) -> DataFrame:
    """Match the suffixes of skewed seeds by a 128-bit hash of each window, which allows partial aggregation."""

    def iter_windows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for suffix in (suffix for batch in batches for suffix in batch.itertuples()):
            words = suffix.words.split()
            for i in range(len(words) - min_words + 1):
                digest = xxhash.xxh3_128_digest(b" ".join(words[i : i + min_words]))
                yield suffix.doc_id, suffix.start + i, suffix.start + i + min_words + suffix.run, digest

    def hash_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batched(iter_windows(batches), _MAX_SUFFIXES_IN_MEMORY):
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "digest"])

    windows_df = suffixes_df.mapInPandas(
        hash_partition, "doc_id long, start long, end long, digest binary"
    )
    id_ranges_df = windows_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates_df = lookup(
        windows_df, id_ranges_df.where(col("first") < col("last")), ["digest"]
    )
    return duplicates_df.select(
        "doc_id", "start", "end", (col("doc_id") > col("first")).alias("seen_before")
    )


def _merged(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans that have the same `doc_id` and `seen_before`."""
    window_spec = Window.partitionBy("doc_id", "seen_before").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.repartition("doc_id")
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("stretch", count_if("opens").over(window_spec))
        .groupBy("doc_id", "seen_before", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", "seen_before")
    )


def _remove_spans(text: str | None, starts: np.ndarray, ends: np.ndarray) -> str | None:
    if text is None:
        return None
    char_offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
        len(text)
    ]
    boundaries = np.take(
        char_offsets, np.column_stack([starts, ends]).ravel(), mode="clip"
    )
    return "".join(
        text[start:end] for start, end in batched([0, *boundaries, len(text)], 2)
    )
