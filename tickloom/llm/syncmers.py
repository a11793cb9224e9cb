"""Document fingerprinting with closed syncmers, using built-in Spark functions.

A k-mer is a sequence of k words. It is a closed syncmer if its first or last s-mer has the minimum
hash of all its s-mers (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends
only on the k-mer itself, so a passage yields the same anchors regardless of document or position. Two
texts that share 2k - s - 1 consecutive words always share an anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    col,
    collect_set,
    concat,
    count,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.functions.evaluation import let
from tickloom.functions.joins import lookup
from tickloom.llm.expressions import sanitize_text, indices

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|[{_UNSPACED_SCRIPT_RANGES}]"


def extract_anchors(text: Column | str, k: int = 5, s: int = 2) -> Column:
    """Return the closed syncmers of the full text, in order, as structs of `position` (word offset) and `hash`.

    Words are lowercased runs of letters and digits. About 2 / (k - s + 1) of the k-mers are selected.
    A text too short to contain a syncmer, including an empty or null one, gets one anchor over all its words.
    """
    if not 0 < s < k:
        raise ValueError("the inner length s must be positive and less than k")

    def hash_ngram(word_hashes: Column, start: Column, length: int) -> Column:
        return xxhash64(*(word_hashes[start + i] for i in range(length)))

    def build_anchor(position: Column, hash_value: Column) -> Column:
        return struct(position.alias("position"), hash_value.alias("hash"))

    def find_syncmer_starts(smers: Column) -> Column:
        def is_closed(start: Column) -> Column:
            edge_min = least(smers[start], smers[start + (k - s)])
            interior = [smers[start + i] for i in range(1, k - s)]
            return edge_min <= array_min(array(*interior)) if interior else lit(True)

        return F.filter(indices(size(smers) - (k - s)), is_closed)

    def select_anchors(hashes: Column) -> Column:
        smers = transform(
            indices(size(hashes) - (s - 1)), lambda i: hash_ngram(hashes, i, s)
        )
        anchors = transform(
            let(smers, find_syncmer_starts),
            lambda i: build_anchor(i, hash_ngram(hashes, i, k)),
        )
        fallback = array(build_anchor(lit(0), xxhash64(hashes)))
        return let(
            anchors,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    words = regexp_extract_all(lower(sanitize_text(text)), lit(_WORD_PATTERN), 0)
    return let(transform(words, lambda word: xxhash64(word)), select_anchors)


def build_fingerprint(anchors: Column) -> Column:
    """Return the sorted, distinct anchor hashes, truncated to 32 bits (enough for pairwise comparison)."""
    truncated_hashes = transform(
        anchors, lambda anchor: shiftright(anchor["hash"], 32).cast("int")
    )
    return sort_array(array_distinct(truncated_hashes))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with eight hexadecimal digits per hash."""
    return lower(
        array_join(
            transform(fingerprint, lambda h: F.right(F.hex(h + 2**33), lit(8))), ""
        )
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    intersection_size = size(array_intersect(left, right))
    return let(
        intersection_size,
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def align_documents(pairs: DataFrame, doc_anchors: DataFrame) -> DataFrame:
    """Locate the passages shared by the `left_id` and `right_id` documents of each pair.

    `doc_anchors` has one row of `doc_id` and `anchors` per document. Matches are grouped by `shift` (right
    position minus left position, in words). Each row has the match count and the `first` and `last` left
    position. Every occurrence of an anchor is matched to its first occurrence in the other document, which
    locates all copies of a passage while keeping the match count linear in document length. Pairs are
    deduplicated, and those with a null or unknown id or no shared anchors produce no rows.
    """
    keys = ["left_id", "right_id"]
    sides = (
        pairs.select(*keys)
        .distinct()
        .select(*keys, posexplode(array(*keys)).alias("side", "doc_id"))
    )
    pair_anchors = lookup(sides, doc_anchors.select("doc_id", "anchors"), ["doc_id"])
    left, right = (
        sort_array(collect_set(when(col("side") == side, col("position"))))
        for side in (0, 1)
    )

    def build_match(left_pos: Column, right_pos: Column) -> Column:
        return struct(left_pos.alias("position"), (right_pos - left_pos).alias("shift"))

    left_matches = transform("left", lambda pos: build_match(pos, col("right")[0]))
    right_matches = transform(
        F.slice("right", 2, size("right")), lambda pos: build_match(col("left")[0], pos)
    )
    return (
        pair_anchors.select(*keys, "side", inline("anchors"))
        .groupBy(*keys, "hash")
        .agg(left.alias("left"), right.alias("right"))
        .filter((size("left") > 0) & (size("right") > 0))
        .select(*keys, inline(concat(left_matches, right_matches)))
        .groupBy(*keys, "shift")
        .agg(
            count("*").alias("n_anchors"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
