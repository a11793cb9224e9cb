import re
import struct

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text
from tests.support import get_physical_plan
from tickloom.llm.syncmers import (
    align_documents,
    extract_anchors,
    fingerprint_to_hex,
    build_fingerprint,
    jaccard_similarity,
)


def reference_hash(words):
    state = 42
    for word in words:
        state = xxhash.xxh64_intdigest(
            struct.pack("<Q", xxhash.xxh64_intdigest(word.encode(), 42)), state
        )
    return state - (state >> 63 << 64)


def reference_anchors(words, k, s):
    anchors = []
    for start in range(len(words) - k + 1):
        smer_hashes = [
            reference_hash(words[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, reference_hash(words[start : start + k])))
    return anchors or [(0, reference_hash(words))]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (9, 3), (2, 1)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [make_text(n, n) for n in (*range(12), 300)] + [
        "ab " * 20,
        "Ab, CD! ef-gh ij",
        None,
    ]
    anchors_df = make_documents_df(spark, enumerate(texts)).select(
        extract_anchors("text", k, s)
    )
    assert not re.search("EvalPython|Exchange", get_physical_plan(anchors_df))
    expected = [
        reference_anchors(re.findall(r"\w+", (text or "").lower()), k, s)
        for text in texts
    ]
    assert [list(map(tuple, row[0])) for row in anchors_df.collect()] == expected


def test_jaccard_similarity_reflects_full_text_overlap(spark):
    long_text = make_text(100_000, "long")
    pairs = [
        (long_text, long_text[: len(long_text) // 2] + make_text(50_000, "tail")),
        (make_text(200, 1), make_text(200, 2)),
    ]
    pairs += [
        ("日本語の文章ですがこれは長い例", "日本語の文章ですがこれは短い例"),
        (None, ""),
    ]
    pairs += [(text, text) for text in EDGE_CASE_TEXTS]
    texts_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = texts_df.select(
        *(build_fingerprint(extract_anchors(column)).alias(column) for column in "ab")
    )
    rows = fingerprints_df.select(
        jaccard_similarity(fingerprints_df.a, fingerprints_df.b),
        fingerprint_to_hex(fingerprints_df.a),
        "a",
    ).collect()
    assert (
        rows[0][0] == pytest.approx(1 / 3, abs=0.01)
        and rows[1][0] == 0
        and 0 < rows[2][0] < 1
    )
    assert {row[0] for row in rows[3:]} == {1}
    assert all(row[1] == "".join(f"{h % 2**32:08x}" for h in row[2]) for row in rows)


def test_aligns_shifted_passage_at_correct_positions(spark):
    passage = make_text(60, "shared")
    texts = [
        (1, f"{make_text(10, 1)} {passage}"),
        (2, f"{make_text(35, 2)} {passage} {make_text(9, 3)}"),
        (3, make_text(50, 4)),
    ]
    anchors_df = make_documents_df(spark, texts).withColumn(
        "anchors", extract_anchors("text")
    )
    pairs_df = spark.createDataFrame(
        [(1, 2), (1, 2), (1, 3), (None, 2), (1, 8)], "left_id long, right_id long"
    )
    [alignment] = align_documents(pairs_df, anchors_df).collect()
    assert (
        alignment[:3] == (1, 2, 25)
        and 10 <= alignment.first <= 12
        and 63 <= alignment.last <= 65
    )
    assert align_documents(pairs_df, anchors_df.filter(lit(False))).isEmpty()


def test_aligns_every_occurrence_of_repeated_passage(spark):
    passage = make_text(60, "shared")
    texts = [
        (1, f"{make_text(10, 1)} {passage}"),
        (2, f"{passage} {make_text(40, 2)} {passage}"),
        (3, "echo " * 1000),
    ]
    anchors_df = make_documents_df(spark, texts).withColumn(
        "anchors", extract_anchors("text")
    )
    pairs_df = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 3)], "left_id long, right_id long"
    )
    alignments = align_documents(pairs_df, anchors_df).collect()
    passage_alignments = [row for row in alignments if row.left_id != 3]
    assert sorted(row[:3] for row in passage_alignments) == [
        (1, 2, -10),
        (1, 2, 90),
        (2, 1, -90),
        (2, 1, 10),
    ]
    assert (
        len({(row.n_anchors, row.last - row.first) for row in passage_alignments}) == 1
    )
    assert sum(row.n_anchors for row in alignments if row.left_id == 3) == 2 * 996 - 1
