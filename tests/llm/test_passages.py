import random
from collections import defaultdict
from itertools import groupby

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text, words
from tickloom.llm import queries
from tickloom.llm.passages import find_duplicate_passages, remove_duplicate_passages


def reference_passages(rows, window_size):
    """Find duplicate passages by brute force, comparing all sliding word windows across documents."""
    windows = [
        (doc_id, start, " ".join(doc_words[start : start + window_size]))
        for doc_id, doc_words in (
            (i, [w.decode() for w in (text or "").encode().split()]) for i, text in rows
        )
        for start in range(len(doc_words) - window_size + 1)
        if doc_id is not None
    ]
    doc_ids_by_window = defaultdict(set)
    duplicate_positions = defaultdict(set)
    for doc_id, _, window in windows:
        doc_ids_by_window[window].add(doc_id)
    for doc_id, start, window in windows:
        if len(doc_ids_by_window[window]) > 1:
            duplicate_positions[doc_id, doc_id > min(doc_ids_by_window[window])].update(
                range(start, start + window_size)
            )
    passages = []
    for (doc_id, seen_before), positions in duplicate_positions.items():
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        ):
            run = [position for _, position in run]
            passages.append((doc_id, run[0], run[-1] + 1, seen_before))
    return sorted(passages)


@pytest.mark.parametrize(
    ("size", "seed_words", "crowd"),
    [(12, 3, 10**6), (12, 3, 8), (6, 1, 10**6), (4, 4, 3)],
)
def test_passages_match_brute_force_reference(
    spark, spread_out, size, seed_words, crowd
):
    rng = random.Random(size)
    source_words = words(120, "source")

    def make_fragment():
        start = rng.randrange(100)
        return source_words[start : start + rng.randint(3, 25)] + rng.choices(
            "xy", k=rng.randint(0, 8)
        )

    rows = [
        (
            i - 20,
            rng.choice([" ", "\n", " \t"]).join(
                make_fragment() + make_fragment() + make_fragment()
            ),
        )
        for i in range(60)
    ]
    rows += [
        (100, "x " * 40),
        (101, "x " * 15),
        (102, "q r " * 30),
        (None, rows[0][1]),
        rows[1],
        (103, rows[2][1]),
    ]
    rows += [
        (105, "s " + "q r " * 9 + "t"),
        (106, "u v w " * 20 + "x " * 30),
        (107, "w u v " * 5),
    ]
    rows += [(104, make_text(40, "own"))] * 2 + list(enumerate(EDGE_CASE_TEXTS, 200))
    actual = find_duplicate_passages(
        make_documents_df(spark, rows), size, seed_words, crowd
    ).collect()
    assert sorted(map(tuple, actual)) == reference_passages(rows, size)


def test_sample_corpus_passages_match_brute_force_reference(spark, sample_dir):
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.deduplicated_passages(spark, sample_dir).collect()
    assert sorted(
        (row.doc_id, *passage) for row in rows for passage in row.passages
    ) == reference_passages(texts.items(), 50)
    assert len(rows) == len(texts)
    assert all(
        len(texts[row.doc_id].split()) - len(row.text.split()) == row.removed_words
        for row in rows
    )


def test_removes_only_later_duplicates_meeting_min_length(spark):
    min_length_text = make_text(50, "fifty", "éab")
    short_text = make_text(49, "short")
    long_text = make_text(100_000, "long")
    rows = [
        (1, f"a {min_length_text} b {short_text}"),
        (2, f" {long_text}\n{min_length_text}\n\nc {short_text}"),
        (3, min_length_text),
        (4, None),
        (5, ""),
    ]
    docs = make_documents_df(spark, rows)
    actual = dict(
        remove_duplicate_passages(docs, find_duplicate_passages(docs))
        .select("doc_id", "text")
        .collect()
    )
    assert actual == {
        1: rows[0][1],
        2: f" {long_text}\nc {short_text}",
        3: "",
        4: None,
        5: "",
    }


def test_handles_empty_corpus(spark):
    docs = make_documents_df(spark, [])
    assert (
        remove_duplicate_passages(docs, find_duplicate_passages(docs)).collect() == []
    )
