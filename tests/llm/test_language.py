from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text
from tickloom.llm import language, queries
from tickloom.llm.language import count_ngrams, detect_language, fit_language_profiles

ALPHABETS = {"first": "aeinrst", "second": "aeoulmk", "third": "абвгдеж"}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, make_text(200, i, alphabet), lang)
        for i, (lang, alphabet) in enumerate(list(ALPHABETS.items()) * 5)
    ]
    edge_case_rows = [
        (None, "zzz qqq", None),
        (None, None, "first"),
        (99, "123", "digits"),
        rows[0],
    ]
    return fit_language_profiles(
        make_documents_df(spark, rows + edge_case_rows), size=300
    )


def predictions(spark, texts, profiles):
    return [
        tuple(row[0])
        for row in make_documents_df(spark, enumerate(texts))
        .select(detect_language("text", profiles))
        .collect()
    ]


def test_detects_language_of_held_out_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir).join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy_expr = avg((col("lang") == col("lang_pred")).cast("int"))
    held_out = result.filter("held_out")
    accuracy, count, min_score, max_score = held_out.agg(
        accuracy_expr, F.count("*"), F.min("score"), F.max("score")
    ).first()
    assert accuracy > 0.98 and count > 200 and 0 <= min_score <= max_score <= 1


def test_ngram_counts_match_reference_regardless_of_slice_size(monkeypatch):
    texts = [make_text(300, 1, "abcé") + "  A-b, 12 c", "", "Ab"]
    padded_words = [
        f" {word} " for text in texts for word in regex.findall(r"\p{L}+", text.lower())
    ]
    expected = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    unsliced_result = [array.tolist() for array in count_ngrams(texts, 4)]
    assert sorted(unsliced_result[1]) == sorted(expected.values())
    monkeypatch.setattr(language, "_SLICE", 7)
    assert [array.tolist() for array in count_ngrams(texts, 4)] == unsliced_result


def test_score_uses_normalized_out_of_place_distance(profiles):
    text = make_text(30, "new", ALPHABETS["second"]) + " xyz"
    doc_ngrams = sorted(
        zip(*count_ngrams([text], 4)), key=lambda ngram: (-ngram[1], ngram[0])
    )[:300]
    profile_ranks = {
        key: int(rank)
        for key, rank in zip(profiles.grams, profiles.ranks[:, 1])
        if rank >= 0
    }
    distance = sum(
        abs(profile_ranks[key] - rank) if key in profile_ranks else 300
        for rank, (key, _) in enumerate(doc_ngrams)
    )
    assert profiles.nearest(text) == (
        "second",
        pytest.approx(1 - distance / (300 * len(doc_ngrams))),
    )


def test_handles_edge_case_and_very_long_texts(spark, profiles):
    mixed_language_text = (
        make_text(2000, 1, ALPHABETS["first"])
        + " "
        + make_text(150_000, 2, ALPHABETS["third"])
    )
    actual = predictions(spark, [*EDGE_CASE_TEXTS, mixed_language_text], profiles)
    assert profiles.languages == ("first", "second", "third")
    assert actual[:4] == [("und", 0.0)] * 4
    assert actual[-2] == ("first", 0.0)
    assert actual[-1][0] == "third"


def test_empty_training_set_predicts_undetermined(spark):
    empty_profiles = fit_language_profiles(make_documents_df(spark, []))
    assert predictions(spark, ["some words"], empty_profiles) == [("und", 0.0)]
    assert predictions(spark, [], empty_profiles) == []


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(
            make_documents_df(spark, [(i, "some words", str(i)) for i in range(3)]),
            size=5,
            max_languages=2,
        )
