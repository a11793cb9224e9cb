"""Toxicity classifier tests. The abusive words are synthetic placeholders."""

import random

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text, table, words
from tickloom.llm.logistic import SparseFeatures
from tickloom.llm.toxicity import (
    category_probabilities,
    fit_toxicity_chain,
    fit_chain_classifiers,
)

LABEL_SCHEMA = "doc_id long, insult int, threat int"


def example(seed):
    rng = random.Random(seed)
    is_insult = rng.random() < 0.3
    is_threat = is_insult and rng.random() < 0.5
    abusive_words = ["zorkl" + rng.choice(["y", "s", "ing"])] * is_insult + [
        "wumpy"
    ] * is_threat
    return (
        " ".join([make_text(rng.randint(10, 80), seed), *abusive_words]),
        int(is_insult),
        int(is_threat),
    )


def probabilities(spark, texts, chain):
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select(category_probabilities("text", chain))
        .collect()
    )
    return np.array([row[0] for row in rows])


def test_chain_classifies_unseen_edge_case_and_long_texts(spark):
    train_examples = [(i, *example(i)) for i in range(400)]
    docs = [(i, text) for i, text, *_ in train_examples + train_examples[:5]] + [
        (None, "wumpy"),
        (900, None),
        (901, ""),
    ]
    labels = [(i, *flags) for i, _, *flags in train_examples + train_examples[:5]]
    labels += [(None, 1, 1), (900, 0, None), (901, None, None), (5000, 1, 1)]
    chain = fit_toxicity_chain(
        make_documents_df(spark, docs),
        table(spark, labels, LABEL_SCHEMA),
        ["insult", "threat"],
        max_examples=300,
    )

    test_examples = [example(i) for i in range(1000, 1200)]
    test_examples += [(text, 0, 0) for text in EDGE_CASE_TEXTS]
    filler = "abc def " * 100_000
    test_examples += [(filler, 0, 0), (filler + "ZORKLS wumpy", 1, 1)]
    probs = probabilities(spark, [text for text, *_ in test_examples], chain)
    assert (probs > 0.5).tolist() == [
        [insult == 1, threat == 1] for _, insult, threat in test_examples
    ]


def test_detects_abusive_words_outside_top_terms(spark):
    abusive_words = sorted(set(words(1200, "abusive", "nopqrstuvwxyz")))
    rng = random.Random(0)
    benign_words = words(50, "harmless")
    train_examples = [(word, 1) for word in abusive_words * 12] + [
        (rng.choice(benign_words), 0) for _ in range(15_000)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{rng.choice(benign_words)} {word}")
            for i, (word, _) in enumerate(train_examples)
        ],
    )
    labels_df = table(
        spark,
        [(i, label, 0) for i, (_, label) in enumerate(train_examples)],
        LABEL_SCHEMA,
    )
    chain = fit_toxicity_chain(docs_df, labels_df, ["insult"])

    is_toxic = (
        chain.probabilities(
            [f"{benign_words[0]} {word}" for word in abusive_words + benign_words]
        )[:, 0]
        > 0.5
    )
    assert (
        is_toxic[: len(abusive_words)].sum(),
        is_toxic[len(abusive_words) :].sum(),
    ) == (len(abusive_words), 0)
    assert chain.weights.shape[1] < len(chain.terms)


def test_empty_training_set_predicts_zero_toxicity(spark):
    chain = fit_toxicity_chain(
        make_documents_df(spark, []),
        table(spark, [], LABEL_SCHEMA),
        ["insult", "threat"],
    )
    assert probabilities(spark, ["zorkly wumpy", None], chain).tolist() == [
        [0, 0],
        [0, 0],
    ]
    assert not len(probabilities(spark, [], chain))


def test_downstream_classifier_uses_upstream_prediction():
    signal = np.random.default_rng(0).normal(size=(600, 1))
    targets = np.repeat(signal > 0, 2, axis=1).astype(int)
    weights = fit_chain_classifiers(
        SparseFeatures.intercept(600).with_dense(signal),
        targets,
        np.arange(600) % 5,
        penalty=1.0,
    )
    assert weights[1, 2] > 2 and not weights[0, 2:].any()


def test_overfitted_upstream_classifier_gets_low_weight():
    one_hot_features = SparseFeatures.intercept(600).with_sets(
        np.ones(600, int), np.arange(600), 600
    )
    targets = np.repeat(np.random.default_rng(0).integers(0, 2, (600, 1)), 2, axis=1)
    weights = fit_chain_classifiers(
        one_hot_features, targets, np.arange(600) % 5, penalty=1.0
    )
    assert weights[1, 601] < 0.5
