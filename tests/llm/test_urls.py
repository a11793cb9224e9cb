"""URL classifier tests. All URLs are synthetic."""

import re

import pytest

from tests.llm.corpus import table, words
from tests.support import get_physical_plan
from tickloom.llm.urls import UrlRule, fit_url_model, classify_urls

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed):
    topics = [
        ("casino", True),
        ("pills", True),
        ("library", False),
        ("garden", False),
        ("", False),
    ] * 40
    templates = [
        "https://{0}-{1}.example/{2}",
        "http://www.{1}.example/{0}/{2}",
        "https://{1}{0}.example",
    ] * 70
    names = words(len(topics), seed)
    return [
        (templates[i].format(topic, names[i], i), blocked)
        for i, (topic, blocked) in enumerate(topics)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_urls("train")
    return fit_url_model(
        table(
            spark,
            [*rows, rows[0], (None, True), ("http://a/", None), ("", False)],
            LABELLED_URL_SCHEMA,
        )
    )


def test_classifies_unseen_urls_without_python_udf_or_shuffle(spark, model):
    classified_df = classify_urls(
        table(spark, make_labelled_urls("unseen"), LABELLED_URL_SCHEMA), model
    )
    assert not re.search("EvalPython|Exchange", get_physical_plan(classified_df))
    assert all(
        row.blocked == (row.verdict == "block") for row in classified_df.collect()
    )


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "site.com", "/en/"),
        UrlRule("allow", "www.site.com", "/en/"),
    ]
    long_path = "/en/" + "é" * 300_000
    cases = [
        ("https://casino.com/casino", "casino.com", "/casino", "com/", "allow"),
        ("https://casino.com?x=/", "casino.com", "", None, "block"),
        (
            "HTTP://A.Site.COM/en/X?u=a://b/#c",
            "a.site.com",
            "/en/X",
            "site.com/en/",
            "block",
        ),
        (
            "x://m.www.site.com/en/#",
            "m.www.site.com",
            "/en/",
            "www.site.com/en/",
            "allow",
        ),
        ("://offsite.com/en/\n", "offsite.com", "/en/\n", "com/", "allow"),
        ("http://É.site.com/EN/", "É.site.com", "/EN/", "com/", "allow"),
        ("http://site.com" + long_path, "site.com", long_path, "site.com/en/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "site.com/en/")],
    ]
    urls_df = table(spark, [case[:1] for case in cases], "url string")
    classified_df = classify_urls(
        urls_df, model, [*rules, UrlRule("block", "com")]
    ).select("url", "host", "path", "rule", "verdict")
    assert list(map(tuple, classified_df.collect())) == cases


def test_empty_tables(spark):
    empty_df = table(spark, [], LABELLED_URL_SCHEMA)
    model = fit_url_model(empty_df)
    assert classify_urls(empty_df, model).collect() == []
    row = classify_urls(
        table(spark, [("http://casino.example/",)], "url string"), model
    ).first()
    assert (row.block_probability, row.verdict) == (0.5, "allow")
