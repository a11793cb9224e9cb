"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit, regexp_count

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_physical_plan
from tickloom.llm import queries
from tickloom.llm.pii import detect_pii, redact_spans


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
}

TEXT_FRAGMENTS = [
    *(
        "a@b.c",
        "x.y+z@mail.example.org",
        "1.2.3.4",
        "256.1.1.1",
        "0000000000255.0.0.1",
        "99999999999.1.1.1",
    ),
    *(
        "4111 1111 1111 1111",
        "4111111111111112",
        "5500-0000-0000-0004",
        "+1 (202) 555-0143",
        "+4 12",
        "٤١١",
    ),
    *" .-_@+(\né😀7",
]


def reference_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def apply(spark, texts, column):
    return [
        row[0]
        for row in make_documents_df(spark, enumerate(texts)).select(column).collect()
    ]


def test_base_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", texts[0]]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_spans(texts[row.doc_id])
        assert row.spans == ",".join(expected), texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.75)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "at 10.0.0.1": [("ip", 0.625)],
        "é" * 40 + " Server 10.0.0.1": [("ip", 0.875)],
        "10.0.0.1 is the version": [("ip", 0.5)],
        "server" + " far" * 20 + " 10.0.0.1": [("ip", 0.625)],
        "see 078-05-1120": [],
        "my SSN is 078-05-1120": [("ssn", 0.5)],
        "my SSN is 666-05-1120": [],
        "call 202-555-0143": [("local_phone", 0.5)],
        "call about order 202-555-0143": [],
    }
    actual = apply(spark, cases, detect_pii("text"))
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        cases.values()
    )


def test_iban_span_excludes_trailing_uppercase_text_and_digits(spark):
    cases = {
        "BE68 5390 0754 7034 BIC ABCDBEBB": "<IBAN> BIC ABCDBEBB",
        "AT611904300234573201 EUR": "<IBAN> EUR",
        "ES91 2100 0418 4502 0005 1332 2024": "<IBAN> 2024",
        "DE89 3704 0044 0532 0130 00 EUR": "<IBAN> EUR",
    }
    assert apply(spark, cases, redact_spans("text", detect_pii("text"))) == list(
        cases.values()
    )


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "😀 a@b.c, é 1.2.3.4": "😀 <EMAIL>, é <IP>",
        "1.2.3.4@example.org x": "<EMAIL> x",
        "+378 282 246 310 005!": "<PHONE>!",
        "4111111111111112 stays": "4111111111111112 stays",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert apply(spark, cases, redact_spans("text", detect_pii("text"))) == list(
        cases.values()
    )
    assert apply(spark, [], redact_spans("text", detect_pii("text"))) == []


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("a" * 10**6 + " a@b.c", 1),
        ("1" * 10**6, 0),
        ("a@" + "b." * 300_000 + "c", 1),
        ("é a@b.c " * 50_000, 50_000),
    ],
    ids=["letters", "digits", "labels", "many spans"],
)
def test_very_long_texts_do_not_hang_or_overflow(spark, text, spans):
    placeholder_count = regexp_count(
        redact_spans("text", detect_pii("text")), lit("<EMAIL>")
    )
    assert apply(spark, [text], placeholder_count) == [spans]
