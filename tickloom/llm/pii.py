"""Detect and redact personally identifiable information (PII) with built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words raise or lower each span's score. Every step works within a row, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from tickloom.functions.evaluation import let
from tickloom.llm.expressions import sanitize_text, prefix_scan

# Bytes searched for context words on each side of a span, and the score adjustments for a match.
CONTEXT_BYTES = 48
CONTEXT_BOOST = 0.25
CONTEXT_PENALTY = 0.125

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Countries whose IBANs end in a full group of four characters, keyed by IBAN length (ISO 13616).
# Only the length separates these from the text that follows; all other IBANs end in a shorter group.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        kind: Type name used in spans and placeholders.
        pattern: Java regular expression whose leftmost non-overlapping matches are the candidates.
        confirms: Candidate validator. A candidate that fails is dropped, not retried as a shorter match.
        score: Base score of a validated span, before context adjustments.
        supporting: Context words that add `CONTEXT_BOOST` to the score.
        opposing: Context words that subtract `CONTEXT_PENALTY` from the score.
        clue: Cheap prefilter pattern used to skip texts. It must match every text that contains a candidate.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    clue: str = ""


def passes_luhn(candidate: Column) -> Column:
    """Check whether the digits of `candidate` end in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(
        reverse(regexp_extract_all(candidate, lit("[0-9]"), 0)), weight_digit
    )
    return aggregate(weighted_digits, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(candidate: Column) -> Column:
    """Check whether an IBAN's two check digits are valid (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(candidate, lit(5)), F.left(candidate, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _count_digits(candidate: Column) -> Column:
    return F.length(regexp_replace(candidate, "[^0-9]", ""))


def _has_valid_octets(candidate: Column) -> Column:
    return forall(
        split(candidate, r"\."),
        lambda octet: coalesce(octet.try_cast("int"), lit(256)) < 256,
    )


def _iban_pattern() -> str:
    group = r"(?:\x20?[A-Z0-9]{4})"
    full = (
        rf"(?<=(?:{countries})..){group}{{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    )
    bodies = "|".join([*full, rf"{group}{{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"])
    return rf"(?<!\w)[A-Z]{{2}}[0-9]{{2}}(?:{bodies})(?!\w)"


# Quantifiers are possessive, and a run of characters is matched only from its start or from the end of
# the previous match. This finds the same matches in linear time and avoids recursion on very long runs.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda candidate: lit(True),
        score=0.75,
        supporting=("email", "e-mail", "mail", "contact", "write"),
        clue="@",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_has_valid_octets,
        score=0.625,
        supporting=("ip", "address", "host", "server", "client", "login"),
        opposing=("version", "release", "build", "section"),
        clue="[0-9]",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        confirms=lambda candidate: _count_digits(candidate).between(12, 19)
        & passes_luhn(candidate),
        score=0.75,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "expires",
            "cvv",
        ),
        opposing=("order", "invoice", "tracking", "serial", "isbn"),
        clue="[0-9]",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirms=lambda candidate: _count_digits(candidate).between(9, 15),
        score=0.625,
        supporting=("phone", "telephone", "tel", "mobile", "call", "fax"),
        clue="[0-9]",
    ),
    Recognizer(
        kind="iban",
        pattern=_iban_pattern(),
        confirms=lambda candidate: (F.length(replace(candidate, lit(" "))) >= 15)
        & passes_mod_97(candidate),
        score=0.75,
        supporting=("iban", "account", "bank", "transfer"),
        clue="[0-9]",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=lambda candidate: ~candidate.rlike("^(000|666|9)|-00-|0000$"),
        score=0.25,
        supporting=("ssn", "social security", "taxpayer"),
        opposing=("order", "invoice", "part"),
        clue="[0-9]",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        confirms=lambda candidate: candidate.rlike(r"^\(?[2-9]"),
        score=0.25,
        supporting=("phone", "telephone", "tel", "mobile", "call", "fax"),
        opposing=("order", "invoice", "part"),
        clue="[0-9]",
    ),
)


def detect_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the validated PII spans in the full text that score at least `min_score`, as an array of structs.

    Each span has a `kind`, a `score`, code point offsets `start` and `end` (exclusive), and the
    corresponding byte offsets `first_byte` and `end_byte`. Spans are sorted by start, then by
    recognizer order; spans of different types may overlap. Null or empty text has no spans.

    With the defaults, context cannot rule out an email, IP address, card, international phone number
    or IBAN. SSNs and local phone numbers have no checksum or prefix, so they need a supporting word.
    """
    prefilters = sorted({recognizer.clue for recognizer in recognizers})

    def run_recognizers(doc: Column) -> Column:
        spans_by_kind = [
            when(
                doc["clues"][prefilters.index(recognizer.clue)],
                _find_spans(doc, recognizer, rank),
            )
            for rank, recognizer in enumerate(recognizers)
        ]
        spans = flatten(
            F.filter(array(*spans_by_kind), lambda kind_spans: kind_spans.isNotNull())
        )
        return sort_array(F.filter(spans, lambda span: span["score"] >= min_score))

    def scan_text(text: Column) -> Column:
        hits = array(*(text.rlike(prefilter) for prefilter in prefilters))
        return let(
            struct(
                text.alias("text"),
                text.cast("binary").alias("bytes"),
                hits.alias("clues"),
            ),
            run_recognizers,
        )

    return let(sanitize_text(text), scan_text)


def redact_spans(text: Column | str, spans: Column) -> Column:
    """Replace each of the `spans` in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans share the first span's placeholder. Text without spans, including null, is unchanged.
    """

    def rewrite(raw: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substr(raw, start + 1, end - start).cast("string")

        def build_segment(span: Column, i: Column) -> Column:
            offset = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["first_byte"] >= offset,
                concat(slice_text(offset, span["first_byte"]), placeholder),
            )

        trailing_text = slice_text(element_at(max_ends, -1), F.length(raw))
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    def redact(spans: Column) -> Column:
        max_ends = prefix_scan(
            transform(spans, lambda span: span["end_byte"]), greatest
        )
        raw = sanitize_text(text).cast("binary")
        return when(
            size(spans) > 0,
            let(raw, lambda raw: let(max_ends, lambda ends: rewrite(raw, spans, ends))),
        )

    return coalesce(let(spans, redact), text)


def _find_spans(doc: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per candidate (null where validation fails), or null if there are no candidates."""

    def measure(segment: Column) -> Column:
        return struct(
            F.length(segment).alias("characters"), octet_length(segment).alias("bytes")
        )

    def add_sizes(left: Column, right: Column) -> Column:
        return struct(
            *(
                (left[unit] + right[unit]).alias(unit)
                for unit in ("characters", "bytes")
            )
        )

    def build_span(candidate: Column, end: Column) -> Column:
        first_byte = end["bytes"] - octet_length(candidate)
        fields = {
            "start": end["characters"] - F.length(candidate),
            "rank": lit(rank),
            "end": end["characters"],
            "kind": lit(recognizer.kind),
            "score": _confidence_score(
                recognizer, _extract_context(doc["bytes"], first_byte, end["bytes"])
            ),
            "first_byte": first_byte,
            "end_byte": end["bytes"],
        }
        span = struct(*(value.alias(name) for name, value in fields.items()))
        return when(recognizer.confirms(candidate), span)

    def locate_candidates(candidates: Column) -> Column:
        # The text alternates between gaps and candidates, so a prefix sum of their sizes gives the offsets.
        gaps = F.slice(split(doc["text"], recognizer.pattern), 1, size(candidates))
        ends = prefix_scan(
            zip_with(gaps, candidates, lambda gap, match: measure(concat(gap, match))),
            add_sizes,
        )
        return when(size(candidates) > 0, zip_with(candidates, ends, build_span))

    return let(
        regexp_extract_all(doc["text"], lit(recognizer.pattern), 0), locate_candidates
    )


def _extract_context(raw: Column, first_byte: Column, end_byte: Column) -> Column:
    """Return the text around a span, sliced by byte offset because character offsets require a scan."""
    bytes_before = least(first_byte, lit(CONTEXT_BYTES))
    before = substr(raw, first_byte - bytes_before + 1, bytes_before)
    after = substr(raw, end_byte + 1, lit(CONTEXT_BYTES))
    return concat_ws("\n", sanitize_text(before), sanitize_text(after))


def _confidence_score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.supporting, CONTEXT_BOOST),
        (recognizer.opposing, -CONTEXT_PENALTY),
    ):
        if words:
            has_context_word = context.rlike(
                rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
            )
            score += when(has_context_word, adjustment).otherwise(0.0)
    return least(score, lit(1.0))
