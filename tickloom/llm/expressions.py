"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    transform,
    when,
)

from tickloom.functions.evaluation import let

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def word_count(text: Column | str) -> Column:
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using the associative function `combine`.

    Doubling the stride on each pass takes O(n log n), whereas repeated appends would take O(n^2).
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda total, i: when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return let(values, scan)


def indices(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def large_literal(value: list, data_type: str) -> Column:
    """Build a large literal that is sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value)), data_type)
