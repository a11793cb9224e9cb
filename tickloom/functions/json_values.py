"""Strict JSON parsing.

On its own, `from_json` is too permissive for validation: it coerces 7 to the string "7", accepts a single
object as an array, returns partial results for malformed documents and ignores trailing content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tickloom.functions.prices import is_finite

_END_SENTINEL = "end_of_the_tickloom_document"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty_text",
}
_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def with_json_object(
    rows: DataFrame, name: str, text: Column, fields: str
) -> DataFrame:
    """Add the struct column `name` with the given DDL `fields`; null unless `text` is one valid JSON object.

    Fields that are missing or do not match their declared type are null.
    """
    element_schema = f"struct<{fields}, {_END_SENTINEL}: boolean>"
    fallback = _try_parse_object(_try_parse_document(text), element_schema)
    return _with_parsed_json(rows, name, text, element_schema, fallback, in_array=False)


def with_objects(rows: DataFrame, name: str, text: Column, fields: str) -> DataFrame:
    """Like `with_json_object`, but parse a JSON array. Elements that are not objects are null."""
    element_schema = f"struct<{fields}, {_END_SENTINEL}: boolean>"
    values = try_variant_get(_try_parse_document(text), "$", "array<variant>")
    fallback = transform(values, lambda value: _try_parse_object(value, element_schema))
    return _with_parsed_json(rows, name, text, element_schema, fallback, in_array=True)


def json_string(field: Column) -> Column:
    """Return the text of a `variant` field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.cast("string"))


def json_number(field: Column) -> Column:
    """Return the value of a `double` field if it is finite, otherwise null."""
    return when(is_finite(field), field)


def json_decimal(field: Column) -> Column:
    """Cast a `string` field to double if it is a finite number, quoted or not; otherwise return null."""
    return json_number(when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double")))


def _with_parsed_json(
    rows: DataFrame,
    name: str,
    text: Column,
    element_schema: str,
    fallback: Column,
    in_array: bool,
) -> DataFrame:
    """Parse with a single-pass fast path, using `fallback` for the few records with parse errors.

    The text is wrapped in an array followed by a sentinel. Finding the sentinel second rules out trailing content.
    """
    pair = col(name)["pair"]
    schema = element_schema
    sentinel_json = f'{{"{_END_SENTINEL}":true}}'
    parsed_sentinel = get(pair, 1)
    if in_array:
        schema = f"array<{schema}>"
        sentinel_json = f"[{sentinel_json}]"
        parsed_sentinel = get(parsed_sentinel, 0)
    wrapped_json = concat(lit('{"pair":['), text, lit(f",{sentinel_json}]}}"))
    fast_path = from_json(
        wrapped_json, f"pair array<{schema}>, faulty_text string", _STRICT_JSON_OPTIONS
    )
    is_valid = (
        parsed_sentinel[_END_SENTINEL]
        & (size(pair) == 2)
        & col(name)["faulty_text"].isNull()
    )
    result = when(is_valid, get(pair, 0)).when(col(name).isNotNull(), fallback)
    return rows.withColumn(name, fast_path).withColumn(name, result)


def _try_parse_document(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON document."""
    pair = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_single_document = try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
    is_single_document &= try_variant_get(pair, "$[2]", "variant").isNull()
    return when(is_single_document, try_variant_get(pair, "$[0]", "variant"))


def _try_parse_object(value: Column, schema: str) -> Column:
    text = to_json(value)
    return when(text.startswith("{"), from_json(text, schema))
