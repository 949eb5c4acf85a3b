"""Strict JSON parsing with Spark's VARIANT type, which distinguishes missing keys from nulls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get_json_object,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_INTEGER_PATTERN = r"^-?[0-9]+\z"

# Non-whitespace control characters, which Spark's numeric cast would trim like whitespace.
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0e-\x1f\x7f]"

# Maps the first three letters of a VARIANT value's SQL type to its JSON type.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"""

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_ENTRY_DEPTH = 12

# Spark's parser rejects valid JSON over its limits on document, key or number length, or depth.
_MAX_TEXT_LENGTH = 16 * 2**20
_PARSER_LIMIT_PATTERN = r'"[^"]{50001,}+"\s*:|[\[:,]\s*+-?[0-9.]{1001}|\[{999}'


def parse_json_strict(text: Column, data_type: str = "variant") -> Column:
    """Parse ``text`` as the SQL type ``data_type``; null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    parsed as ``[text, sentinel]``, using its own hash as the sentinel. The sentinel is the second
    element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return _evaluate_once(
        try_parse_json(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", data_type),
        ),
    )


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether a parse failure could be due to the parser's size or nesting limits."""
    return (octet_length(text) > _MAX_TEXT_LENGTH) | text.rlike(_PARSER_LIMIT_PATTERN)


def extract_raw_entries(document: Column, key: str) -> Column:
    """Extract the raw text of each element of the array at ``key`` in a valid JSON object.

    Extraction stops before the first element nested more than twelve levels deep.
    """
    nested_pattern = "(?!)"
    for _ in range(_MAX_ENTRY_DEPTH):
        nested_pattern = (
            rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]'
        )
    value_pattern = rf"(?:{_STRING_PATTERN}|{nested_pattern}|[-+.\w]++)"
    other_members_pattern = (
        rf'(?:(?!"{key}"){_STRING_PATTERN}\s*+:\s*+{value_pattern}\s*+,\s*+)*+'
    )
    prefix_pattern = rf'\A\s*+\{{\s*+{other_members_pattern}"{key}"\s*+:\s*+\['
    return regexp_extract_all(
        document, lit(rf"\G(?:{prefix_pattern}|\s*+,)\s*+({value_pattern})"), 1
    )


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if missing."""
    return try_element_at(expr(_JSON_TYPES), substring(schema_of_variant(value), 1, 3))


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_id(value: Column) -> Column:
    """Parse a 64-bit ID from a JSON integer or integer string."""
    sql_type = schema_of_variant(value)
    is_integer_string = (sql_type == "STRING") & value.try_cast("string").rlike(
        _INTEGER_PATTERN
    )
    return when((sql_type == "BIGINT") | is_integer_string, value.try_cast("bigint"))


def may_contain_control_chars(document: Column) -> Column:
    """Check whether any string in a JSON document could contain a control character."""
    return document.contains("\\") | document.contains("\x7f")


def json_count(value: Column, check_control_chars: Column) -> Column:
    """Parse a 64-bit count from a digit string, a number (truncated) or a boolean.

    ``check_control_chars`` is :func:`may_contain_control_chars` applied to the source document.
    """
    has_control_chars = check_control_chars & value.try_cast("string").rlike(
        _CONTROL_CHAR_PATTERN
    )
    return when(~has_control_chars, value.try_cast("bigint"))


def json_label(value: Column, document: Column, key: str) -> Column:
    """Return the string or integer ``value``, found at ``key`` in ``document``, as a string.

    Numbers are read from the raw document because VARIANT does not distinguish 1.0 from 1.
    """
    digits = regexp_substr(get_json_object(document, f"$.{key}"), lit(_INTEGER_PATTERN))
    return coalesce(json_string(value), when(json_type(value) == "number", digits))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
