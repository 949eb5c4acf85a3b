"""Strict parsers for IDs, timestamps and CSV fields. Malformed input yields null, not an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

_ID_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# yyyy-MM-dd, optionally followed by HH:mm[:ss[.fraction]] and a time zone.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)
_PLAIN_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")

# One field and its trailing ';'. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?[^;]*+);'
# A line with no ';' inside quotes, which is safe to split on the delimiter.
_NO_QUOTED_DELIMITER_PATTERN = r'^(?:[^"]*+"[^";]*+")*+[^"]*+\z'
# A line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^;]*+;)*+"(?:[^"]++|"")*+\z'


def read_id(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def read_time(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC if it has no offset.

    A plain cast would also accept ``2022`` and ``2022-1-5``, reject an offset after ``HH:mm``,
    and default to the session time zone.
    """
    length = octet_length(text)
    sign = substring(text, -6, 1)
    has_offset = (length > _PLAIN_TIMESTAMP_LENGTH) & sign.isin("+", "-")
    local_length = length - when(has_offset, 6).when(text.endswith("Z"), 1).otherwise(0)
    padded = concat(
        left(text, local_length), substr(lit(" 00:00:00"), local_length - 9)
    )
    as_utc = concat(
        when(length == _PLAIN_TIMESTAMP_LENGTH, text).otherwise(padded), lit("Z")
    )
    hours, minutes = (
        concat(sign, substring(text, pos, 2)).cast("bigint") for pos in (-5, -2)
    )
    offset_micros = when(has_offset, (hours * 60 + minutes) * 60_000_000).otherwise(0)
    timestamp = timestamp_micros(
        unix_micros(as_utc.try_cast("timestamp")) - offset_micros
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp)


def split_fields(line: Column) -> Column:
    """Split a line on each ``;`` outside double quotes, preserving the quotes.

    Unlike ``from_csv``, this distinguishes empty fields from missing trailing fields.
    """
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(";")), lit(_FIELD_PATTERN), 1
    )
    needs_quote_handling = line.contains('"') & ~line.rlike(
        _NO_QUOTED_DELIMITER_PATTERN
    )
    return when(needs_quote_handling, quote_aware_fields).otherwise(split(line, ";"))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a CSV record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def strip_trailing_cr(line: Column) -> Column:
    """Strip the carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """If a CSV field is quoted, strip the enclosing quotes and unescape doubled ones."""
    inner = substr(field, lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
