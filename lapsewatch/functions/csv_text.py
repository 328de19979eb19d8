"""Strict parsing of single-line CSV records.

Spark's CSV reader tolerates stray quotes, supports only one null token and reduces the precision of
long decimals. Malformed booking lines must be rejected individually instead, so fields are
validated with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Field values that are parsed as null, whether quoted or unquoted.
NULL_TOKENS = ("", "NaN", "N/A", "NULL")

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A-?\d+\z"
_NUMBER = r"\A-?\d+(?:\.\d+)?\z"
_AMOUNT = r"\A-?\d{1,10}(?:\.\d{1,2})?\z"
_PATTERNS = {"bigint": _INTEGER, "double": _NUMBER, "decimal(12,2)": _AMOUNT}


def has_line_break(line: Column) -> Column:
    """Return whether the line contains a line feed or carriage return."""
    return line.contains("\n") | line.contains("\r")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), raw_fields
    )


def field_text(field: Column) -> Column:
    """Unquote a field, returning null if it is one of ``NULL_TOKENS``."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_null = array_contains(
        lit([*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]), field
    )
    return when(is_null, None).when(field.startswith('"'), unquoted).otherwise(field)


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``. Numbers must use plain notation and fit, or the result is null."""
    if data_type == "string":
        return text
    return when(text.rlike(_PATTERNS[data_type]), text.try_cast(data_type))
