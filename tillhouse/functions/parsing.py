"""Parse raw strings into typed values. Every parser returns null for malformed input and never raises.

Spark's casts are more permissive than the delivery format (``2020-09`` as a date, full-width digits as a price),
so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FIXED_POINT_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_SCIENTIFIC_PATTERN = rf"{_FIXED_POINT_PATTERN}[eE][+-]?[0-9]+"
# Zero with any exponent, or any mantissa with a very large negative exponent. The decimal cast handles neither.
_ZERO_OR_UNDERFLOW_PATTERN = rf"[+-]?(?:0+(?:\.0*)?|\.0+)[eE][+-]?[0-9]+|{_FIXED_POINT_PATTERN}[eE]-0*[1-9][0-9]{{5,}}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse a string, date, integer or decimal value. Dates and numbers may be padded with spaces only."""
    if data_type == "string":
        return empty_to_null(text)
    value = text.try_cast(data_type)
    if data_type.startswith("decimal"):
        return (
            when(_matches_pattern(text, _FIXED_POINT_PATTERN), value)
            .when(
                _matches_pattern(text, _ZERO_OR_UNDERFLOW_PATTERN),
                lit(0).cast(data_type),
            )
            .when(_matches_pattern(text, _SCIENTIFIC_PATTERN), value)
        )
    return when(
        _matches_pattern(
            text, _DATE_PATTERN if data_type == "date" else _INTEGER_PATTERN
        ),
        value,
    )


def parse_lenient(text: Column, data_type: str) -> Column:
    """Parse a string or an integer, accepting spreadsheet-style integers padded with whitespace or written as ``1.0``."""
    if data_type == "string":
        return empty_to_null(text)
    is_number = text.rlike(rf"\A[ \t\r\n]*{_INTEGER_PATTERN}(?:\.0+)?[ \t\r\n]*\z")
    return when(is_number, substring_index(text, ".", 1).try_cast(data_type))


def is_invalid(text: Column, data_type: str) -> Column:
    """Test whether the text is non-empty but fails strict parsing as ``data_type``. The result is never null."""
    return empty_to_null(text).isNotNull() & parse_strict(text, data_type).isNull()
