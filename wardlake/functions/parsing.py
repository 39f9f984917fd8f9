"""Strict parsers for numbers, dates and timestamps stored as strings. Invalid input becomes null.

Spark's casts alone are too lenient: they accept `NaN`, `1d`, `0x1p3` and partial dates.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?\d++\s*\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # The modulo changes only infinities, into NaN. A conditional would evaluate `number` twice.
    return F.nanvl(number % math.inf, F.lit(None))


def read_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, exponent and outer whitespace."""
    return finite_or_null(_cast_if_matches(text, _NUMBER_PATTERN, "double"))


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and outer whitespace. `34.0` is invalid."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def read_long(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and outer whitespace."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def read_boolean(text: Column) -> Column:
    """Parse exactly `true` or `false`, ignoring case."""
    return _cast_if_matches(text, r"(?i)\A(?:true|false)\z", "boolean")


def read_id(text: Column) -> Column:
    """Parse a 64-bit integer ID, allowing a sign but no whitespace."""
    return _cast_if_matches(text, r"\A[+-]?\d++\z", "bigint")


def read_date(text: Column) -> Column:
    """Parse a valid date in the exact format `yyyy-MM-dd`."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def read_timestamp(text: Column) -> Column:
    """Parse a valid `timestamp_ntz` in the exact format `yyyy-MM-dd HH:mm:ss`."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


PARSERS = {
    "double": read_number,
    "int": read_integer,
    "bigint": read_id,
    "date": read_date,
    "timestamp_ntz": read_timestamp,
}


def parse_or_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Convert a column to a type in `PARSERS`, parsing strings strictly and casting other types."""
    if source_type == "string":
        return PARSERS[target_type](value)
    converted = value.try_cast(target_type)
    return finite_or_null(converted) if target_type == "double" else converted
