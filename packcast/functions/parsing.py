"""Strict string parsers that return null for malformed input.

Spark's built-in casts are too lenient for raw input files: they accept padding, signs, exponents
and incomplete dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, length, lit, substr, when


def strip(text: Column, characters: str) -> Column:
    """Trim the given characters from both ends of a string."""
    return btrim(text, lit(characters))


def unquote(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    is_quoted = text.startswith('"') & text.endswith('"') & (length(text) > 1)
    return when(is_quoted, substr(text, lit(2), length(text) - 2)).otherwise(text)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a signed 64-bit integer."""
    return _cast_if_matches(text, "-?[0-9]+", "long")


def parse_code(text: Column) -> Column:
    """Parse an identifier of 1 to 18 ASCII digits."""
    return _cast_if_matches(text, "[0-9]{1,18}", "long")


def parse_number(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign and fractional part as a double."""
    return _cast_if_matches(text, r"-?[0-9]+(\.[0-9]+)?", "double")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
