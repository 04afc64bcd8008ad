"""Strict parsers for raw feeds. Malformed input returns null instead of raising, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d"


def parse_date(text: Column | str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_matching(text, _DATE, "date")


def parse_minute_timestamp(text: Column | str) -> Column:
    """Parse a valid timestamp without time zone in ``yyyy-MM-dd HH:mm`` format."""
    return _cast_matching(text, f"{_DATE} {_TIME}", "timestamp_ntz")


def parse_hour(text: Column | str) -> Column:
    """Parse an hour from 0 to 23, allowing leading zeros."""
    return _cast_matching(text, r"0*(?:1?\d|2[0-3])", "int")


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse an unsigned integer of 1 to 9 digits."""
    return _cast_matching(text, r"\d{1,9}", "int")


def parse_unsigned_bigint(text: Column | str) -> Column:
    """Parse an unsigned integer of 1 to 18 digits."""
    return _cast_matching(text, r"\d{1,18}", "bigint")


def parse_plain_decimal(text: Column | str) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return _cast_matching(text, r"-?\d+(?:\.\d+)?", "double")


def parse_number(text: Column | str) -> Column:
    """Parse a number in decimal or scientific notation, rejecting NaN and infinity literals."""
    return _cast_matching(
        text, r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?", "double"
    )


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. NaN must be removed because Spark orders it above all numbers."""
    return F.when(F.abs(number) < float("inf"), _to_column(number))


def _cast_matching(text: Column | str, pattern: str, data_type: str) -> Column:
    text = _to_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
