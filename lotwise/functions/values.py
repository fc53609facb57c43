"""Strict parsers for JSON and CSV field values.

A null or empty value is *missing*. A value that is present but invalid for its type, such as
``n/a``, ``27,4`` or a lot count of ``12.5``, is *unparseable*. Both parse to null, and
:func:`is_unparseable` distinguishes them. Spark's casts alone are too lenient: they accept
``NaN``, ``1d`` and ``2020-1``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"


def as_text(raw: Column) -> Column:
    """Return the string with case and whitespace preserved, or null if it is empty."""
    return F.when(raw != "", raw)


def as_time(raw: Column) -> Column:
    """Parse a wall-clock timestamp, ignoring any UTC offset. A date alone means midnight."""
    return F.when(
        raw.rlike(_TIMESTAMP_PATTERN), raw.substr(1, 19).try_cast("timestamp_ntz")
    )


def as_count(raw: Column) -> Column:
    """Parse a signed 32-bit integer."""
    return F.when(raw.rlike(_INTEGER_PATTERN), raw.try_cast("int"))


def as_number(raw: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = raw.try_cast("double")
    return F.when(raw.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


_PARSERS = {
    "string": as_text,
    "timestamp_ntz": as_time,
    "int": as_count,
    "double": as_number,
}


def parse_as(raw: Column, data_type: str) -> Column:
    """Parse a string column as ``data_type``."""
    return _PARSERS[data_type](raw)


def is_missing(raw: Column) -> Column:
    """Check whether a value is null or empty."""
    return raw.isNull() | (raw == "")


def is_unparseable(raw: Column, data_type: str) -> Column:
    """Check whether a value is present but cannot be parsed as ``data_type``."""
    return ~is_missing(raw) & parse_as(raw, data_type).isNull()
