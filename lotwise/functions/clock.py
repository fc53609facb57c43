"""Utilities for wall-clock timestamps and the ten-minute slot schedule.

All timestamps are ``TIMESTAMP_NTZ``. ``date_format``, ``date_trunc``, ``timestampdiff`` and
``lit(datetime)`` convert through the session time zone and shift timestamps that fall in a
daylight-saving gap, so this module provides time-zone-independent replacements.
"""

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_START = datetime(2019, 1, 1)
SLOT = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
SLOTS_PER_DAY = DAY // SLOT

# The dimensions are refreshed on the 25th of each month at 03:00.
REFRESH_DAY = 25
REFRESH_HOUR = 3

# The epoch precedes every real timestamp, so integer division always rounds down.
_EPOCH = datetime.min
# Slots per bitset word, and the number of words with the same query plan cost as one IN literal.
_BITS, _WORDS_PER_LITERAL = 63, 16


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _to_sql_literal(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ'{moment.replace(tzinfo=None).isoformat()}'"


def timestamp_lit(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(_to_sql_literal(moment))


def is_between(column: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp column is between ``start`` and ``end``, inclusive."""
    return F.col(column).between(timestamp_lit(start), timestamp_lit(end))


def is_any_of(column: str, slots: Iterable[datetime]) -> Column:
    """Check whether a timestamp column is in ``slots``, allowing Parquet predicate pushdown.

    Small or sparse sets use an IN list. Large, dense sets use a range filter and a bitset with one
    bit per slot, which keeps the expression small even for a full year.
    """
    slots = sorted(set(slots))
    if not slots:
        return F.lit(False)
    first_slot = slots[0]
    num_words = (slots[-1] - slots[0]) // SLOT // _BITS + 1
    if len(slots) <= max(_BITS, num_words / _WORDS_PER_LITERAL):
        return F.expr(f"`{column}` IN ({', '.join(map(_to_sql_literal, slots))})")
    words = [0] * num_words
    for slot in slots:
        word_index, bit_index = divmod((slot - first_slot) // SLOT, _BITS)
        words[word_index] |= 1 << bit_index
    bitset = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    slot_offset = period_number(column) - (first_slot - _EPOCH) // SLOT
    slot_word = F.get(bitset, F.floor(slot_offset / _BITS).cast("int"))
    is_set = F.getbit(slot_word, F.pmod(slot_offset, F.lit(_BITS)).cast("int")) == 1
    is_aligned = period_start(period_number(column)) == F.col(column)
    return is_between(column, first_slot, slots[-1]) & is_set & is_aligned


def dates_between(start: datetime, end: datetime) -> set[date]:
    """Return the calendar dates from ``start`` to ``end``, inclusive."""
    return set(map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1)))


def parse_slot_key(key: str) -> datetime:
    """Read a slot key such as ``20200125T030000``; raise ``ValueError`` if it is malformed."""
    if not re.fullmatch(r"[0-9]{8}T[0-9]{6}", key):
        raise ValueError(f"slot key {key!r} is not written like 20200125T030000")
    slot = datetime.strptime(key, "%Y%m%dT%H%M%S")
    if slot != floor_to_slot(slot):
        raise ValueError(f"slot key {key!r} is not on the ten-minute grid")
    return slot


def format_slot_key(slot: datetime) -> str:
    """Format a slot as a key. Keys sort chronologically."""
    return slot.strftime("%Y%m%dT%H%M%S")


def floor_to_slot(moment: datetime) -> datetime:
    """Return the latest slot at or before ``moment``."""
    return moment - (moment - _EPOCH) % SLOT


def slot_from_key(key: Column | str) -> Column:
    """Parse a slot key column into a timestamp, or null if it is not a valid timestamp."""
    return F.regexp_replace(
        key, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")


def format_time(timestamp: Column | str, separator: str = " ") -> Column:
    """A time to the second, like ``2020-01-25 03:00:00``."""
    formatted = _to_column(timestamp).cast("string").substr(1, 19)
    return formatted if separator == " " else F.translate(formatted, " ", separator)


def slot_key(slot: Column | str) -> Column:
    """The key of a slot, like ``20200125T030000``."""
    return F.translate(format_time(slot), " -:", "T")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def period_number(timestamp: Column | str, length: timedelta = SLOT) -> Column:
    """Return the sequential index of the period that contains ``timestamp``."""
    return F.call_function(
        "div", _to_column(timestamp) - timestamp_lit(_EPOCH), F.lit(length)
    )


def to_microseconds(timestamp: Column | str) -> Column:
    """Return microseconds since ``_EPOCH``, for ranking and range-based window frames."""
    return period_number(timestamp, timedelta(microseconds=1))


def period_start(period_index: Column | str, length: timedelta = SLOT) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_lit(_EPOCH) + F.lit(length) * _to_column(period_index)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start(period_number(timestamp, HOUR), HOUR)


def slot_of_day(timestamp: Column | str) -> Column:
    """Return the index of the ten-minute slot within the day, from 0 to 143."""
    return F.pmod(period_number(timestamp), F.lit(SLOTS_PER_DAY)).cast("int")


def next_slot(timestamp: Column | str) -> Column:
    """Return the earliest slot at or after ``timestamp``."""
    floor = period_start(period_number(timestamp))
    return F.when(floor < _to_column(timestamp), floor + SLOT).otherwise(floor)


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp).isin(0, 6)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO week, ``year`` the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }


def is_refresh_slot(
    slot: Column | str, day: int = REFRESH_DAY, hour: int = REFRESH_HOUR
) -> Column:
    """Check whether the monthly dimension refresh is due in this slot."""
    return (F.dayofmonth(slot) == day) & (F.hour(slot) == hour) & (F.minute(slot) == 0)
