"""Tests for wall-clock time functions.

The session time zone has a DST gap from 02:00 to 03:00 on 2020-03-08.
"""

import pytest
from pyspark.sql import functions as F

from lotwise.functions import clock
from tests.support import make_df, get_physical_plan, time

DST_GAP_TIME = time("2020-03-08 02:34:56.5")


def evaluate(spark, timestamp, *expressions):
    return tuple(
        make_df(spark, "t timestamp_ntz", [(timestamp,)]).select(*expressions).first()
    )


@pytest.mark.parametrize(
    ("moment", "parts"),
    [
        ("2019-08-25 03:00", (3, 25, 34, 8, 2019, 0)),
        ("2019-12-30 00:00", (0, 30, 1, 12, 2019, 1)),
        ("2021-01-02 23:50", (23, 2, 53, 1, 2021, 6)),
        ("2020-02-29 12:00", (12, 29, 9, 2, 2020, 6)),
        ("2020-03-08 02:30", (2, 8, 10, 3, 2020, 0)),
    ],
)
def test_calendar_parts(spark, moment, parts):
    assert evaluate(spark, time(moment), *clock.calendar_parts("t").values()) == parts


def test_formatting_ignores_session_time_zone(spark):
    formatted = [
        clock.format_time("t"),
        clock.format_time("t", "T"),
        clock.slot_key("t"),
    ]
    assert evaluate(
        spark, DST_GAP_TIME, *formatted, clock.timestamp_lit(DST_GAP_TIME) == F.col("t")
    ) == (
        "2020-03-08 02:34:56",
        "2020-03-08T02:34:56",
        "20200308T023456",
        True,
    )


@pytest.mark.parametrize(
    ("moment", "hour_start", "next_slot", "slot_of_day"),
    [
        ("2020-03-08 02:34:56.5", "2020-03-08 02:00", "2020-03-08 02:40", 15),
        ("2020-03-08 02:30:00", "2020-03-08 02:00", "2020-03-08 02:30", 15),
        ("2019-12-31 23:50:00.000001", "2019-12-31 23:00", "2020-01-01 00:00", 143),
        ("1969-12-31 23:59:59.5", "1969-12-31 23:00", "1970-01-01 00:00", 143),
    ],
)
def test_hour_and_slot_bucketing(spark, moment, hour_start, next_slot, slot_of_day):
    buckets = [clock.hour_start("t"), clock.next_slot("t"), clock.slot_of_day("t")]
    expected = (time(hour_start), time(next_slot), slot_of_day)
    assert evaluate(spark, time(moment), *buckets) == expected


def test_slot_keys_parse_and_round_trip(spark):
    parsed = [
        clock.slot_from_key(F.lit(key))
        for key in ("20200308T023000", "20200230T000000", "")
    ]
    assert evaluate(spark, DST_GAP_TIME, *parsed) == (
        time("2020-03-08 02:30"),
        None,
        None,
    )
    assert (
        clock.format_slot_key(clock.parse_slot_key("20200308T023000"))
        == "20200308T023000"
    )


@pytest.mark.parametrize(
    "key", ["", "2020-01-25", "2020125T30000", "20200230T030000", "20200125T030500"]
)
def test_malformed_slot_keys_are_rejected(key):
    with pytest.raises(ValueError):
        clock.parse_slot_key(key)


@pytest.mark.parametrize(
    ("slot", "is_due"),
    [
        ("2020-01-25 03:00", True),
        ("2020-01-25 03:10", False),
        ("2020-01-24 03:00", False),
    ],
)
def test_refresh_slot(spark, slot, is_due):
    assert evaluate(spark, time(slot), clock.is_refresh_slot("t")) == (is_due,)


def test_filtering_year_of_slots_with_gaps_keeps_plan_small(spark):
    grid = [clock.HISTORY_START + clock.SLOT * step for step in range(-100, 52_660)]
    target_slots = {slot for step, slot in enumerate(grid[100:-100]) if step % 97}
    timestamps = [None, min(target_slots) + clock.SLOT / 2, *grid]
    df = make_df(spark, "slot timestamp_ntz", [(ts,) for ts in timestamps])
    filtered_df = df.repartition(2).filter(clock.is_any_of("slot", target_slots))
    assert set(filtered_df.toArrow()["slot"].to_pylist()) == target_slots
    assert len(get_physical_plan(filtered_df)) < 40_000
