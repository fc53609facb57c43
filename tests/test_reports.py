"""Boundary tests for analytics reports, using small inputs at the exact thresholds."""

from datetime import date, timedelta

import pytest

from lotwise.analytics import (
    counters,
    coverage,
    feeds,
    local_weather,
    occupancy,
    places,
    weather,
)
from lotwise.operators.dimensions import build_carpark_versions
from tests.payloads import make_response
from tests.support import assert_rows, make_df, time

MIDNIGHT = time("2020-01-01 00:00")
NEW_YEARS_EVE = date(2019, 12, 31)
NEW_YEAR = date(2020, 1, 1)


def at_minute(offset):
    return MIDNIGHT + timedelta(minutes=offset)


def reports(spark, **carparks):
    """Build availability from ``{minutes after midnight: free lots}`` per carpark (capacity 8)."""
    rows = [
        (at_minute(offset), carpark, "C", lots_available, 8, MIDNIGHT)
        for carpark, series in carparks.items()
        for offset, lots_available in series.items()
    ]
    return make_df(spark, "staged_availability", rows)


def make_readings(spark, metric, *readings):
    rows = [
        (at_minute(offset), station, value, at_minute(offset), MIDNIGHT)
        for station, offset, value in readings
    ]
    return make_df(spark, f"staged_{metric}", rows)


def make_snapshot(spark, table, **positions):
    return make_df(
        spark,
        table,
        [(name, None, *coords, MIDNIGHT) for name, coords in positions.items()],
    )


def test_fills_only_gaps_up_to_one_hour(spark):
    filled_df = occupancy.fill_gaps(reports(spark, A={-30: 8, 30: 2, 100: 0}))
    assert_rows(
        filled_df.drop("carpark_id"),
        [
            *(
                (at_minute(-30 + 10 * step), step / 8, 0 < step < 6)
                for step in range(7)
            ),
            (at_minute(100), 1.0, False),
        ],
    )


def test_full_episode_spans_gaps_up_to_thirty_minutes(spark):
    episodes_df = occupancy.full_episodes(
        reports(spark, A={-10: 0, 20: 0, 60: 0, 70: 9, 90: 1})
    )
    assert_rows(
        episodes_df.drop("carpark_id"),
        [
            (at_minute(-10), at_minute(20), 2, None),
            (at_minute(60), at_minute(60), 1, at_minute(90)),
        ],
    )


def test_turnover_breaks_peak_ties_by_earliest_timestamp(spark):
    turnover_df = occupancy.daily_turnover(
        reports(spark, A={-10: 5, 0: 3, 10: 4, 20: 2, 40: 8})
    )
    assert_rows(turnover_df, [("A", NEW_YEAR, 3, 4, 1, MIDNIGHT)])


def test_counter_is_stuck_after_six_hours_unless_carpark_is_full(spark):
    six_hour_offsets = range(0, 361, 30)
    series = {
        "stuck": dict.fromkeys(six_hour_offsets, 3),
        "full": dict.fromkeys(six_hour_offsets, 0),
        "short": dict.fromkeys(range(0, 351, 10), 3),
    }
    stuck_df = counters.find_stuck_counters(reports(spark, **series))
    assert_rows(stuck_df, [("stuck", "C", MIDNIGHT, at_minute(360), 3, 13)])


def test_missing_slot_ranges_include_leading_and_trailing_gaps(spark):
    loads = {
        "some": make_df(
            spark, "slot timestamp_ntz", [(at_minute(m),) for m in (-10, 10, 10, 40)]
        ),
        "none": make_df(spark, "slot timestamp_ntz", []),
    }
    assert_rows(
        coverage.missing_slot_ranges(loads, MIDNIGHT),
        [
            ("some", MIDNIGHT, MIDNIGHT, 1),
            ("some", at_minute(20), at_minute(30), 2),
            ("none", MIDNIGHT, at_minute(40), 5),
        ],
    )


def test_version_is_closed_when_carpark_is_missing_from_snapshot(spark):
    slots = [time(f"2019-0{month}-25 03:00") for month in range(1, 5)]
    carpark_ids = ["A", "A", None, "A"]
    rows = [
        (carpark, None, 1.0, None, slot)
        for carpark, slot in zip(carpark_ids, slots, strict=True)
    ]
    versions_df = build_carpark_versions(make_df(spark, "staged_carparks", rows))
    validity_df = versions_df.select("version_no", "valid_from", "valid_to")
    assert_rows(validity_df, [(1, slots[0], slots[2]), (2, slots[3], None)])


def test_nearby_alternatives_distance_limit_is_inclusive(spark):
    carparks_df = make_snapshot(
        spark, "staged_carparks", A=(0, 0), C=(300, 400), B=(300, 400), far=(0, 500.001)
    )
    availability_df = reports(
        spark, A={0: 0, 10: 0}, B={0: 2}, C={0: 7}, far={0: 8, 10: 8}
    )
    assert_rows(
        places.nearby_alternatives(availability_df, carparks_df),
        [("A", MIDNIGHT, 2, "B", 500.0, 2), ("A", at_minute(10), 0, None, None, None)],
    )


def test_readings_are_forward_filled_up_to_thirty_minutes(spark):
    temperature_df = make_readings(
        spark, "temperature", ("W", 0, 27), ("W", 0, 28), ("W", 10, 99)
    )
    aligned_df = local_weather.align_weather_to_slots(
        temperature_df, make_readings(spark, "rainfall", ("W", 19, 0.2))
    )
    assert_rows(
        aligned_df.drop("station_id"),
        [
            (at_minute(0), 28, None),
            (at_minute(10), 28, None),
            (at_minute(20), 28, 0.2),
            (at_minute(30), 28, 0.2),
            (at_minute(40), None, 0.2),
        ],
    )


def test_temperature_interpolation_weights_by_inverse_squared_distance(spark):
    (estimate,) = local_weather.interpolate_hourly_temperature(
        make_readings(
            spark, "temperature", ("near", 0, 19), ("near", 59, 21), ("far", 30, 30)
        ),
        make_snapshot(spark, "staged_carparks", A=(0, 0)),
        make_snapshot(spark, "staged_stations", near=(-4, 80.01), far=(-3.98, 80)),
    ).collect()
    assert tuple(estimate) == ("A", MIDNIGHT, 2, pytest.approx(22))


def test_rolling_rainfall_window_crosses_midnight_and_excludes_lower_bound(spark):
    rainfall_df = make_readings(
        spark, "rainfall", ("W", -90, 4), ("W", -30, 1), ("W", -30, 2), ("W", 30, 0)
    )
    assert_rows(
        weather.compute_daily_rain_peaks(rainfall_df),
        [("W", NEW_YEARS_EVE, 6, 4, 6), ("W", NEW_YEAR, 0, 0, 6)],
    )


def test_storm_is_tracked_across_adjacent_stations(spark):
    stations_df = make_snapshot(
        spark, "staged_stations", A=(-4, 80), B=(-4, 80.04), C=(-4, 80.08)
    )
    rainfall_df = make_readings(
        spark, "rainfall", ("A", 0, 1), ("B", 10, 5), ("C", 20, 2), ("A", 30, 3)
    )
    assert_rows(
        weather.detect_storms(rainfall_df, stations_df),
        [
            (MIDNIGHT, "A", at_minute(20), 3, 3, 5),
            (at_minute(30), "A", at_minute(30), 1, 1, 3),
        ],
    )


def test_wind_sectors_wrap_around_north(spark):
    schema = "metric string, date_time timestamp_ntz, station_id string, reading double"
    degrees = [337.5, 382.4, 22.5, 22.5, 60, -99.9]
    rows = [("wind_direction", MIDNIGHT, "W", direction) for direction in degrees]
    hourly_df = weather.pivot_hourly_readings(make_df(spark, schema, rows))
    assert_rows(hourly_df, [("W", MIDNIGHT, None, None, None, None, 0, 4)])


def test_schema_drift_detects_scalars_at_any_depth(spark):
    bodies = [
        '{"a": [[1, "1"], []], "b": {"c": null, "c": true, "d": {}}}',
        '{"a": NaN}',
        "[1]",
    ]
    rows = [
        make_response(n, "rainfall", "20200101T000000", body)
        for n, body in enumerate(bodies)
    ]
    drift_df = feeds.detect_schema_drift(make_df(spark, "feed_responses", rows * 2))
    assert_rows(
        drift_df.select("json_path", "json_type", "responses"),
        [
            ("a[][]", "number", 1),
            ("a[][]", "string", 1),
            ("b.c", "null", 1),
            ("b.c", "boolean", 1),
        ],
    )
