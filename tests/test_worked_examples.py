"""End-to-end query tests on small edge-case inputs with hand-computed expected results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from lotwise.queries import checks, feeds, parking, star_schema, weather
from lotwise.sources.inputs import SCHEMAS
from tests import payloads
from tests.support import make_arrow_table, assert_rows, time

# A Sunday, and the two snapshots before it.
MIDNIGHT = time("2020-01-05 00:00")
SUNDAY = date(2020, 1, 5)
NOVEMBER = time("2019-11-25 03:00")
DECEMBER = time("2019-12-25 03:00")
FIRST_KEY = "20200105T000000"
SECOND_KEY = "20200105T001000"
MINUTES_PER_DAY = 24 * 60


def at_minute(offset):
    return MIDNIGHT + timedelta(minutes=offset)


def make_report(carpark, offset, free, total=8, kind="C", late=0):
    return (at_minute(offset), carpark, kind, free, total, at_minute(offset + late))


def make_reading(station, offset, value):
    return (at_minute(offset), station, value, at_minute(offset), at_minute(offset))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name in SCHEMAS:
            rows = tables.get(name.removeprefix("staged_"), [])
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_weekly_profile_weights_pooled_observations_equally(run):
    rows = [
        make_report("A", 0, 0),
        make_report("A", 10, 8),
        make_report("A", 7 * MINUTES_PER_DAY, 2),
        make_report("A", 7 * MINUTES_PER_DAY, 6),
    ]
    (row,) = run(
        parking.weekly_occupancy_profile, availability=[*rows, make_report("A", 20, 9)]
    ).collect()
    assert tuple(row) == ("A", 0, 0, 3, 0.5, pytest.approx(0.9), pytest.approx(1 / 3))


def test_subtotals_distinguish_null_lot_type_from_grand_total(run):
    rows = [
        make_report("A", 0, 2),
        make_report("A", 60, 4),
        make_report(None, 0, 0, kind=None),
    ]
    totals_df = run(parking.occupancy_subtotals, availability=rows).filter(
        "level IN (3, 7)"
    )
    assert_rows(
        totals_df.drop("weekday", "hour"),
        [(3, "C", 2, 1, 0.625), (3, None, 1, 0, 1.0), (7, None, 3, 1, 0.75)],
    )


def test_anomaly_detection_requires_twelve_baseline_observations(run):
    weeknight_offsets = [
        day * MINUTES_PER_DAY + 10 * step for day in (1, 2) for step in range(6)
    ]
    rows = [
        make_report(carpark, offset, 0 if offset == MINUTES_PER_DAY else 4)
        for carpark, count in (("twelve", 12), ("eleven", 11))
        for offset in [*weeknight_offsets[:count], 0]
    ]
    anomalies_df = run(parking.occupancy_anomalies, availability=rows).filter(
        "anomalous"
    )
    assert_rows(
        anomalies_df, [("twelve", at_minute(MINUTES_PER_DAY), 1.0, 0.5, 0.02, True)]
    )


def test_autocorrelation_requires_thirty_pairs_and_nonzero_variance(run):
    cases = (("thirty", 31, 4), ("fewer", 30, 4), ("flat", 31, 0))
    rows = [
        make_report(carpark, 10 * n, amplitude * (n % 2))
        for carpark, count, amplitude in cases
        for n in range(count)
    ]
    result_df = run(parking.occupancy_autocorrelation, availability=rows).filter(
        "lag_minutes = 10"
    )
    assert sorted(map(tuple, result_df.drop("lag_minutes").collect())) == [
        ("fewer", 29, None),
        ("flat", 30, None),
        ("thirty", 30, pytest.approx(-1)),
    ]


def test_heatmap_floors_minimum_position_to_grid_cell(run):
    sites = [("A", -0.5, 1000.0), ("A", 5.0, 0.0), ("B", -1000.0, 1999.9)]
    register_rows = [
        (carpark, None, north, east, DECEMBER) for carpark, north, east in sites
    ]
    rows = [
        make_report("A", 0, 2),
        make_report("A", 0, 2),
        make_report("B", MINUTES_PER_DAY, 8),
        make_report("a", 0, 0),
    ]
    heatmap_df = run(
        parking.occupancy_heatmap, availability=rows, carparks=register_rows
    )
    assert_rows(heatmap_df, [(-1, 1, 0, 2, 3, 0.5)])


def test_fullest_carparks_ranking_requires_72_slots_and_breaks_ties_by_lowest_id(run):
    rows = [
        make_report(carpark, 10 * n, 4) for carpark in "ABCDEFGHIJK" for n in range(72)
    ]
    rows += [make_report("short", 10 * n, 0) for n in range(71)] * 2
    register_rows = [
        ("A", address, None, None, DECEMBER) for address in ("b", None, "a")
    ]
    assert_rows(
        run(parking.fullest_carparks_daily, availability=rows, carparks=register_rows),
        [(SUNDAY, 1, "A", "a", 0.5, 72)]
        + [
            (SUNDAY, rank, carpark, None, 0.5, 72)
            for rank, carpark in enumerate("BCDEFGHIJ", 2)
        ],
    )


def test_rain_effect_breaks_nearest_station_ties_by_lowest_id(run):
    rainfall_rows = [
        make_reading("S", 0, 0.0),
        make_reading("S", 50, 0.2),
        make_reading("S", MINUTES_PER_DAY, 0.0),
    ]
    effect_df = run(
        weather.rain_effect_on_occupancy,
        availability=[
            make_report("A", 0, 0),
            make_report("A", MINUTES_PER_DAY, 6),
            make_report("A", 2 * MINUTES_PER_DAY, 4),
        ],
        rainfall=[
            *rainfall_rows,
            make_reading("S", 2 * MINUTES_PER_DAY, -99.9),
            make_reading("T", MINUTES_PER_DAY, 5.0),
        ],
        carparks=[("A", None, 0.0, 0.0, DECEMBER)],
        stations=[("T", None, -3.5, 80.0, DECEMBER), ("S", None, -4.5, 80.0, DECEMBER)],
    )
    assert_rows(effect_df, [("A", 0, 1, 1, 1.0, 0.25)])


def test_report_can_count_towards_multiple_quality_violations(run):
    rows = [make_report(None, 0, -1, -2), make_report(None, 0, None, late=60)]
    rows.append(make_report(None, 0, 8, kind=None, late=61))
    quality_df = run(checks.counter_quality_daily, availability=rows)
    assert_rows(quality_df, [(SUNDAY, None, 3, 1, 1, 1, 1, 1, 1)])


def test_capacity_changes_skip_timestamps_with_conflicting_capacities(run):
    capacities = [
        (0, 8),
        (10, 8),
        (10, 8),
        (20, 5),
        (20, 6),
        (30, None),
        (MINUTES_PER_DAY, 0),
    ]
    rows = [make_report("A", offset, 0, total) for offset, total in capacities]
    changes_df = run(checks.capacity_changes, availability=rows)
    assert_rows(
        changes_df, [("A", "C", at_minute(MINUTES_PER_DAY), at_minute(10), 8, 0)]
    )


def test_station_catalog_uses_first_entry_of_latest_response(run):
    older_body = payloads.make_weather_body([], [("S", "old", 1, 2)])
    newer_body = payloads.make_weather_body(
        [], [("S", "new", "n/a", 4), ("S", "second", 5, 6), ("", "x", 7, 8)]
    )
    responses = [
        payloads.make_response(1, "rainfall", SECOND_KEY, older_body),
        payloads.make_response(2, "humidity", FIRST_KEY, newer_body),
    ]
    catalog_df = run(feeds.station_catalog, feed_responses=responses)
    assert_rows(
        catalog_df,
        [("S", "new", None, 4.0, "humidity,rainfall", True, MIDNIGHT, at_minute(10))],
    )


def test_datastore_field_is_counted_once_per_page_and_type(run):
    def make_page(response_id, slot_key, *fields):
        return payloads.make_response(
            response_id, "datastore", slot_key, payloads.make_register_body([], fields)
        )

    responses = [
        make_page(1, FIRST_KEY, ("gone", "text")),
        make_page(2, FIRST_KEY, *[("x", "text")] * 2),
    ]
    responses += [make_page(3, SECOND_KEY, ("x", "text"), ("x", None))] * 2
    assert_rows(
        run(feeds.datastore_fields, feed_responses=responses),
        [
            ("x", "text", 2, MIDNIGHT, at_minute(10)),
            ("x", None, 1, at_minute(10), at_minute(10)),
        ],
    )


def test_feed_delay_is_measured_to_first_success_per_request(run):
    attempts = [
        (1, None, "a"),
        (4, 200, "a"),
        (9, 200, "a"),
        (7, 200, "b"),
        (8, 503, "c"),
    ]
    responses = [
        payloads.make_response(n, "rainfall", FIRST_KEY, None, *args)
        for n, *args in attempts
    ]
    health_df = run(feeds.feed_health_daily, feed_responses=responses * 2)
    assert_rows(health_df, [("rainfall", SUNDAY, 3, 5, 2, 1, 5.5, 7.0)])


def test_snapshot_is_effective_from_its_slot_without_fallback_to_older_snapshots(run):
    before_first_snapshot = NOVEMBER - timedelta(minutes=10)
    rows = [
        (timestamp, "A", "C", 1, 8, timestamp)
        for timestamp in (before_first_snapshot, NOVEMBER, DECEMBER)
    ]
    register_rows = [("A", None, None, 1.0, NOVEMBER), ("A", None, 2.0, 3.0, NOVEMBER)]
    register_rows.append(("B", None, 4.0, 5.0, DECEMBER))
    point_in_time_df = run(
        star_schema.availability_point_in_time,
        availability=rows,
        carparks=register_rows,
    )
    assert_rows(
        point_in_time_df.drop("carpark_id", "lot_type", "lots_available"),
        [
            (before_first_snapshot, None, False, None, None),
            (NOVEMBER, NOVEMBER, True, 2.0, 3.0),
            (DECEMBER, DECEMBER, False, None, None),
        ],
    )


def test_primary_key_audit_counts_join_fan_out_from_duplicates(run):
    violations_df = run(
        checks.audit_primary_keys,
        availability=[(DECEMBER, "A", "C", 1, 8, DECEMBER)] * 3
        + [make_report("B", 0, 1)],
        carparks=[
            (carpark, None, None, None, DECEMBER) for carpark in ("A", "A", "B", None)
        ],
        stations=[
            ("S", None, None, None, slot) for slot in (NOVEMBER, NOVEMBER, DECEMBER)
        ],
    )
    assert_rows(
        violations_df,
        [
            ("time", "2019-12-25 03:00:00", "duplicate", 3),
            ("carpark", "A", "duplicate", 6),
            ("carpark", None, "null_key", 1),
        ],
    )


def test_foreign_key_audit_requires_exact_match_in_latest_snapshot(run):
    registered_carparks = [("A", DECEMBER), (None, DECEMBER), ("closed", NOVEMBER)]
    orphans_df = run(
        checks.audit_foreign_keys,
        availability=[
            make_report(carpark, 0, 1) for carpark in ("A", "a", None, "closed")
        ]
        + [make_report("a", 10, 1)],
        rainfall=[make_reading("S", 0, 0.0)],
        carparks=[
            (carpark, None, None, None, slot) for carpark, slot in registered_carparks
        ],
    )
    assert_rows(
        orphans_df,
        [
            ("carpark_availability", "a", 2, MIDNIGHT, at_minute(10), False),
            ("carpark_availability", "closed", 1, MIDNIGHT, MIDNIGHT, True),
            ("rainfall_events", "S", 1, MIDNIGHT, MIDNIGHT, False),
        ],
    )


def test_spike_outside_trailing_window_does_not_affect_rolling_sum(run):
    rainfall_rows = [make_reading("S", 0, 1e18), make_reading("S", 35 * 60, 0.4)]
    peaks_df = run(weather.rainfall_daily_peaks, rainfall=rainfall_rows).filter(
        "total_mm < 1"
    )
    assert_rows(peaks_df.select("peak_1h_mm", "peak_24h_mm"), [(0.4, 0.4)])


def test_value_masking_preserves_json_keys_and_validity(run):
    # The last four bodies are intentionally malformed.
    bodies = [r'{"a 1\"": ["x\\", -1.5e3], "b:2" : ":"}']
    bodies += ['{"c": 01}', '{"c": 1.5.2}', r'{"c": "\x"}', '{"c": "\n"}']
    responses = [
        payloads.make_response(n, "rainfall", FIRST_KEY, body)
        for n, body in enumerate(bodies)
    ]
    drift_df = run(feeds.payload_schema_drift, feed_responses=responses).select(
        "json_path", "json_type"
    )
    assert_rows(
        drift_df, [('a 1"[]', "string"), ('a 1"[]', "number"), ("b:2", "string")]
    )
