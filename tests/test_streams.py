"""Tests for streaming jobs with late data, redelivered batches and mid-batch crashes."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lotwise.analytics.local_weather import compute_hourly_conditions
from lotwise.operators.quality import QualityError
from lotwise.plans import landing
from lotwise.sources.inputs import Inputs
from lotwise.streaming import alerts, availability, dimensions, ingest, weather
from lotwise.streaming.replay import deliver
from lotwise.warehouse import star
from tests import payloads
from tests.faults import Stopped, stop_during_swap
from tests.support import assert_rows, collect_multiset, list_data_files, make_df, time

MIDNIGHT = time("2020-01-01 00:00")


def at_minute(offset):
    return MIDNIGHT + timedelta(minutes=offset)


def make_report(offset, free=50, carpark="A"):
    return (at_minute(offset), carpark, "C", free, 100, MIDNIGHT)


def make_reading(offset, value, station="W"):
    return (at_minute(offset), station, value, MIDNIGHT, MIDNIGHT)


@pytest.fixture
def send(spark, warehouse):
    """Deliver a micro-batch. With ``redeliver``, crash after processing it, then replay it."""

    def send_batch(job, redeliver=False, **tables):
        input_dfs = [make_df(spark, name, rows) for name, rows in tables.items()]

        def process_then_crash(*args):
            job.absorb(*args)
            raise Stopped

        if redeliver:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                deliver(replace(job, absorb=process_then_crash), warehouse, *input_dfs)
            input_dfs = [df.limit(0) for df in input_dfs]
        deliver(job, warehouse, *input_dfs)

    return send_batch


def test_only_newer_responses_replace_loaded_rows(send, warehouse):
    def make_area_response(response_id, area, free):
        body = payloads.availability("", {area: [("C", free, 9)]})
        return payloads.make_response(
            response_id, "availability", "20200101T000000", body, area=area
        )

    send(
        ingest.FACTS_JOB,
        feed_responses=[
            make_area_response(2, "a", 1),
            make_area_response(3, "b", 2),
            make_area_response(4, "c", 3),
        ],
    )
    late_batch = [
        make_area_response(1, "a", 7),
        make_area_response(5, "b", 8),
        make_area_response(6, "c", "n/a"),
    ]
    send(ingest.FACTS_JOB, redeliver=True, feed_responses=late_batch)

    stored_df = warehouse.table(star.AVAILABILITY.spec).rows()
    assert_rows(stored_df, [(MIDNIGHT, "a", 1), (MIDNIGHT, "b", 8)])
    assert warehouse.table(star.TIME).rows().count() == 2
    quarantine_df = warehouse.table(
        landing.response_quarantine_spec("availability")
    ).rows()
    assert_rows(quarantine_df.select("response_id", "reason"), [(6, "bad_value")])
    batch_report_df = warehouse.table(ingest.BATCH_REPORT).rows()
    assert_rows(
        batch_report_df.select("batch_id", "staged_rows", "stored_rows"),
        [(0, 3, 3), (1, 2, 2)],
    )


def test_ingest_updates_daily_table_dimensions_and_reports(spark, send, warehouse):
    january = "20200125T030000"
    february = "20200225T030000"
    hour = time("2020-01-25 03:00")
    weather_body = payloads.make_weather_body(
        [("2020-01-25T03:00:00+08:00", {"W": 30})], [("W", "Pier", 1, 2)]
    )
    response_args = [
        ("availability", january, payloads.availability("", {"A": [("C", 2, 8)]})),
        ("temperature", january, weather_body),
        ("humidity", january, weather_body),
        ("datastore", january, payloads.make_register_body([("A", "Old Road", 1, 2)])),
        ("datastore", february, payloads.make_register_body([("A", "New Road", 1, 2)])),
        (
            "datastore",
            february,
            payloads.make_register_body([("A", "Taken back", "n/a", 2)]),
        ),
    ]
    responses = [
        payloads.make_response(response_id, *args)
        for response_id, args in enumerate(response_args)
    ]
    send(ingest.INGEST_JOB, feed_responses=responses[:-1])
    assert collect_multiset(
        warehouse.table(star.CARPARK).rows(), "carpark_location"
    ) == {("New Road",): 1}
    send(ingest.INGEST_JOB, feed_responses=[responses[-1], responses[0]])

    assert_rows(
        warehouse.table(star.DAILY_CARPARK_STATS).rows(), [(1, 25, "A", 2, 2, 2)]
    )
    assert_rows(warehouse.table(star.CARPARK).rows(), [("A", "Old Road", 2.0, 1.0, 8)])
    assert_rows(
        warehouse.table(star.WEATHER_STATIONS).rows(), [("W", "Pier", 1.0, 2.0)]
    )
    inputs = Inputs(spark, warehouse.location)
    hourly_df = compute_hourly_conditions(
        inputs.availability, inputs.carparks, inputs.temperature, inputs.rainfall
    )
    assert_rows(hourly_df, [("A", hour, 1, hour, 0.75, "Old Road", 30.0, None)])


def test_ingest_fails_when_daily_table_is_empty(send):
    with pytest.raises(QualityError, match="no rows"):
        send(ingest.INGEST_JOB, feed_responses=[])


def test_batch_does_not_rewrite_other_day_partitions(send, warehouse):
    table = warehouse.table(availability.LIVE_DAILY_STATS)
    send(
        availability.DAILY_STATS_JOB,
        staged_availability=[make_report(0), make_report(24 * 60)],
    )
    files_before = list_data_files(table.path)
    send(availability.DAILY_STATS_JOB, staged_availability=[make_report(10)])
    assert {
        file.parent.name for file in files_before & list_data_files(table.path)
    } == {"month_day=102"}


def test_streamed_snapshots_preserve_batch_loaded_dimensions(spark, send, warehouse):
    old_slot = time("2019-01-25 03:00")
    new_slot = time("2020-02-25 03:00")
    stations_table, carparks_table = map(
        warehouse.table, (star.WEATHER_STATIONS, star.CARPARK)
    )
    stations_table.replace(
        make_df(spark, "staged_stations", [("A", None, 1.0, 2.0, new_slot)])
    )
    register_df = make_df(spark, "staged_carparks", [("A", None, 1.0, 2.0, new_slot)])
    carparks_table.replace(register_df.selectExpr("*", "9 AS total_lots"))

    send(dimensions.CARPARKS_JOB, staged_carparks=[("B", None, 1.0, 2.0, old_slot)])
    assert_rows(carparks_table.rows(), [("A", None, 1.0, 2.0, 9)])
    for slot, expected in ((old_slot, [("A",)]), (new_slot, [("A",), ("B",)])):
        send(dimensions.STATIONS_JOB, staged_stations=[("B", None, 1.0, 2.0, slot)])
        assert_rows(stations_table.rows().select("station_id"), expected)


def test_late_report_rewrites_only_partitions_with_changed_alerts(send, warehouse):
    alert_log = warehouse.table(alerts.ALERT_LOG)
    minutes_per_day = 24 * 60
    send(
        alerts.FULL_ALERTS_JOB,
        staged_availability=[
            make_report(n * minutes_per_day, 50 * (n % 2)) for n in range(3)
        ],
    )
    files_before = list_data_files(alert_log.path)
    send(
        alerts.FULL_ALERTS_JOB,
        staged_availability=[make_report(-10, 0, "B"), make_report(10, 1)],
    )
    assert (
        files_before <= list_data_files(alert_log.path)
        and alert_log.rows().count() == 4
    )


def test_alert_retracted_by_late_report_can_be_raised_again(send, warehouse):
    send(alerts.FULL_ALERTS_JOB, staged_availability=[make_report(0, 0)])
    send(
        alerts.FULL_ALERTS_JOB, redeliver=True, staged_availability=[make_report(0, 20)]
    )
    send(alerts.FULL_ALERTS_JOB, staged_availability=[make_report(10, 0)])
    assert_rows(
        warehouse.table(alerts.ALERT_LOG).rows(),
        [("A", at_minute(10), "raised", 0, 100)],
    )


def test_late_rainfall_does_not_rewrite_spells_of_other_stations(send, warehouse):
    spells_table = warehouse.table(weather.SPELLS)
    send(
        weather.RAIN_SPELLS_JOB,
        staged_rainfall=[make_reading(n * 24 * 60, 1.0) for n in range(3)],
    )
    files_before = list_data_files(spells_table.path)
    send(weather.RAIN_SPELLS_JOB, staged_rainfall=[make_reading(-10, 1.0, "X")])
    assert (
        files_before <= list_data_files(spells_table.path)
        and spells_table.rows().count() == 4
    )


def test_late_row_reweights_other_carpark_averages_across_years(send, warehouse):
    previous_year_offset = -365 * 24 * 60
    first_batch = [
        make_report(previous_year_offset, 10),
        make_report(0, 40),
        make_report(-10, 5),
    ]
    send(availability.DAILY_STATS_JOB, staged_availability=first_batch)
    send(
        availability.DAILY_STATS_JOB,
        redeliver=True,
        staged_availability=[make_report(0, None, "B")],
    )
    assert_rows(
        warehouse.table(availability.LIVE_DAILY_STATS).rows(),
        [
            (1, 1, "A", 40, 10, 30),
            (1, 1, "B", None, None, None),
            (12, 31, "A", 5, 5, 5),
        ],
    )


def test_dimensions_reflect_latest_snapshot(send, warehouse):
    may, june, july = (time(f"2019-0{month}-25 03:00") for month in (5, 6, 7))
    table = warehouse.table(star.WEATHER_STATIONS)

    def make_station(station_id, slot):
        return (station_id, None, 1.0, 2.0, slot)

    off_schedule_row = make_station("X", time("2019-07-25 03:10"))
    send(
        dimensions.STATIONS_JOB,
        staged_stations=[make_station("A", june), off_schedule_row],
    )
    send(
        dimensions.STATIONS_JOB,
        redeliver=True,
        staged_stations=[make_station("A", june), make_station("B", may)],
    )
    assert_rows(table.read(), [make_station("A", june)] * 2)

    send(dimensions.STATIONS_JOB, staged_stations=[make_station(None, july)])
    send(dimensions.STATIONS_JOB, staged_stations=[make_station("C", june)])
    assert_rows(table.read(), [])
    assert_rows(
        warehouse.table(dimensions.UNIDENTIFIED_STATIONS).read(),
        [make_station(None, july)],
    )


def test_latest_availability_recovers_from_crash_during_rewrite(send, warehouse):
    send(
        availability.LATEST_AVAILABILITY_JOB,
        staged_availability=[make_report(10, 1), make_report(0, 2, "B")],
    )
    with stop_during_swap(availability.LATEST_AVAILABILITY), pytest.raises(
        StreamingQueryException
    ):
        send(
            availability.LATEST_AVAILABILITY_JOB,
            staged_availability=[make_report(0, 3), make_report(10, 4, "C")],
        )
    send(
        availability.LATEST_AVAILABILITY_JOB,
        staged_availability=[make_report(20, None)],
    )
    latest_df = warehouse.table(availability.LATEST_AVAILABILITY).rows()
    assert_rows(
        latest_df.select("carpark_id", "lots_available"), [("A", 1), ("B", 2), ("C", 4)]
    )


def test_late_row_is_counted_once_in_each_of_six_sliding_windows(send, warehouse):
    send(availability.SLIDING_OCCUPANCY_JOB, staged_availability=[make_report(10, 50)])
    send(
        availability.SLIDING_OCCUPANCY_JOB,
        redeliver=True,
        staged_availability=[make_report(0, 0)],
    )
    assert_rows(
        warehouse.table(availability.OCCUPANCY_WINDOWS)
        .rows()
        .drop("period_end", "lot_type"),
        [
            (at_minute(-50), 1, 1, 1.0),
            *((at_minute(start), 2, 1, 0.75) for start in range(-40, 10, 10)),
            (at_minute(10), 1, 0, 0.5),
        ],
    )


def test_alerts_stay_open_across_restarts_and_are_corrected_by_late_rows(
    send, warehouse
):
    alert_log = warehouse.table(alerts.ALERT_LOG)
    send(alerts.FULL_ALERTS_JOB, staged_availability=[make_report(-10, 5)])
    files_before = list_data_files(alert_log.path)
    send(
        alerts.FULL_ALERTS_JOB,
        staged_availability=[
            make_report(0, 0),
            make_report(10, 14),
            make_report(20, 15),
        ],
    )
    assert files_before <= list_data_files(alert_log.path)
    assert_rows(
        alert_log.rows(),
        [
            ("A", at_minute(-10), "raised", 5, 100),
            ("A", at_minute(20), "cleared", 15, 100),
        ],
    )

    send(
        alerts.FULL_ALERTS_JOB,
        redeliver=True,
        staged_availability=[make_report(-10, 6), make_report(20, 16)],
    )
    assert_rows(
        alert_log.rows(),
        [
            ("A", at_minute(0), "raised", 0, 100),
            ("A", at_minute(20), "cleared", 31, 200),
        ],
    )


def test_late_reports_split_and_remove_outages(send, warehouse):
    first_batch = [
        make_report(-300),
        make_report(-60),
        make_report(60),
        make_report(60, carpark="B"),
    ]
    send(alerts.SILENT_CARPARKS_JOB, staged_availability=first_batch)
    assert_rows(
        alerts.read_outages(warehouse),
        [
            ("A", at_minute(-300), at_minute(-60), 240),
            ("A", at_minute(-60), at_minute(60), 120),
        ],
    )

    late_batch = [
        make_report(-200),
        make_report(0),
        make_report(70, carpark="B"),
        make_report(130, free=None),
    ]
    send(alerts.SILENT_CARPARKS_JOB, redeliver=True, staged_availability=late_batch)
    assert_rows(
        alerts.read_outages(warehouse),
        [
            ("A", at_minute(-300), at_minute(-200), 100),
            ("A", at_minute(-200), at_minute(-60), 140),
            ("A", at_minute(60), None, 70),
        ],
    )


def test_readings_are_deduplicated_within_and_across_batches(send, warehouse):
    readings = [make_reading(0, 27.0), make_reading(0, None, None)]
    send(weather.DEDUPLICATION_JOB, staged_temperature=readings * 2)
    send(
        weather.DEDUPLICATION_JOB,
        redeliver=True,
        staged_temperature=[*readings, make_reading(0, 27.5)],
    )
    assert_rows(
        warehouse.table(weather.DISTINCT_TEMPERATURES).rows(),
        [(MIDNIGHT, "W", 27.0), (MIDNIGHT, None, None), (MIDNIGHT, "W", 27.5)],
    )


def test_late_rainfall_merges_spells_across_midnight(send, warehouse):
    spells_table = warehouse.table(weather.SPELLS)
    send(
        weather.RAIN_SPELLS_JOB,
        staged_rainfall=[make_reading(m, 1.0) for m in (-10, 20, 40, 70)],
    )
    assert spells_table.rows().count() == 3
    send(
        weather.RAIN_SPELLS_JOB,
        redeliver=True,
        staged_rainfall=[make_reading(5, 2.0), make_reading(55, 0.0)],
    )
    assert spells_table.rows().count() == 2
    send(weather.RAIN_SPELLS_JOB, staged_rainfall=[make_reading(60, 0.5)])
    assert_rows(spells_table.rows(), [("W", at_minute(-10), at_minute(70), 6, 2.0)])


def test_stream_join_handles_late_rows_on_either_side(send, warehouse):
    send(
        weather.RAIN_TEMPERATURE_JOB,
        staged_rainfall=[make_reading(10, 0.2)],
        staged_temperature=[make_reading(500, 30.0)],
    )
    send(
        weather.RAIN_TEMPERATURE_JOB,
        redeliver=True,
        staged_rainfall=[make_reading(10, 0.2), make_reading(480, 0.4)],
        staged_temperature=[
            make_reading(-10, 25.0),
            make_reading(-11, 26.0),
            make_reading(10, 27.0, "other"),
        ],
    )
    assert_rows(
        warehouse.table(weather.RAIN_TEMPERATURE_PAIRS).rows(),
        [
            ("W", at_minute(10), 0.2, at_minute(-10), 25.0),
            ("W", at_minute(480), 0.4, at_minute(500), 30.0),
        ],
    )
