"""Tests for the batch schedule, using an archive small enough to verify by hand."""

import shutil
from datetime import date

import pytest

from lotwise.cli import main
from lotwise.operators.quality import QualityError
from lotwise.plans import checks, dimensions, facts, landing, schedule
from lotwise.sources import archive, datasets
from lotwise.warehouse import Table, Warehouse, star
from tests.faults import Stopped, stop_before_append
from tests.payloads import (
    availability,
    make_register_body,
    make_response,
    make_weather_body,
)
from tests.support import assert_rows, collect_multiset, list_data_files, make_df, time

REFRESH = "20190825T030000"
NEXT = "20190825T031000"
NEXT_YEAR = "20200825T031000"
AT_REFRESH = time("2019-08-25 03:00")
AT_NEXT = time("2019-08-25 03:10")
ADDRESS = ' BLK 1, "MAIN" ST\\\r\nØ '

FIRST_LOTS = {
    "CPA": [("C", "10", "100"), ("Y", "3", "20")],
    "CPB": [("C", "7", "50")],
    "CPZ": [("C", 1, 5)],
    "CPE": [],
}
NEXT_LOTS = {"CPA": [("C", 40, 100)], "CPB": [("C", 8, 50)]}
STATIONS = [
    ("ST1", "North Road", 1.375, 103.75),
    ("ST2", "Harbour, East", 1.25, 103.875),
]
RECORDS = [("CPA", ADDRESS, "30000.5", "31000.25"), ("CPB", "BLK 2", 28000, 38000)]

# The truncated body and the unparseable value are synthetic test data.
ARCHIVE = [
    make_response(
        1,
        "availability",
        REFRESH,
        availability("2019-08-25T02:59:27+08:00", FIRST_LOTS),
    ),
    make_response(2, "availability", NEXT, None, status=None),
    make_response(3, "availability", NEXT, availability("", NEXT_LOTS)),
    make_response(4, "availability", NEXT, '{"items": [{"carpark_da'),
    make_response(5, "availability", "20190825T032000", '{"items": []}'),
    make_response(
        6, "availability", NEXT_YEAR, availability("", {"CPA": [("C", "90", "100")]})
    ),
    make_response(
        7,
        "temperature",
        REFRESH,
        make_weather_body([("2019-08-25T03:00:00+08:00", {"ST1": 27.0})]),
    ),
    make_response(
        8,
        "temperature",
        NEXT,
        make_weather_body([("2019-08-25T03:09:00+08:00", {"ST1": 29})]),
    ),
    make_response(
        9,
        "rainfall",
        REFRESH,
        make_weather_body([("2019-08-25T03:00:00Z", {"ST1": 0, "ST7": None})]),
    ),
    make_response(
        10,
        "rainfall",
        NEXT,
        make_weather_body([("2019-08-25T03:10:00Z", {"ST1": 0.4})]),
    ),
    make_response(
        11,
        "rainfall",
        NEXT,
        make_weather_body([("2019-08-25T03:10:00Z", {"ST1": "0,6"})]),
    ),
    make_response(12, "humidity", REFRESH, make_weather_body([], STATIONS)),
    make_response(13, "datastore", REFRESH, make_register_body(RECORDS)),
    make_response(
        14,
        "datastore",
        REFRESH,
        make_register_body([("CPN", "BLK 3", "", None)]),
        page_no=1,
    ),
    make_response(15, "datastore", REFRESH, make_register_body([]), page_no=2),
]

# CPA's weighted mean is (10*4 + 3*4 + 40*2 + 90*1) / 11, truncated; unweighted it would be 35.75.
DAILY = [(8, 25, "CPA", 90, 3, 20), (8, 25, "CPB", 8, 7, 7), (8, 25, "CPZ", 1, 1, 1)]


@pytest.fixture(scope="module")
def responses(spark):
    return make_df(spark, "feed_responses", ARCHIVE * 2)


@pytest.fixture(scope="module")
def loaded(spark, responses, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    schedule.run_schedule(responses, warehouse)
    return warehouse


def collect_warehouse_tables(warehouse):
    specs = [
        *(fact.spec for fact in star.FACTS),
        *(star.TIME, star.CARPARK, star.WEATHER_STATIONS, star.DAILY_CARPARK_STATS),
        facts.load_report_spec(star.AVAILABILITY),
        landing.response_quarantine_spec("availability"),
    ]
    return {spec.name: collect_multiset(warehouse.table(spec).rows()) for spec in specs}


def test_daily_average_is_weighted_truncated_and_aggregated_across_years(loaded):
    assert_rows(loaded.table(star.DAILY_CARPARK_STATS).rows(), DAILY)


def test_time_table_has_one_row_per_lot_report(loaded):
    assert collect_multiset(loaded.table(star.TIME).rows()) == {
        (AT_REFRESH, 3, 25, 34, 8, 2019, 0): 4,
        (AT_NEXT, 3, 25, 34, 8, 2019, 0): 2,
        (time("2020-08-25 03:10"), 3, 25, 35, 8, 2020, 2): 1,
    }


def test_landing_zone_preserves_dimension_values(loaded):
    assert_rows(loaded.table(star.WEATHER_STATIONS).rows(), STATIONS)
    assert_rows(
        loaded.table(star.CARPARK).rows(),
        [
            ("CPA", ADDRESS, 31000.25, 30000.5, 100),
            ("CPA", ADDRESS, 31000.25, 30000.5, 20),
            ("CPB", "BLK 2", 38000, 28000, 50),
            ("CPN", "BLK 3", None, None, None),
        ],
    )


def test_slot_is_landed_as_csv_with_header(loaded):
    (file,) = list_data_files(loaded.path("landing", "temperature", f"slot_key={NEXT}"))
    assert (
        file.read_text() == "timestamp,station_id,value\n2019-08-25 03:09:00,ST1,29\n"
    )


def test_rejected_response_does_not_fall_back_to_older_response(loaded):
    stored_df = loaded.table(star.RAINFALL.spec).rows()
    assert_rows(stored_df, [(AT_REFRESH, "ST1", 0), (AT_REFRESH, "ST7", None)])


@pytest.mark.parametrize(
    ("feed", "findings"),
    [
        ("availability", [(2, "http_error"), (4, "malformed")]),
        ("rainfall", [(11, "bad_value")]),
        ("datastore", [(15, "empty")]),
    ],
)
def test_rejected_responses_are_quarantined_once(loaded, feed, findings):
    quarantine_df = loaded.table(landing.response_quarantine_spec(feed)).rows()
    assert_rows(quarantine_df.select("response_id", "reason"), findings)


def test_count_checks_are_reported_without_dropping_rows(loaded):
    assert_rows(
        loaded.table(facts.load_report_spec(star.TEMPERATURE)).rows(),
        [(AT_REFRESH, 1, 1, 1, True, True), (AT_NEXT, 1, 1, 0, True, False)],
    )
    refresh_report_df = loaded.table(
        dimensions.refresh_report_spec(star.CARPARK_DIMENSION)
    ).rows()
    assert_rows(refresh_report_df, [(AT_REFRESH, 3, 3, True)])


def test_run_resumed_after_crash_matches_clean_run(responses, warehouse, loaded):
    with stop_before_append(star.TIME), pytest.raises(Stopped):
        schedule.run_schedule(responses, warehouse)
    schedule.run_schedule(responses, warehouse)
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(loaded)


def test_rerun_is_idempotent_and_does_not_rewrite_fact_files(responses, loaded):
    tables = [
        loaded.table(spec) for spec in (star.TIME, *(fact.spec for fact in star.FACTS))
    ]
    state_before = collect_warehouse_tables(loaded), [
        list_data_files(table.path) for table in tables
    ]
    schedule.run_schedule(responses, loaded)
    assert (
        collect_warehouse_tables(loaded),
        [list_data_files(table.path) for table in tables],
    ) == state_before


def test_overlapping_ranges_match_single_run(responses, warehouse, loaded):
    schedule.run_schedule(responses, warehouse, end=AT_NEXT)
    schedule.run_schedule(responses, warehouse, start=AT_NEXT)
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(loaded)


def test_run_without_availability_data_fails(responses, warehouse):
    with pytest.raises(QualityError, match="daily_carpark_stats has no rows"):
        schedule.run_schedule(responses.limit(0), warehouse)


def test_revised_slot_removes_stale_readings_from_other_partitions(spark, warehouse):
    response_rows = [
        make_response(
            1, "temperature", NEXT, make_weather_body([("2017-01-01", {"ST1": 1})])
        ),
        make_response(
            2,
            "temperature",
            NEXT,
            make_weather_body([("2019-08-25 03:10:00", {"ST1": 2})]),
        ),
    ]
    for batch in (response_rows[:1], response_rows):
        facts.ingest_feed(
            make_df(spark, "feed_responses", batch), warehouse, star.TEMPERATURE
        )
    assert_rows(warehouse.table(star.TEMPERATURE.spec).rows(), [(AT_NEXT, "ST1", 2)])


def test_older_snapshot_does_not_overwrite_newer_dimension(spark, responses, warehouse):
    newer_responses = [
        make_response(
            20, "humidity", "20190925T030000", make_weather_body([], STATIONS[:1])
        )
    ]
    dimensions.refresh_stations(
        make_df(spark, "feed_responses", newer_responses), warehouse
    )
    dimensions.refresh_stations(responses, warehouse)
    assert_rows(warehouse.table(star.WEATHER_STATIONS).rows(), STATIONS[:1])


def test_backfill_skips_loaded_slots_and_reloads_interrupted_slots(
    responses, warehouse
):
    responses = archive.select_responses(responses, ["availability"])
    fact_table = warehouse.table(star.AVAILABILITY.spec)
    schedule.backfill(responses, warehouse, AT_REFRESH, AT_NEXT)
    files_before = list_data_files(fact_table.path)
    with stop_before_append(facts.load_report_spec(star.AVAILABILITY)), pytest.raises(
        Stopped
    ):
        schedule.backfill(responses, warehouse, AT_REFRESH)
    coverage_df = schedule.backfill(responses, warehouse, AT_REFRESH)

    assert files_before <= list_data_files(fact_table.path)
    assert coverage_df.count() == 3 * 367
    assert_rows(
        coverage_df.filter("fact_rows > 0"),
        [
            ("availability", date(2019, 8, 25), 126, 2, 6),
            ("availability", date(2020, 8, 25), 20, 1, 1),
        ],
    )


def test_landing_slot_again_overwrites_only_that_slot(spark, responses, warehouse):
    landing.land_as_received(responses, warehouse, datasets.RAINFALL)
    empty_response_df = make_df(
        spark,
        "feed_responses",
        [make_response(30, "rainfall", REFRESH, make_weather_body([]))],
    )
    landing.land_as_received(empty_response_df, warehouse, datasets.RAINFALL)
    landed_df = warehouse.table(datasets.RAINFALL.landing).rows()
    assert_rows(landed_df, [("2019-08-25 03:10:00", "ST1", "0,6")])


def test_snapshot_source_filters_by_feed_and_slot(responses):
    snapshots_df = archive.scan_snapshots(responses, ["availability"], AT_NEXT, AT_NEXT)
    result_df = snapshots_df.select("request_time", "responses", "response_id")
    assert_rows(result_df, [("2019-08-25T03:10:00", 3, 3)])
    with pytest.raises(ValueError, match="unknown feed snow"):
        archive.scan_snapshots(responses, ["snow"])


def test_single_day_backfill_scans_only_that_partition(responses, loaded, monkeypatch):
    original_scan = Table._scan
    scanned_partitions = []

    def spy_scan(table, partitions):
        if table.spec.name in {fact.name for fact in star.FACTS}:
            scanned_partitions.append(partitions)
        return original_scan(table, partitions)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    warehouse_copy = Warehouse(loaded.spark, f"{loaded.location}-facts")
    shutil.copytree(
        loaded.location,
        warehouse_copy.location,
        ignore=shutil.ignore_patterns("daily_*"),
    )
    schedule.backfill(
        responses, warehouse_copy, time("2020-08-25 00:00"), time("2020-08-25 23:50")
    )
    assert scanned_partitions and all(
        partitions == {date(2020, 8, 25)} for partitions in scanned_partitions
    )


def test_cli_summarises_stored_weather_fact_by_name(loaded):
    assert (
        main(["summarise", "temperature_events", "--warehouse", loaded.location]) == 0
    )
    summary_df = loaded.table(star.DAILY_SUMMARIES[star.TEMPERATURE]).rows()
    assert_rows(
        summary_df,
        [(8, 25, "ST1", 27.0, 27.0, 27.0), (None, None, "ST1", 29.0, 29.0, 29.0)],
    )


def test_enforced_check_failure_blocks_daily_table_until_fixed(
    spark, responses, warehouse, tmp_path
):
    responses.write.parquet(str(tmp_path / "feed_responses.parquet"))
    assert main(
        ["run", "--enforce", "--data", str(tmp_path), "--warehouse", warehouse.location]
    )
    checks_table, daily_table = map(
        warehouse.table, (checks.SLOT_CHECKS, star.DAILY_CARPARK_STATS)
    )
    assert_rows(
        checks_table.rows().filter("NOT passed"),
        [("temperature", AT_NEXT, 1, 0, False, False)],
    )

    with pytest.raises(QualityError, match="count check"):
        schedule.run_schedule(
            responses, warehouse, time("2020-01-01 00:00"), enforcing=True
        )
    assert collect_multiset(checks_table.rows().filter("published"), "slot") == {
        (AT_REFRESH,): 3
    }
    assert_rows(
        daily_table.rows().filter("carpark_id = 'CPA'"), [(8, 25, "CPA", 10, 3, 6)]
    )

    on_time_response = make_response(
        20,
        "temperature",
        NEXT,
        make_weather_body([("2019-08-25T03:10:00", {"ST1": 29})]),
    )
    corrected_df = responses.union(make_df(spark, "feed_responses", [on_time_response]))
    assert_rows(
        schedule.run_schedule(
            corrected_df, warehouse, AT_NEXT, AT_NEXT, enforcing=True
        ),
        DAILY,
    )


def test_duplicate_register_ids_fail_enforced_check(spark, warehouse):
    duplicate_ids_response = make_response(
        1, "datastore", REFRESH, make_register_body(RECORDS * 2)
    )
    dimensions.refresh_carparks(
        make_df(spark, "feed_responses", [duplicate_ids_response]), warehouse
    )
    with pytest.raises(QualityError, match="count check of carpark"):
        checks.enforce_checks(warehouse)
