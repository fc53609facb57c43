"""Tests for loading data lake files from disk. The malformed files are synthetic test data."""

import pytest

from lotwise.plans import lake
from lotwise.sources import datasets, day_files, landed_files
from tests.payloads import make_weather_body
from tests.support import assert_rows, time

SLOT = time("2020-03-25 03:00")
FILES = {
    "a/carpark_20200325T030000.csv": "t,id,type,total,free\r\n2020-03-25,A1,C,50,7\r\n\r\n",
    "b/carpark_20200325T030000.csv": "h\n2020-03-25,B1,C,1,2\n,B2,C,x,2\nsoon,B3,C,1,2\nB4\n",
    "c/carpark_20200325T030000.csv": "\n",
    "d/carpark_20200325T030000.csv.tmp": "h\n2020-03-25,D1,C,1,2\n",
    "a/carpark_info_20200325T030000.csv": 'h\nA1,"Ø ""1"",\n\\ ",1e3,\n',
    "a/rainfall_20200325T030000.csv": "h\n2020-03-25T02:59:00+08:00,W1, 0.2\n",
    "a/temperature/2020-03-25.json": make_weather_body(
        [("2020-03-25 03:00:00", {'W"1': 27.5})], indent=2
    ),
    "b/temperature/2020-03-25.json": make_weather_body(
        [("2020-03-25", {"W2": 1, "W3": "--"})]
    ),
    "c/temperature/2020-03-25.json": '{"items": [',
    "a/humidity/2020-03-25.json": make_weather_body([("2020-03-25", {"W1": 80})]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("lake")
    for name, text in FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def files(spark, folder):
    return landed_files.read_lake(spark, folder)


def test_staging_maps_fields_by_position_and_rejects_entire_invalid_file(
    files, warehouse
):
    for _ in range(2):
        staged_df = lake.stage_files(files, warehouse, datasets.AVAILABILITY)
    assert_rows(staged_df, [(time("2020-03-25 00:00"), "A1", "C", 50, 7, SLOT)])
    rejected_df = warehouse.table(
        lake.file_quarantine_spec(datasets.AVAILABILITY)
    ).rows()
    assert_rows(
        rejected_df.select("reason", "csv_text"),
        [("missing_time", FILES["b/carpark_20200325T030000.csv"])],
    )


def test_staging_preserves_quoted_text(files, warehouse):
    staged_df = lake.stage_files(files, warehouse, datasets.CARPARKS)
    assert_rows(staged_df, [("A1", 'Ø "1",\n\\ ', 1000.0, None, SLOT)])


def test_invalid_records_are_quarantined(files, warehouse):
    report = lake.validate_files(files, warehouse)
    assert_rows(
        report.filter("NOT accepted").drop("file_id"),
        [("carpark", 4, 1, 1, 1, 1, False)],
    )
    assert_rows(
        warehouse.table(lake.INVALID_RECORDS)
        .rows()
        .select("record_no", "reason", "line"),
        [
            (2, "missing_time", ",B2,C,x,2"),
            (3, "bad_time", "soon,B3,C,1,2"),
            (4, "wrong_width", "B4"),
        ],
    )


def test_unlisted_columns_stay_null(files, warehouse):
    target_cols = ["date_time", "station_id", "rainfall"]
    lake.append_files(
        files, warehouse, datasets.RAINFALL, lake.WEATHER_READINGS, target_cols
    )
    stored_df = warehouse.table(lake.WEATHER_READINGS).rows()
    assert_rows(stored_df, [(time("2020-03-25 02:59"), "W1", None, 0.2)])


@pytest.mark.parametrize(
    "listed",
    [
        ["date_time", "station_id", "snow"],
        ["date_time", "rainfall"],
        ["date_time", "rainfall", "rainfall"],
    ],
)
def test_invalid_column_list_is_rejected_before_any_write(files, warehouse, listed):
    with pytest.raises(ValueError):
        lake.append_files(
            files, warehouse, datasets.RAINFALL, lake.WEATHER_READINGS, listed
        )
    assert not warehouse.table(lake.file_quarantine_spec(datasets.RAINFALL)).exists()


def test_daily_json_files_load_via_csv(spark, folder, warehouse):
    documents = day_files.read_day_files(spark, folder)
    target = lake.WEATHER_TABLE
    lake.load_day_files(
        documents, warehouse, "temperature", target, list(target.columns)
    )
    assert_rows(warehouse.table(target).rows(), [(SLOT, 'W"1', 27.5)])
    rejected_df = warehouse.table(lake.REJECTED_DAY_FILES).rows()
    assert_rows(rejected_df.select("reason"), [("bad_value",), ("malformed",)])
