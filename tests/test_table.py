"""Tests for warehouse table writes, rewrites and recovery from a crash during a rewrite."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwise.warehouse import TableSpec, by_date, columns
from tests.faults import Stopped, stop_during_swap
from tests.support import assert_rows, list_data_files, make_df, time

SCHEMA = "date_time timestamp_ntz, name string, amount int"
PARTITIONED_SPEC = TableSpec(
    "dated", columns(SCHEMA), by_date("date_time"), order=("date_time", "name")
)
UNPARTITIONED_SPEC = TableSpec("flat", columns(SCHEMA))
MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)
ROWS = [
    (time("2020-01-06 10:00"), "b", 1),
    (time("2020-01-06 10:00"), None, 2),
    (time("2020-01-06 09:00"), "c", None),
    (time("2020-01-07 00:00"), "a", 4),
    (None, "undated", 5),
]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(make_df(spark, SCHEMA, ROWS))
    return table


def doubled(rows):
    return rows.withColumn("amount", F.col("amount") * 2)


@pytest.mark.parametrize("name", ["", ".", "..", "/etc", "reports/../..", "reports/"])
def test_rejects_table_names_with_unsafe_paths(name):
    with pytest.raises(ValueError, match="does not name a folder"):
        TableSpec(name, columns(SCHEMA))


def test_unwritten_table_is_empty(warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    assert table.rows().dtypes == list(PARTITIONED_SPEC.columns.items())
    assert_rows(table.rows(), [])
    assert table.partitions() == []


def test_append_keeps_duplicates_and_replace_overwrites_all_rows(spark, table):
    table.append(make_df(spark, SCHEMA, ROWS[:1]))
    assert_rows(table.rows(), [*ROWS, ROWS[0]])
    table.replace(make_df(spark, SCHEMA, []))
    assert_rows(table.rows(), [])


def test_date_partition_is_written_as_one_sorted_file(table):
    assert table.partitions() == [MONDAY, TUESDAY, None]
    (file,) = list_data_files(f"{table.path}/fact_date={MONDAY}")
    assert pq.ParquetFile(file).read()["name"].to_pylist() == ["c", None, "b"]


def test_read_at_timestamp_prunes_other_partitions(table):
    result_df = table.read_at("date_time", [time("2020-01-06 09:00")])
    assert_rows(result_df.select("name"), [("c",)])
    assert [f"fact_date={MONDAY}" in file for file in result_df.inputFiles()] == [True]


def test_insert_maps_values_to_listed_columns_by_position(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append_columns(
        make_df(spark, "x int, y string", [(1, "a")]), ["amount", "name"]
    )
    table.insert_values(
        ["date_time", "amount"], (time("2020-03-08 02:30"), 2), (None, None)
    )
    assert_rows(
        table.rows(), [(None, "a", 1), (time("2020-03-08 02:30"), None, 2), (None,) * 3]
    )
    with pytest.raises(ValueError, match="no column colour"):
        table.insert_values(["colour"], ("red",))


def test_delete_rewrites_only_partitions_with_matching_rows(table):
    tuesday_files = list_data_files(f"{table.path}/fact_date={TUESDAY}")
    table.delete(F.col("amount") < 3)
    assert_rows(table.rows(), ROWS[2:])
    assert list_data_files(f"{table.path}/fact_date={TUESDAY}") == tuesday_files


def test_rewrite_can_empty_a_partition(table):
    table.rewrite(
        lambda stored_df: stored_df.filter("amount = 1"), [MONDAY, TUESDAY, None]
    )
    assert_rows(table.rows(), ROWS[:1])


def test_failed_verification_leaves_table_unchanged(table):
    def fail_verification(stored_df, staged_df):
        raise ValueError(f"{stored_df.count()} rows became {staged_df.count()}")

    with pytest.raises(ValueError, match="3 rows became 1"):
        table.rewrite(
            lambda stored_df: stored_df.filter("amount = 1"),
            [MONDAY],
            verify=fail_verification,
        )
    assert_rows(table.rows(), ROWS)


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_crash_during_swap_does_not_lose_or_duplicate_rows(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.append(make_df(spark, SCHEMA, ROWS))
    with stop_during_swap(spec), pytest.raises(Stopped):
        table.rewrite(doubled)

    expected = [
        (timestamp, name, amount and amount * 2) for timestamp, name, amount in ROWS
    ]
    assert_rows(table.rows(), expected)
    table.append(make_df(spark, SCHEMA, ROWS[:1]))
    assert_rows(
        spark.read.parquet(table.path).select(*spec.columns), [*expected, ROWS[0]]
    )


def test_partitions_are_read_from_correct_location_after_crash(table):
    with stop_during_swap(PARTITIONED_SPEC), pytest.raises(Stopped):
        table.rewrite(doubled, [TUESDAY])
    assert_rows(table.read([TUESDAY, None]).select("amount"), [(8,), (5,)])
    assert_rows(table.read([MONDAY]).select("amount"), [(1,), (2,), (None,)])
    assert_rows(table.read([]), [])
