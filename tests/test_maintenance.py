"""Tests for table maintenance: loading facts by name, resetting, compacting and publishing."""

from collections import Counter
from datetime import date

import pytest

from lotwise.operators.quality import QualityError
from lotwise.plans import facts
from lotwise.queries import star_schema
from lotwise.warehouse import star
from tests.support import (
    assert_same_table,
    collect_multiset,
    list_data_files,
    make_df,
    run_sql,
    time,
)

SCHEMA = "date_time timestamp_ntz, station_id string, rainfall double"
INPUT_ROWS = [
    (time("2020-03-07 23:59:59.999999"), " w1", 0.2),
    (time("2020-03-08 02:30"), None, None),
    (time("2020-03-08 02:30"), "W2", -99.9),
    (time("2020-03-09 00:00"), "W1", 0.0),
]


@pytest.fixture
def rainfall(spark, warehouse):
    for _ in range(3):
        facts.load_fact(
            warehouse, "rainfall_events", make_df(spark, SCHEMA, INPUT_ROWS)
        )
    return warehouse.table(star.RAINFALL.spec)


def test_unknown_fact_table_is_rejected_before_any_write(spark, warehouse):
    with pytest.raises(ValueError, match="unknown fact 'time'"):
        facts.load_fact(
            warehouse, "time", make_df(spark, SCHEMA, INPUT_ROWS), append=False
        )
    assert not list_data_files(warehouse.location)


def test_compaction_query_preserves_all_rows(spark, awkward_folder):
    report = star_schema.fact_compaction(spark, awkward_folder)
    reference_sql = """
        SELECT date_time::DATE AS fact_date, fact_date < max(fact_date) OVER () AS closed,
               count(*) AS row_count, count(DISTINCT station_id) AS stations,
               max(rainfall) AS max_rainfall
        FROM staged_rainfall GROUP BY fact_date
    """
    partition_stats = report.drop("files_before", "files_after")
    assert_same_table(partition_stats.toArrow(), run_sql(reference_sql, awkward_folder))
    for row in report.collect():
        assert row.files_after == (1 if row.closed else row.files_before)


def test_reset_query_describes_eleven_empty_tables(spark, awkward_folder):
    schema_rows = collect_multiset(star_schema.star_schema_reset(spark, awkward_folder))
    column_counts = Counter(table for table, *_ in schema_rows)
    assert sorted(column_counts.values()) == [3, 3, 3, 3, 3, 4, 4, 4, 5, 5, 7]
    assert {row_count for *_, row_count in schema_rows} == {0}
    assert {row[1:4] for row in schema_rows if row[0] == "carpark_availability"} == {
        ("date_time", 1, "timestamp_ntz"),
        ("carpark_id", 2, "string"),
        ("lots_available", 3, "int"),
    }
