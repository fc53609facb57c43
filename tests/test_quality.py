"""Tests for data quality enforcement, profiling and approximate aggregations."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotwise.operators import profiling, quality
from lotwise.operators.daily import compute_weighted_daily_stats
from lotwise.operators.dimensions import build_time_dimension
from lotwise.queries import checks, parking, star_schema
from lotwise.sources.inputs import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_rows,
    get_data_folder,
    make_df,
    run_sql,
    time,
)

SLOT = time("2020-01-25 03:00")
LATER = time("2020-01-25 03:10")


@pytest.mark.parametrize(
    "check",
    [checks.validate_payloads, checks.reconcile_facts, checks.reconcile_dimensions],
)
def test_enforcing_modes_raise_on_dirty_data(spark, awkward_folder, check):
    with pytest.raises(quality.QualityError, match="failed, for example"):
        check(spark, awkward_folder, enforcing=True)


def test_row_count_check_fails_on_missing_and_empty_tables(spark, tmp_path):
    with pytest.raises(quality.QualityError, match="cannot be read"):
        checks.table_counts(spark, tmp_path, enforcing=True)
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), tmp_path / f"{name}.parquet")
    with pytest.raises(quality.QualityError, match="the check for rows failed"):
        checks.table_counts(spark, tmp_path, enforcing=True)


def test_reconciliation_passes_on_initial_load_and_fails_on_rerun(spark):
    rows = [(SLOT, "W1", 27.0, SLOT, SLOT), (SLOT, "W1", 27.0, SLOT, LATER)]
    report_df = quality.reconcile_loads(make_df(spark, "staged_temperature", rows))
    assert_rows(report_df, [(SLOT, SLOT, 1, 1, True), (SLOT, LATER, 1, 2, False)])
    assert quality.enforce(report_df.filter("passed"), "the count check").count() == 1


def test_malformed_slot_key_is_rejected_before_reading(spark):
    with pytest.raises(ValueError, match="slot key"):
        star_schema.slot_filter(spark, "no such folder", "2019-12-25")


def compute_daily_stats(spark, fact_rows, timestamps_df):
    fact_df = make_df(spark, "date_time timestamp_ntz, id string, lots int", fact_rows)
    return compute_weighted_daily_stats(
        fact_df, build_time_dimension(timestamps_df), "lots", "id"
    )


def test_daily_average_truncates_toward_zero_and_keeps_unmatched_facts(spark):
    rows = [
        (SLOT, "neg", -3),
        (SLOT, "neg", -4),
        (SLOT, None, None),
        (LATER, "lost", 5),
    ]
    assert_rows(
        compute_daily_stats(
            spark, rows, make_df(spark, "date_time timestamp_ntz", [(SLOT,)])
        ),
        [
            (1, 25, "neg", -3, -4, -3),
            (1, 25, None, None, None, None),
            (None, None, "lost", 5, 5, 5),
        ],
    )


def test_daily_average_does_not_overflow_for_hot_key(spark):
    max_int = 2**31 - 1
    skewed_timestamps_df = spark.range(2_000_000).selectExpr(
        f"TIMESTAMP_NTZ'{SLOT}' AS date_time"
    )
    stats_df = compute_daily_stats(
        spark, [(SLOT, "hot", max_int)] * 5000, skewed_timestamps_df
    )
    assert_rows(stats_df, [(1, 25, "hot", max_int, max_int, max_int)])


def test_profile_statistics_match_numpy(spark):
    rng = Random(3)
    spread = [rng.choice([0.0, rng.gauss(1e6, 5)]) for _ in range(2001)]
    samples = {
        "spread": spread,
        "four": [27, 28, None, 29, 32],
        "one": [1],
        "none": [None],
    }
    tables = {
        n: make_df(spark, f"{n} double", [(v,) for v in vs])
        for n, vs in samples.items()
    }
    profiles = {name: stats for name, *stats in profiling.describe(tables).collect()}

    quartiles = np.quantile(spread, [0, 0.25, 0.5, 0.75, 1])
    moments = [2001, np.mean(spread), np.std(spread, ddof=1)]
    assert profiles["spread"] == pytest.approx([*moments, *quartiles], rel=1e-12)
    assert profiles["four"] == pytest.approx(
        [4, 29, 2.160247, 27, 27.75, 28.5, 29.75, 32]
    )
    assert profiles["one"] == [1, 1, None, 1, 1, 1, 1, 1]
    assert profiles["none"] == [0, *[None] * 7]


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_folder):
    return (
        awkward_folder if request.param == "awkward" else get_data_folder(request.param)
    )


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = """
        SELECT carpark_id, lot_type, list(lots_available) AS lots
        FROM staged_availability WHERE lots_available IS NOT NULL GROUP BY ALL
    """
    exact_rows = run_sql(exact_sql, folder).to_pylist()
    lots_by_group = {
        (row["carpark_id"], row["lot_type"]): row["lots"] for row in exact_rows
    }
    approx_df = parking.approx_availability_quantiles(spark, folder)
    for carpark, lot_type, count, *quantiles in approx_df.collect():
        lots = np.array(lots_by_group.pop((carpark, lot_type)))
        assert count == len(lots)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert value in lots
            assert (lots < value).sum() <= (probability + 0.01) * count + 1
            assert (lots <= value).sum() >= (probability - 0.01) * count - 1
    assert not lots_by_group


def test_approx_coverage_is_within_five_percent(spark, folder):
    exact_sql = """
        SELECT ['day', 'month', 'all'][level] AS grain,
               [date_time::DATE, date_trunc('month', date_time)::DATE, NULL][level] AS period_start,
               count(*) AS row_count, count(DISTINCT carpark_id) AS carparks,
               count(DISTINCT (carpark_id, date_time)) AS reports
        FROM staged_availability, range(1, 4) levels(level)
        WHERE carpark_id IS NOT NULL GROUP BY ALL
    """
    expected_by_period = {
        (r["grain"], r["period_start"]): r
        for r in run_sql(exact_sql, folder).to_pylist()
    }
    for row in checks.approx_coverage_rollup(spark, folder).collect():
        expected = expected_by_period.pop((row.grain, row.period_start))
        assert row.row_count == expected["row_count"]
        assert row.carparks == pytest.approx(expected["carparks"], rel=0.05, abs=2)
        assert row.reports == pytest.approx(expected["reports"], rel=0.05, abs=2)
    assert not expected_by_period
