"""Tests for physical plan properties that keep queries efficient on large data."""

import re

import pytest

from lotwise.analytics.feeds import compute_daily_health
from lotwise.operators.daily import compute_weighted_daily_stats
from lotwise.operators.dimensions import build_time_dimension
from lotwise.queries.catalog import all_queries
from lotwise.sources.inputs import Inputs
from tests.support import get_physical_plan, setting


@pytest.fixture
def plan(spark, awkward_folder):
    return lambda name: get_physical_plan(all_queries()[name](spark, awkward_folder))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_slot_filter_is_pushed_down_to_all_three_scans(plan):
    assert plan("slot_filter").count("EqualTo(date_time,2019-12-25T03:00)") == 3


def test_daily_stats_shuffle_only_partial_aggregates(spark, awkward_folder):
    availability_df = Inputs(spark, awkward_folder).availability
    stats_df = compute_weighted_daily_stats(
        availability_df,
        build_time_dimension(availability_df),
        "lots_available",
        "carpark_id",
    )
    plan_text = get_physical_plan(stats_df)
    assert count_shuffles(plan_text) == 1
    assert "partial_max" in plan_text
    assert (
        "struct<date_time:timestamp_ntz,carpark_id:string,lots_available:int>"
        in plan_text
    )


@pytest.mark.parametrize(
    "name", ["flatten_weather", "flatten_availability", "datastore_scan"]
)
def test_responses_are_parsed_once_and_deduplicated_before_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == 1
    assert count_shuffles(plan_text) == 1
    assert "row_number(), 1, Partial" in plan_text


def test_feed_health_does_not_read_response_bodies(spark, awkward_folder):
    assert not compute_daily_health(
        Inputs(spark, awkward_folder).responses.drop("body")
    ).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "occupancy_gap_fill",
        "occupancy_anomalies",
        "occupancy_autocorrelation",
        "full_episodes",
        "daily_turnover",
        "stuck_counters",
        "capacity_changes",
        "rainfall_daily_peaks",
        "forecast_baseline_backtest",
        "seasonal_smoothing_forecast",
    ],
)
def test_time_series_queries_shuffle_once_to_aggregate_and_once_to_sort(plan, name):
    assert count_shuffles(plan(name)) == 2


@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations",
        "nearby_alternatives",
        "temperature_at_carparks",
        "occupancy_heatmap",
        "missing_slot_ranges",
        "audit_foreign_keys",
        "audit_primary_keys",
        "reconcile_dimensions",
    ],
)
def test_queries_use_equi_joins_with_auto_broadcast_disabled(spark, plan, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan(name))
