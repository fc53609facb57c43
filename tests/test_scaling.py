"""Tests that shuffle volume, storage and per-task input stay small as tables grow.

All reports, readings and responses are synthetic.
"""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwise import runtime
from lotwise.analytics import local_weather, places
from lotwise.forecasting import day_ahead, features, hour_ahead
from lotwise.functions import clock
from lotwise.operators import series
from lotwise.plans import facts, merges, polling
from lotwise.queries import forecasts, parking, star_schema, weather
from lotwise.sources import live
from lotwise.sources.inputs import Inputs
from lotwise.streaming import forecasts as scoring
from lotwise.streaming import ingest
from lotwise.streaming.replay import deliver
from lotwise.warehouse import Warehouse, star
from tests.support import (
    make_arrow_table,
    assert_same_table,
    collect_multiset,
    list_data_files,
    make_df,
    setting,
    time,
)

# Daylight saving time starts in New York on this date, skipping an hour.
START = time("2020-03-08 00:00")
TIMES = [START + clock.SLOT * i for i in range(2 * clock.SLOTS_PER_DAY)]
CARPARKS = [f"P{i}" for i in range(20)]
REPORTS = [
    (ts, carpark, "C", (slot_index + carpark_index) % 300, 300, ts)
    for slot_index, ts in enumerate(TIMES)
    for carpark_index, carpark in enumerate(CARPARKS)
]
SNAPSHOT_TIME = START - clock.DAY
TABLES = {
    "staged_availability": REPORTS,
    "staged_temperature": [(ts, "W", 27.5, ts, ts) for ts in TIMES],
    "staged_rainfall": [(ts, "W", ts.hour % 2, ts, ts) for ts in TIMES],
    "staged_carparks": [
        (carpark, "", 100.0 * i, 0.0, SNAPSHOT_TIME)
        for i, carpark in enumerate(CARPARKS[1:])
    ],
    "staged_stations": [("W", "", -4.0, 80.0, SNAPSHOT_TIME)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("two_days")
    for name, rows in TABLES.items():
        pq.write_table(make_arrow_table(name, rows), path / f"{name}.parquet")
    return str(path)


@pytest.fixture
def inputs(spark, folder):
    """Yield the input tables with automatic broadcast joins disabled to simulate large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield Inputs(spark, folder)


def find_plan_nodes(df, node_type):
    """Yield the physical plan nodes whose class name is ``node_type``."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        class_name = node.getClass().getSimpleName()
        children = node.children()
        if class_name == node_type:
            yield node
        elif class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack.extend(map(children.apply, range(children.size())))


def count_shuffled_rows(df):
    df.collect()
    shuffles = find_plan_nodes(df, "ShuffleExchangeExec")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def test_stream_stores_one_row_per_carpark_day_and_aggregates_late_reports(
    inputs, warehouse
):
    unaligned_row = (START + timedelta(hours=2, microseconds=7), "P0", "C", 1, 2, START)
    late_df = make_df(
        inputs.spark, "staged_availability", [REPORTS[0], REPORTS[0], unaligned_row]
    )
    deliver(scoring.SCORING_JOB, warehouse, inputs.availability, inputs.rainfall)
    deliver(scoring.SCORING_JOB, warehouse, late_df, inputs.rainfall.limit(0))
    stored_df = (
        warehouse.table(scoring.OCCUPANCY_POINTS)
        .read()
        .withColumnRenamed("fact_date", "date")
    )
    assert stored_df.count() == 2 * len(CARPARKS) + 1
    assert collect_multiset(series.unpack_point_bundles(stored_df)) == collect_multiset(
        series.points(inputs.availability.union(late_df))
    )


def test_rainfall_join_does_not_shuffle_individual_points(inputs):
    bundles_df = runtime.scratch_table(series.build_point_bundles(inputs.availability))
    assignments_df = features.assign_stations_as_of(
        inputs.carparks, inputs.stations, START
    )
    rainfall_df = features.aggregate_rainfall_by_slot(inputs.rainfall)
    points_df = features.with_local_rain(
        series.unpack_point_bundles(bundles_df), assignments_df, rainfall_df
    )
    assert (
        count_shuffled_rows(features.build_hour_ahead_examples(points_df))
        < len(REPORTS) / 2
    )
    assert collect_multiset(points_df, "date_time", "carpark_id", "rainfall") == {
        (ts, carpark, 0 if carpark == "P0" else ts.hour % 2): 1
        for ts, carpark, *_ in REPORTS
    }


def test_lookback_times_produce_same_features_as_full_history(spark):
    hours = [START + clock.HOUR * i for i in range(24 * 35)]
    rows = [(hour, "A", "C", i**2 % 7, 7, hour) for i, hour in enumerate(hours)]
    points_df = series.points(make_df(spark, "staged_availability", rows))
    origins = {time("2020-04-10 23:00"), time("2020-04-11 00:00")}

    def collect_features(history_df):
        examples_df = features.build_hour_ahead_examples(history_df).filter(
            clock.is_any_of("date_time", origins)
        )
        return collect_multiset(examples_df, *features.HISTORY_FEATURES, "usually_full")

    lookback_times = features.get_lookback_times(origins)
    assert len(lookback_times) <= 2 * (20 + 8) + 3
    assert collect_features(
        points_df.filter(clock.is_any_of("date_time", lookback_times))
    ) == collect_features(points_df)


def test_training_examples_shuffle_each_report_once(inputs, monkeypatch):
    single_reading_df = make_df(
        inputs.spark, "staged_temperature", TABLES["staged_temperature"][:1]
    )
    monkeypatch.setattr(Inputs, "temperature", single_reading_df)
    examples_df = hour_ahead.build_weather_examples(inputs, START)
    assert count_shuffled_rows(examples_df) < 1.6 * len(REPORTS)
    assert examples_df.count() == len(CARPARKS) * (len(TIMES) - 6)
    assert examples_df.filter("temperature = 27.5").count() == 4 * (len(CARPARKS) - 1)


def test_forward_filled_readings_are_not_shuffled(inputs):
    hourly_df = inputs.temperature.filter("minute(date_time) = 0")
    aligned_df = local_weather.align_weather_to_slots(
        hourly_df, inputs.rainfall.limit(0)
    )
    assert count_shuffled_rows(aligned_df) <= 2 * 48
    assert aligned_df.count() == 4 * 48


@pytest.fixture(scope="module")
def large_folder(tmp_path_factory):
    """Write the test tables with the availability reports duplicated to about 60 MB."""
    path = tmp_path_factory.mktemp("repeated")
    for name, rows in TABLES.items():
        table = pa.concat_tables(
            [make_arrow_table(name, rows)] * (300 if rows is REPORTS else 1)
        )
        pq.write_table(
            table, path / f"{name}.parquet", use_dictionary=False, compression="none"
        )
    return str(path)


@pytest.fixture
def small_cluster(spark, monkeypatch):
    """Return an untuned session that plans like a one-core cluster with two shuffle partitions."""
    monkeypatch.setattr(runtime, "is_local", lambda _: False)
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def assert_shuffles_are_fine_grained(df, folder):
    input_bytes = Path(folder, "staged_availability.parquet").stat().st_size
    shuffles = find_plan_nodes(df, "ShuffleExchangeExec")
    assert (
        input_bytes
        / min(node.outputPartitioning().numPartitions() for node in shuffles)
        <= 4e6
    )
    assert (
        df.sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "16m"
    )


def test_point_in_time_join_partitions_scale_with_input_size(
    small_cluster, large_folder
):
    joined_df = star_schema.availability_point_in_time(small_cluster, large_folder)
    assert_shuffles_are_fine_grained(joined_df, large_folder)


def test_explicit_initial_partition_count_is_preserved(small_cluster, large_folder):
    option = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    small_cluster.conf.set(option, "3")
    Inputs(small_cluster, large_folder).read("staged_availability")
    assert small_cluster.conf.get(option) == "3"


def bytes_per_scan_task(df, folder):
    (scan,) = find_plan_nodes(df, "FileSourceScanExec")
    input_bytes = Path(folder, "staged_availability.parquet").stat().st_size
    return input_bytes / scan.inputRDD().getNumPartitions()


@pytest.mark.parametrize(
    "query",
    [
        parking.occupancy_gap_fill,
        forecasts.seasonal_smoothing_forecast,
        parking.weekly_occupancy_profile,
        parking.occupancy_anomalies,
        forecasts.forecast_baseline_backtest,
        parking.occupancy_autocorrelation,
    ],
)
def test_aggregation_input_bytes_per_task_are_bounded(
    small_cluster, large_folder, query
):
    assert (
        bytes_per_scan_task(query(small_cluster, large_folder), large_folder)
        <= 8 * 2**20
    )


def test_only_rerun_slots_are_shuffled_by_key(inputs):
    rerun_row = (START, "P0", "C", 9, 300, TIMES[-1])
    availability_df = inputs.availability.union(
        make_df(inputs.spark, "staged_availability", [rerun_row])
    )
    # The single rerun slot fits under this broadcast threshold, but its full key does not.
    with setting(inputs.spark, "spark.sql.autoBroadcastJoinThreshold", "30"):
        latest_df = merges._keep_latest_version(
            merges._with_version(availability_df, is_new=True)
        )
        assert count_shuffled_rows(latest_df) <= 2 * len(CARPARKS)
    assert collect_multiset(latest_df, *availability_df.columns) == dict.fromkeys(
        [rerun_row, *REPORTS[1:]], 1
    )


def test_nearby_alternatives_shuffles_availability_in_daily_bundles(inputs):
    alternatives_df = places.nearby_alternatives(inputs.availability, inputs.carparks)
    assert count_shuffled_rows(alternatives_df) < len(REPORTS) / 10
    assert (
        collect_multiset(alternatives_df)["P15", TIMES[285], 9, "P14", 100.0, 299] == 1
    )


def test_weather_join_partitions_scale_with_input_size(small_cluster, large_folder):
    joined_df = weather.availability_weather_asof(small_cluster, large_folder)
    assert_shuffles_are_fine_grained(joined_df, large_folder)


def test_archive_date_partition_is_split_into_multiple_row_groups(spark, warehouse):
    rows = [
        (n, "rainfall", f"A{n}", "20200308T000000", 0, START, 200, "{}")
        for n in range(9000)
    ]
    table = warehouse.table(ingest.RECEIVED_RESPONSES)
    table.append(make_df(spark, "feed_responses", rows))
    assert (
        sum(
            pq.read_metadata(path).num_row_groups
            for path in list_data_files(table.path)
        )
        >= 4
    )


def test_poll_stores_outcomes_and_infers_missing_ones(spark, warehouse):
    request = ("rainfall", "north", "20200308T000000", 0)
    table = warehouse.table(polling.RESPONSES)
    table.append(make_df(spark, "feed_responses", [(1, *request, START, 200, "{}")]))
    areas_df = make_df(spark, "area string", [("north",)])

    def fake_fetch(pending_df):
        return pending_df.withColumns({"status": F.lit(200), "body": F.lit("{}")})

    request_counts = [
        polling.poll_on_schedule(areas_df, warehouse, fake_fetch, ts, end=START)
        for ts in TIMES[:4:3]
    ]
    assert request_counts == [5, 0]
    assert collect_multiset(table.read(), "answered") == {(True,): 5, (None,): 1}


def test_request_schedule_for_many_areas_uses_default_parallelism(spark):
    areas_df = spark.range(0, 200, 1, 1).select(
        F.col("id").cast("string").alias("area")
    )
    requests_df = live.build_scheduled_requests(areas_df, START, START)
    assert requests_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_day_ahead_windows_share_one_shuffle(inputs, warehouse, monkeypatch):
    shuffled_row_counts = []

    def spy_scratch_table(examples_df):
        shuffled_row_counts.append(count_shuffled_rows(examples_df))
        return runtime.scratch_table(examples_df)

    monkeypatch.setattr(day_ahead, "scratch_table", spy_scratch_table)
    day_ahead.forecast_with_intervals(warehouse, inputs.availability, START)
    assert shuffled_row_counts == [2 * len(REPORTS)]


def test_fact_table_scan_bytes_per_task_are_bounded(
    small_cluster, large_folder, tmp_path
):
    table = Warehouse(runtime.tune(small_cluster), str(tmp_path)).table(
        star.AVAILABILITY.spec
    )
    data_file = Path(table.path, "fact_date=2020-03-08", "part-0.parquet")
    data_file.parent.mkdir(parents=True)
    data_file.hardlink_to(Path(large_folder, "staged_availability.parquet"))
    assert bytes_per_scan_task(table.read(), large_folder) <= 8 * 2**20


@pytest.fixture
def coarse_cluster(small_cluster, monkeypatch):
    """Return ``small_cluster`` explicitly set to Spark's large default split and partition sizes."""
    monkeypatch.setattr(type(small_cluster.sparkContext), "defaultParallelism", 1)
    small_cluster.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    small_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    return small_cluster


def get_min_materializing_tasks(df):
    """Return the minimum task count of any aggregate or sort node; 0 if one is in a scan stage."""
    node_types = ("HashAggregateExec", "ObjectHashAggregateExec", "SortExec")
    materializing_nodes = [
        node for node_type in node_types for node in find_plan_nodes(df, node_type)
    ]
    return min(
        node.outputPartitioning().numPartitions() for node in materializing_nodes
    )


def assert_series_memory_is_distributed(query, session, folder, large_folder):
    result_df = query(session, large_folder)
    # Duplicating every report leaves occupancy unchanged.
    assert_same_table(result_df.toArrow(), query(session, folder).toArrow())
    input_bytes = Path(large_folder, "staged_availability.parquet").stat().st_size
    assert get_min_materializing_tasks(result_df) >= input_bytes / 4e6


def test_smoothing_partitions_scale_with_input_size(
    coarse_cluster, folder, large_folder
):
    query = forecasts.seasonal_smoothing_forecast
    assert_series_memory_is_distributed(query, coarse_cluster, folder, large_folder)


def test_weekly_profile_partitions_scale_with_input_size(
    coarse_cluster, folder, large_folder
):
    query = parking.weekly_occupancy_profile
    assert_series_memory_is_distributed(query, coarse_cluster, folder, large_folder)


def test_anomaly_detection_partitions_scale_with_input_size(
    coarse_cluster, folder, large_folder
):
    query = parking.occupancy_anomalies
    assert_series_memory_is_distributed(query, coarse_cluster, folder, large_folder)


def test_weather_alignment_partitions_scale_with_input_size(coarse_cluster, tmp_path):
    for name in ("staged_temperature", "staged_rainfall"):
        table = pa.concat_tables([make_arrow_table(name, TABLES[name])] * 200)
        path = tmp_path / f"{name}.parquet"
        pq.write_table(table, path, use_dictionary=False, compression="none")
    inputs = Inputs(coarse_cluster, tmp_path)
    aligned_df = local_weather.align_weather_to_slots(
        inputs.temperature, inputs.rainfall
    )
    forward_filled_slots = [TIMES[-1] + clock.SLOT * i for i in (1, 2, 3)]
    assert collect_multiset(aligned_df) == {
        ("W", ts, 27.5, min(ts, TIMES[-1]).hour % 2): 1
        for ts in TIMES + forward_filled_slots
    }
    input_bytes = sum(path.stat().st_size for path in tmp_path.iterdir())
    assert get_min_materializing_tasks(aligned_df) >= input_bytes / 5e5


@pytest.mark.parametrize("append", [True, False])
def test_large_load_is_range_partitioned_and_sorted(
    coarse_cluster, folder, tmp_path, monkeypatch, append
):
    monkeypatch.setattr(facts, "_SORTED_ROWS_PER_TASK", 500)
    warehouse = Warehouse(coarse_cluster, str(tmp_path))
    fact = star.AVAILABILITY
    facts.load_fact(
        warehouse, fact.name, Inputs(coarse_cluster, folder).staged(fact), append
    )
    keys_per_file = [
        [
            (row["date_time"], row["carpark_id"])
            for row in pq.read_table(path).to_pylist()
        ]
        for path in list_data_files(warehouse.table(fact.spec).path)
    ]
    assert max(map(len, keys_per_file)) < 1000
    assert [key for keys in sorted(keys_per_file) for key in keys] == sorted(
        row[:2] for row in REPORTS
    )


def test_summary_by_time_aggregates_without_sorting_fact_rows(coarse_cluster, tmp_path):
    coarse_cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    carpark_ids = [None, "a", "Z", "\uffff", "\U0001f697"]
    rows = [(START, carpark, 2**31 - 1) for carpark in carpark_ids] * 150 + [
        (TIMES[1], None, None)
    ]
    staged_df = make_df(
        coarse_cluster,
        "date_time timestamp_ntz, carpark_id string, lots_available int",
        rows,
    )
    warehouse = Warehouse(coarse_cluster, str(tmp_path))
    facts.load_fact(warehouse, star.AVAILABILITY.name, staged_df)
    summary_df = facts.summarise_availability_by_time(warehouse)
    assert collect_multiset(summary_df) == {
        (START, START.date(), 750, "Z", "\U0001f697", 750 * (2**31 - 1)): 1,
        (TIMES[1], START.date(), 1, None, None, None): 1,
    }
    (arrow_node,) = find_plan_nodes(summary_df, "MapInArrowExec")
    assert arrow_node.metrics().apply("pythonNumRowsReceived").value() < 20


def test_backtest_partitions_scale_with_input_size(
    coarse_cluster, folder, large_folder
):
    query = forecasts.forecast_baseline_backtest
    assert_series_memory_is_distributed(query, coarse_cluster, folder, large_folder)


def test_autocorrelation_partitions_scale_with_input_size(
    coarse_cluster, folder, large_folder
):
    query = parking.occupancy_autocorrelation
    assert_series_memory_is_distributed(query, coarse_cluster, folder, large_folder)


@pytest.mark.parametrize(
    "query", [parking.occupancy_autocorrelation, forecasts.forecast_baseline_backtest]
)
def test_shuffle_input_bytes_per_map_task_are_bounded(
    coarse_cluster, large_folder, query
):
    assert (
        bytes_per_scan_task(query(coarse_cluster, large_folder), large_folder)
        <= 16 * 2**20
    )
    assert coarse_cluster.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


@pytest.mark.parametrize(
    ("option", "value", "fewest_tasks"),
    [
        ("spark.sql.files.minPartitionNum", "2", "2"),
        ("spark.sql.files.maxPartitionBytes", "16MB", None),
        ("spark.sql.leafNodeDefaultParallelism", "50", None),
    ],
)
def test_explicit_scan_settings_are_preserved(
    coarse_cluster, large_folder, option, value, fewest_tasks
):
    coarse_cluster.conf.set(option, value)
    parking.occupancy_autocorrelation(coarse_cluster, large_folder)
    assert (
        coarse_cluster.conf.get("spark.sql.files.minPartitionNum", None) == fewest_tasks
    )
