"""Warehouse loads from archived responses, landed CSV files and daily weather documents."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwise.analytics.local_weather import compute_hourly_conditions
from lotwise.functions import clock
from lotwise.operators.dimensions import to_entity_schema
from lotwise.operators.quality import QualityError
from lotwise.operators.rows import union_labelled
from lotwise.plans import (
    dimensions,
    facts,
    lake,
    landing,
    maintenance,
    rebuild,
    schedule,
)
from lotwise.plans.checks import SLOT_CHECKS
from lotwise.plans.summaries import summarise_fact
from lotwise.runtime import map_concurrently
from lotwise.sources import archive, datasets
from lotwise.sources.inputs import Inputs
from lotwise.warehouse import Warehouse, star

# The last slot of the first batch when a backfill runs in two batches.
BACKFILL_PAUSE = datetime(2020, 1, 25, 3)

# The first slot for which row count checks are enforced.
ENFORCED_FROM = datetime(2020, 2, 1)

# A hard-coded reading, absent from the source documents, that weather_day_load inserts.
MANUAL_READING = (datetime(2004, 10, 19, 10, 23, 54), "S21", 33.1)


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full schedule over the archive and return the stored daily carpark table."""
    return schedule.run_schedule(
        Inputs(spark, data_dir).responses, Warehouse.scratch(spark)
    )


def warehouse_enforced_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the count checks from February 2020 on, and list the slots that got published."""
    warehouse = Warehouse.scratch(spark)
    run_schedule = partial(
        schedule.run_schedule, Inputs(spark, data_dir).responses, warehouse
    )
    # Return the stored report even if a quality check fails, since it explains the failure.
    with suppress(QualityError):
        run_schedule(end=ENFORCED_FROM - clock.SLOT)
    with suppress(QualityError):
        run_schedule(start=ENFORCED_FROM, enforcing=True)
    return warehouse.table(SLOT_CHECKS).rows()


def warehouse_history_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse with history retained and compute hourly conditions from its tables."""
    responses = Inputs(spark, data_dir).responses
    warehouse = Warehouse.scratch(spark)
    for start, end in ((None, BACKFILL_PAUSE), (BACKFILL_PAUSE + clock.SLOT, None)):
        batch = archive.select_responses(responses, start=start, end=end)
        schedule.load_slots(batch, warehouse, keep_history=True)
    map_concurrently(
        spark,
        ["temperature_events", "rainfall_events"],
        partial(summarise_fact, warehouse),
    )
    history = Inputs(spark, warehouse.location)
    return compute_hourly_conditions(
        history.availability, history.carparks, history.temperature, history.rainfall
    )


def _feed_to_fact(spark: SparkSession, data_dir: str, fact: star.Fact) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    facts.ingest_feed(Inputs(spark, data_dir).responses, warehouse, fact)
    return warehouse.table(fact.spec).rows()


def availability_feed_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage and load the availability feed into its fact table and the time dimension."""
    return _feed_to_fact(spark, data_dir, star.AVAILABILITY)


def temperature_feed_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage and load the temperature feed into its fact table."""
    return _feed_to_fact(spark, data_dir, star.TEMPERATURE)


def rainfall_feed_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage and load the rainfall feed into its fact table."""
    return _feed_to_fact(spark, data_dir, star.RAINFALL)


def carpark_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the carpark dimension from the paginated register and its slot's capacities."""
    warehouse = Warehouse.scratch(spark)
    dimensions.refresh_carparks(Inputs(spark, data_dir).responses, warehouse)
    return warehouse.table(star.CARPARK).rows()


def station_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the station dimension from the humidity feed's station list."""
    warehouse = Warehouse.scratch(spark)
    dimensions.refresh_stations(Inputs(spark, data_dir).responses, warehouse)
    return warehouse.table(star.WEATHER_STATIONS).rows()


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial backfill, resume it over the full history and report daily coverage."""
    responses = Inputs(spark, data_dir).responses
    warehouse = Warehouse.scratch(spark)
    schedule.backfill(responses, warehouse, end=BACKFILL_PAUSE)
    return schedule.backfill(responses, warehouse)


def csv_landing_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten-minute feeds as CSV, one output per dataset and slot, and count their rows."""
    responses = Inputs(spark, data_dir).responses
    warehouse = Warehouse.scratch(spark)
    fact_datasets = datasets.BY_FACT.values()
    map_concurrently(
        spark, fact_datasets, partial(landing.land_as_received, responses, warehouse)
    )
    return landing.count_landed_rows(warehouse, fact_datasets)


def csv_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed availability files by column position, rejecting invalid files entirely."""
    files = Inputs(spark, data_dir).landing_files
    dataset = datasets.AVAILABILITY
    staged = lake.stage_files(files, Warehouse.scratch(spark), dataset)
    return staged.select("slot", *dataset.staging.columns)


def csv_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed carpark and station files, preserving quoted and multi-line fields."""
    files = Inputs(spark, data_dir).landing_files
    warehouse = Warehouse.scratch(spark)
    dim_datasets = [datasets.CARPARKS, datasets.STATIONS]
    staged = map_concurrently(
        spark, dim_datasets, partial(lake.stage_files, files, warehouse)
    )
    entities = {dataset.name: to_entity_schema(df) for dataset, df in staged.items()}
    return union_labelled("dataset", entities)


def csv_column_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append temperature and rainfall files to one table, each with its own column list."""
    files = Inputs(spark, data_dir).landing_files
    warehouse = Warehouse.scratch(spark)
    for dataset in (datasets.TEMPERATURE, datasets.RAINFALL):
        column_list = ["date_time", "station_id", dataset.name]
        lake.append_files(files, warehouse, dataset, lake.WEATHER_READINGS, column_list)
    return warehouse.table(lake.WEATHER_READINGS).rows()


def warehouse_rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from landed CSV files and return row and key counts per table."""
    warehouse = Warehouse.scratch(spark)
    rebuild.from_lake(Inputs(spark, data_dir).landing_files, warehouse)
    return maintenance.key_counts(warehouse)


def weather_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily temperature documents via CSV and insert the manual reading."""
    documents = Inputs(spark, data_dir).day_files
    warehouse = Warehouse.scratch(spark)
    column_list = ["date_time", "station_id", "temperature"]
    lake.load_day_files(
        documents, warehouse, "temperature", lake.WEATHER_TABLE, column_list
    )
    table = warehouse.table(lake.WEATHER_TABLE)
    table.insert_values(column_list, MANUAL_READING)
    return table.rows()
