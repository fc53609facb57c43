"""Streaming queries that replay the full history in batches, restarting after each batch."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.dimensions import to_entity_schema, with_carpark_details
from lotwise.operators.quality import require_rows
from lotwise.operators.rows import union_labelled
from lotwise.plans.facts import to_measure_schema
from lotwise.queries import CUTOFF
from lotwise.runtime import run_concurrently
from lotwise.sources.inputs import Inputs
from lotwise.streaming import (
    alerts,
    availability,
    dimensions,
    forecasts,
    ingest,
    weather,
)
from lotwise.streaming.replay import deliver, replay
from lotwise.warehouse import Warehouse, star

# The cutoff at which the streaming forecast model is retrained.
RETRAIN_AT = datetime(2020, 1, 4)


def streaming_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full warehouse load and return daily stats with addresses and capacities."""
    warehouse = Warehouse.scratch(spark)
    replay(
        ingest.INGEST_JOB,
        warehouse,
        Inputs(spark, data_dir).responses,
        arrival="fetched_at",
    )
    daily_stats, carparks = map(
        warehouse.table, (star.DAILY_CARPARK_STATS, star.CARPARK)
    )
    return with_carpark_details(daily_stats.rows(), carparks.rows())


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest responses into the three fact tables, exactly once per request."""
    warehouse = Warehouse.scratch(spark)
    replay(
        ingest.FACTS_JOB,
        warehouse,
        Inputs(spark, data_dir).responses,
        arrival="fetched_at",
    )
    fact_dfs = {
        fact.feed: to_measure_schema(warehouse.table(fact.spec).read(), fact, "slot")
        for fact in star.FACTS
    }
    return union_labelled("feed", fact_dfs)


def streaming_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily carpark table as lot reports arrive, with no limit on lateness."""
    warehouse = Warehouse.scratch(spark)
    spec = availability.LIVE_DAILY_STATS
    replay(
        availability.DAILY_STATS_JOB, warehouse, Inputs(spark, data_dir).availability
    )
    return require_rows(warehouse.table(spec).rows(), spec.name)


def streaming_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both entity dimensions to the latest monthly snapshot from out-of-order rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    # Snapshots have no arrival time, so assign their rows to batches by hash.
    replay_by_hash = partial(replay, arrival=F.hash("*"))
    run_concurrently(
        spark,
        partial(replay_by_hash, dimensions.CARPARKS_JOB, warehouse, inputs.carparks),
        partial(replay_by_hash, dimensions.STATIONS_JOB, warehouse, inputs.stations),
    )
    specs = {
        "carpark": dimensions.LIVE_CARPARKS.spec,
        "weather_stations": star.WEATHER_STATIONS,
    }
    dim_dfs = {
        name: to_entity_schema(warehouse.table(spec).read())
        for name, spec in specs.items()
    }
    return union_labelled("dimension", dim_dfs)


def streaming_latest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest availability per carpark and lot type."""
    warehouse = Warehouse.scratch(spark)
    replay(
        availability.LATEST_AVAILABILITY_JOB,
        warehouse,
        Inputs(spark, data_dir).availability,
    )
    return warehouse.table(availability.LATEST_AVAILABILITY).rows()


def streaming_sliding_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network occupancy per lot type over a one-hour window sliding every ten minutes."""
    warehouse = Warehouse.scratch(spark)
    replay(
        availability.SLIDING_OCCUPANCY_JOB,
        warehouse,
        Inputs(spark, data_dir).availability,
    )
    return warehouse.table(availability.OCCUPANCY_WINDOWS).rows()


def streaming_full_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a carpark is nearly full and clear it at a lower occupancy threshold."""
    warehouse = Warehouse.scratch(spark)
    replay(alerts.FULL_ALERTS_JOB, warehouse, Inputs(spark, data_dir).availability)
    return warehouse.table(alerts.ALERT_LOG).rows()


def streaming_silent_carparks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when carparks stop reporting for more than an hour and when they resume."""
    warehouse = Warehouse.scratch(spark)
    replay(alerts.SILENT_CARPARKS_JOB, warehouse, Inputs(spark, data_dir).availability)
    return alerts.read_outages(warehouse)


def streaming_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate temperature readings repeated by the feed or by load reruns."""
    warehouse = Warehouse.scratch(spark)
    replay(weather.DEDUPLICATION_JOB, warehouse, Inputs(spark, data_dir).temperature)
    return warehouse.table(weather.DISTINCT_TEMPERATURES).rows()


def streaming_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise incoming rainfall readings into rain spells per station."""
    warehouse = Warehouse.scratch(spark)
    replay(weather.RAIN_SPELLS_JOB, warehouse, Inputs(spark, data_dir).rainfall)
    return warehouse.table(weather.SPELLS).rows()


def streaming_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading with rain to its station's temperatures shortly before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(weather.RAIN_TEMPERATURE_JOB, warehouse, inputs.rainfall, inputs.temperature)
    return warehouse.table(weather.RAIN_TEMPERATURE_PAIRS).rows()


def streaming_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one hour ahead of each incoming snapshot, retraining the model mid-stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    pending_dfs = inputs.availability, inputs.rainfall
    for cutoff in (CUTOFF, RETRAIN_AT):
        has_arrived = F.col("loaded_at") < clock.timestamp_lit(cutoff)
        deliver(
            forecasts.SCORING_JOB,
            warehouse,
            *(df.filter(has_arrived) for df in pending_dfs)
        )
        pending_dfs = [df.filter(~has_arrived) for df in pending_dfs]
        forecasts.train_live_model(warehouse, cutoff, inputs.carparks, inputs.stations)
    deliver(forecasts.SCORING_JOB, warehouse, *pending_dfs)
    return forecasts.read_forecasts(warehouse)
