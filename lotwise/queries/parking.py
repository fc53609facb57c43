"""Carpark usage reports."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.analytics import counters, occupancy, places
from lotwise.sources.inputs import Inputs


def occupancy_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean ten-minute occupancy series per carpark, filling gaps of up to an hour."""
    return occupancy.fill_gaps(Inputs(spark, data_dir).availability)


def weekly_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical occupancy and probability of being full by carpark, weekday and hour."""
    return occupancy.compute_weekly_profile(Inputs(spark, data_dir).availability)


def occupancy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network occupancy by lot type, weekday and hour, with all cube subtotals."""
    return occupancy.build_occupancy_cube(Inputs(spark, data_dir).availability)


def fullest_carparks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fullest carparks per day, with their addresses."""
    inputs = Inputs(spark, data_dir)
    return occupancy.rank_fullest_per_day(inputs.availability, inputs.carparks)


def full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and for how long each carpark had no available car lots."""
    return occupancy.full_episodes(Inputs(spark, data_dir).availability)


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrivals and departures per carpark from changes in available lots."""
    return occupancy.daily_turnover(Inputs(spark, data_dir).availability)


def occupancy_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy autocorrelation at lags of ten minutes, an hour, a day and a week."""
    return occupancy.compute_autocorrelation(Inputs(spark, data_dir).availability)


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occupancy observations, flagging outliers by carpark, hour and day type."""
    return occupancy.flag_anomalies(Inputs(spark, data_dir).availability)


def approx_availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of available lots per carpark and lot type over the full history."""
    return counters.estimate_free_lot_quantiles(Inputs(spark, data_dir).availability)


def occupancy_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy by one-kilometre grid cell and hour of day."""
    inputs = Inputs(spark, data_dir)
    return places.occupancy_heatmap(inputs.availability, inputs.carparks)


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest carpark with available lots within 500 metres whenever one is full."""
    inputs = Inputs(spark, data_dir)
    return places.nearby_alternatives(inputs.availability, inputs.carparks)


def parking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster carparks into zones: connected components with edges of at most 300 metres."""
    return places.cluster_parking_zones(Inputs(spark, data_dir).carparks)
