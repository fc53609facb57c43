"""Reports on weather and its effect on parking."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.analytics import local_weather, places, weather
from lotwise.sources import day_files
from lotwise.sources.inputs import Inputs


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest weather stations for each carpark."""
    inputs = Inputs(spark, data_dir)
    return places.nearest_stations(inputs.carparks, inputs.stations)


def availability_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each lot report to the temperature and rainfall at its nearest station."""
    inputs = Inputs(spark, data_dir)
    return local_weather.with_weather(
        inputs.availability.drop("total_lots", "loaded_at"),
        places.assign_primary_stations(inputs.carparks, inputs.stations),
        local_weather.align_weather_to_slots(inputs.temperature, inputs.rainfall),
    )


def rain_effect_on_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carpark's occupancy in wet and dry hours, controlling for hour of day."""
    inputs = Inputs(spark, data_dir)
    primary_stations = places.assign_primary_stations(inputs.carparks, inputs.stations)
    return local_weather.compute_rain_effect(
        inputs.availability, inputs.rainfall, primary_stations
    )


def temperature_at_carparks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the hourly temperature at each carpark from stations within 5 kilometres."""
    inputs = Inputs(spark, data_dir)
    return local_weather.interpolate_hourly_temperature(
        inputs.temperature, inputs.carparks, inputs.stations
    )


def hourly_weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all five metrics from the daily documents into one row per station and hour."""
    return weather.pivot_hourly_readings(
        day_files.extract_readings(Inputs(spark, data_dir).day_files)
    )


def rainfall_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall per station, with peak rolling one-hour and 24-hour totals."""
    return weather.compute_daily_rain_peaks(Inputs(spark, data_dir).rainfall)


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storms by linking readings with rain across nearby stations and consecutive slots."""
    inputs = Inputs(spark, data_dir)
    return weather.detect_storms(inputs.rainfall, inputs.stations)
