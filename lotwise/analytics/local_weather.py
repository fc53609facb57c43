"""Enrich carpark data with local weather.

``primary_stations`` is always a ``carpark_id`` to ``station_id`` lookup table, as returned by
:func:`lotwise.analytics.places.assign_primary_stations`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.analytics.weather import (
    VALID_TEMPERATURE_RANGE,
    filter_valid_rainfall,
    filter_valid_temperatures,
)
from lotwise.functions import clock
from lotwise.operators import series, spatial
from lotwise.operators.joins import lookup_join
from lotwise.operators.rows import scalar_aggregate
from lotwise.operators.spatial import POSITION
from lotwise.runtime import spread

# Weather changes slowly, so a stored reading can compress to less than a byte.
_READING_TASK_BYTES = 500_000


def align_weather_to_slots(
    temperature: DataFrame,
    rainfall: DataFrame,
    max_age: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return each station's latest valid readings as of each slot, at most ``max_age`` old.

    Each reading is exploded to the few slots it covers, turning an as-of join into an equi-join.
    Aggregated readings are partitioned by station first, so the exploded rows are never shuffled.
    The aggregation and the explode each follow a shuffle whose partition count scales with the
    input, which bounds task size.
    """
    measures = ("temperature", "rainfall")
    valid_readings = filter_valid_temperatures(temperature).unionByName(
        filter_valid_rainfall(rainfall), allowMissingColumns=True
    )
    readings = (
        spread(
            valid_readings, "station_id", "date_time", task_bytes=_READING_TASK_BYTES
        )
        .groupBy("station_id", F.col("date_time").alias("read_at"))
        .agg(*(F.max(name).alias(name) for name in measures))
    )
    first_slot = clock.period_number(F.col("read_at") - timedelta.resolution) + 1
    last_slot = clock.period_number(F.col("read_at") + max_age)
    slots = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("read_at"))).alias(name)
        for name in measures
    ]
    return (
        spread(readings, "station_id", task_bytes=_READING_TASK_BYTES)
        .withColumns({"first": first_slot, "last": last_slot})
        .withColumn("slot_no", F.explode(slots))
        .groupBy("station_id", "slot_no")
        .agg(*latest_values)
        .select(
            "station_id", clock.period_start("slot_no").alias("date_time"), *measures
        )
    )


def with_weather(
    df: DataFrame, primary_stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add each carpark's ``station_id`` and its readings from :func:`align_weather_to_slots`."""
    return lookup_join(
        lookup_join(df, primary_stations, ["carpark_id"]),
        weather,
        ["station_id", "date_time"],
    )


def compute_hourly_conditions(
    reports: DataFrame, register: DataFrame, temperature: DataFrame, rainfall: DataFrame
) -> DataFrame:
    """Compute hourly carpark occupancy with the point-in-time address and mean regional weather.

    Reports and readings are aggregated by hour before the joins.
    """
    hour = clock.hour_start("date_time").alias("hour_start")
    snapshots = register.filter(clock.is_refresh_slot("slot"))
    effective_slot = F.array_max(
        F.filter("slots", lambda slot: slot <= F.col("hour_start"))
    )
    hourly_occupancy = (
        series.filter_car_reports(reports)
        .groupBy("carpark_id", hour)
        .agg(
            F.count("*").alias("reports"),
            F.max("loaded_at").alias("loaded_at"),
            series.occupancy(F.sum("lots_available"), F.sum("total_lots")).alias(
                "occupancy"
            ),
        )
        .withColumn("slots", scalar_aggregate(snapshots, F.collect_set("slot")))
        .withColumn("slot", effective_slot)
        .drop("slots")
    )
    addresses = snapshots.groupBy("slot", "carpark_id").agg(
        F.min("carpark_location").alias("carpark_location")
    )
    valid_temps = temperature.filter(
        F.col("temperature").between(*VALID_TEMPERATURE_RANGE)
    )
    hourly_weather = (
        valid_temps.unionByName(
            rainfall.filter(F.col("rainfall") >= 0), allowMissingColumns=True
        )
        .groupBy(hour)
        .agg(
            *(F.avg(name).alias(f"mean_{name}") for name in ("temperature", "rainfall"))
        )
    )
    with_addresses = lookup_join(
        hourly_occupancy, addresses, ["slot", "carpark_id"]
    ).drop("slot")
    return lookup_join(with_addresses, hourly_weather, ["hour_start"])


def compute_rain_effect(
    reports: DataFrame, rainfall: DataFrame, primary_stations: DataFrame
) -> DataFrame:
    """Compare each carpark's occupancy in wet and dry hours, by hour of day.

    Both sides are aggregated by hour before the join.
    """
    hour_bucket = clock.period_number("date_time", clock.HOUR).alias("hour_no")
    hourly_rain = (
        filter_valid_rainfall(rainfall)
        .groupBy("station_id", hour_bucket)
        .agg((F.max("rainfall") > 0).alias("wet"))
    )
    hourly_lot_totals = (
        series.filter_car_reports(reports)
        .groupBy("carpark_id", hour_bucket)
        .agg(F.count("*").alias("reports"), *series.lot_totals())
    )

    def sum_when(name: str, wet: bool) -> Column:
        return F.sum(F.when(F.col("wet") == wet, F.col(name)))

    rain_flags = {"wet": True, "dry": False}
    counts = {
        f"{k}_rows": F.coalesce(sum_when("reports", wet), F.lit(0))
        for k, wet in rain_flags.items()
    }
    occupancy_rates = {
        f"{label}_occupancy": series.occupancy(
            sum_when("free_lots", wet), sum_when("capacity", wet)
        )
        for label, wet in rain_flags.items()
    }
    return (
        hourly_lot_totals.join(primary_stations, "carpark_id")
        .join(hourly_rain, ["station_id", "hour_no"])
        .groupBy(
            "carpark_id",
            F.hour(clock.period_start("hour_no", clock.HOUR)).alias("hour"),
        )
        .agg(*(expr.alias(name) for name, expr in (counts | occupancy_rates).items()))
    )


def interpolate_hourly_temperature(
    temperature: DataFrame,
    register: DataFrame,
    stations: DataFrame,
    radius_m: float = 5000,
) -> DataFrame:
    """Interpolate the hourly temperature at each carpark from stations within ``radius_m``.

    Uses inverse distance weighting (IDW) with a power of 2.
    """
    station_coords = {"north": "station_north", "east": "station_east"}
    station_positions = spatial.get_station_positions(stations).withColumns(
        {name: F.col(axis) for axis, name in station_coords.items()}
    )
    hourly_temps = (
        filter_valid_temperatures(temperature)
        .groupBy("station_id", clock.hour_start("date_time").alias("hour_start"))
        .agg(F.avg("temperature").alias("value"))
        .join(station_positions, "station_id")
        .groupBy(*station_coords.values(), "hour_start")
        .agg(
            F.count("*").alias("stations"),
            F.sum("value").alias("total"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    carparks = spatial.get_carpark_positions(register)
    station_weights = spatial.radius_join(
        carparks.select(*POSITION).distinct(),
        station_positions.drop("station_id").distinct(),
        radius_m,
    ).withColumn("weight", 1 / F.greatest("distance_m", F.lit(1.0)) ** 2)

    weight = F.col("weight")
    weighted_mean = F.sum(weight * F.col("total")) / F.sum(weight * F.col("stations"))
    # Clamp the mean so floating-point error cannot push it outside the range of its inputs.
    clamped_mean = F.least(F.max("highest"), F.greatest(F.min("lowest"), weighted_mean))
    estimates = (
        lookup_join(
            hourly_temps, station_weights, list(station_coords.values()), "inner"
        )
        .groupBy(*POSITION, "hour_start")
        .agg(F.sum("stations").alias("stations"), clamped_mean.alias("temperature"))
    )
    # Add hour of day to the join key to reduce skew when many carparks share a position.
    carpark_hours = carparks.withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return (
        estimates.withColumn("hour_of_day", F.hour("hour_start"))
        .join(carpark_hours, [*POSITION, "hour_of_day"])
        .select("carpark_id", "hour_start", "stations", "temperature")
    )
