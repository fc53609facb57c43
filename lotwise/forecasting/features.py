"""Point-in-time features for the forecasting models.

Every feature uses only data available at forecast time, so one table serves both training and
testing without leakage. All windows are partitioned by carpark and share a single shuffle.
"""

import math
from calendar import SATURDAY
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.analytics import local_weather, places, weather
from lotwise.functions import clock
from lotwise.operators import bundles, series
from lotwise.runtime import estimate_task_count

HORIZON = clock.HOUR

# Lookback window for each carpark's seasonal means.
LOOKBACK = timedelta(weeks=4)

HISTORY_FEATURES = ("occupancy", "usual_change", "excess", "blind_trend")
CALENDAR_FEATURES = ("day_sine", "day_cosine", "weekend")
LOCAL_RAIN_FEATURES = ("rainfall", "wet_occupancy")
LOCAL_WEATHER_FEATURES = ("has_temperature", "temperature", *LOCAL_RAIN_FEATURES)
FULLNESS_FEATURES = (
    "occupancy",
    "usual_change",
    "usually_full",
    "log_free_lots",
    "log_expected_room",
)
DAY_AHEAD_FEATURES = ("habit", "excess_a_day_before")


def _seasonal_mean(column: Column | str) -> Column:
    """Average over previous days, by carpark, time of day and day type (weekday or weekend)."""
    window = Window.partitionBy("carpark_id", "weekend", "slot_of_day").orderBy(
        "slot_no"
    )
    return F.avg(column).over(
        window.rangeBetween(-LOOKBACK // clock.SLOT, -clock.SLOTS_PER_DAY)
    )


def _with_calendar(points: DataFrame) -> DataFrame:
    return series.with_slot_number(points).withColumns(
        {
            "slot_of_day": clock.slot_of_day("date_time"),
            "weekend": clock.is_weekend("date_time").cast("int"),
        }
    )


def clip_to_unit_interval(value: Column) -> Column:
    """Clip ``value`` to the range [0, 1]."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), value))


def build_hour_ahead_examples(points: DataFrame) -> DataFrame:
    """Add history, calendar and fullness features and hour-ahead labels to each point.

    The labels ``later_occupancy``, ``change`` and ``later_full`` are null where the carpark has
    no point exactly :data:`HORIZON` later. Features are never null.
    """
    occupancy = F.col("occupancy")
    future_occupancy = F.col("later_occupancy")
    angle = F.col("slot_of_day") * (2 * math.pi / clock.SLOTS_PER_DAY)
    return (
        _with_calendar(points)
        .withColumns(
            {
                "later_occupancy": series.value_at_offset(occupancy, HORIZON),
                "trend": occupancy - series.value_at_offset(occupancy, -HORIZON),
            }
        )
        .withColumns(
            {
                "change": future_occupancy - occupancy,
                "later_full": (future_occupancy == 1).cast("double"),
            }
        )
        .withColumns(
            {
                "usual_change": _seasonal_mean("change"),
                "usually_full": _seasonal_mean("later_full"),
                "excess": occupancy - _seasonal_mean(occupancy),
            }
        )
        # Fall back to the last hour's trend when there is no seasonal history yet.
        .withColumn(
            "blind_trend", F.when(F.col("usual_change").isNull(), F.col("trend"))
        )
        .fillna(0.0, ["usual_change", "usually_full", "excess", "blind_trend"])
        .withColumns(
            {
                "day_sine": F.sin(angle),
                "day_cosine": F.cos(angle),
                "log_free_lots": F.log1p("free_lots"),
                "log_expected_room": F.log(
                    1.01 - clip_to_unit_interval(occupancy + F.col("usual_change"))
                ),
            }
        )
    )


def get_lookback_times(origins: set[datetime]) -> set[datetime]:
    """Return the timestamps needed to compute the hour-ahead features at ``origins``."""
    seasonal_times = {
        lagged_time
        for origin in origins
        for lagged_time in (
            origin - clock.DAY * days for days in range(1, LOOKBACK.days + 1)
        )
        if (lagged_time.weekday() >= SATURDAY) == (origin.weekday() >= SATURDAY)
    }
    hour_before = {time - HORIZON for time in origins}
    hour_after = {time + HORIZON for time in seasonal_times}
    return origins | hour_before | seasonal_times | hour_after


def build_day_ahead_examples(points: DataFrame) -> DataFrame:
    """Build each point's features as of a day earlier, dropping points with no one-day lag."""
    occupancy = F.col("occupancy")
    seasonal_mean = F.col("usual")
    return (
        _with_calendar(points)
        .withColumn("usual", _seasonal_mean(occupancy))
        .withColumns(
            {
                "a_day_before": series.value_at_offset(occupancy, -clock.DAY),
                "excess_a_day_before": series.value_at_offset(
                    occupancy - seasonal_mean, -clock.DAY
                ),
            }
        )
        .filter(F.col("a_day_before").isNotNull())
        .withColumns(
            {
                "has_habit": seasonal_mean.isNotNull(),
                "habit": F.coalesce(seasonal_mean, "a_day_before"),
            }
        )
        .fillna(0.0, ["excess_a_day_before"])
        .select(
            "carpark_id", "date_time", "occupancy", "has_habit", *DAY_AHEAD_FEATURES
        )
    )


def filter_labelled_before(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the hour-ahead examples whose label time is before ``cutoff``."""
    return examples.filter(F.col("date_time") < clock.timestamp_lit(cutoff - HORIZON))


def filter_starting_from(examples: DataFrame, start: datetime) -> DataFrame:
    """Return the examples at or after ``start``."""
    return examples.filter(F.col("date_time") >= clock.timestamp_lit(start))


def with_local_weather(
    examples: DataFrame,
    temperature: DataFrame,
    rainfall: DataFrame,
    carparks: DataFrame,
    stations: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Add the weather at each carpark's nearest station, using snapshots before ``as_of``."""
    weather_by_slot = local_weather.align_weather_to_slots(
        _with_availability_time(temperature), _with_availability_time(rainfall)
    )
    return (
        _join_station_readings(
            examples, assign_stations_as_of(carparks, stations, as_of), weather_by_slot
        )
        .withColumn("has_temperature", F.col("temperature").isNotNull().cast("double"))
        .fillna(0.0, ["temperature"])
    )


def assign_stations_as_of(
    carparks: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Assign each carpark its nearest station, using the latest snapshots before ``as_of``."""
    is_available = F.col("slot") < clock.timestamp_lit(as_of)
    return places.assign_primary_stations(
        carparks.filter(is_available), stations.filter(is_available)
    )


def aggregate_rainfall_by_slot(rainfall: DataFrame) -> DataFrame:
    """Return each station's maximum rainfall, by the slot in which readings became available."""
    return (
        weather.filter_valid_rainfall(_with_availability_time(rainfall))
        .groupBy(clock.next_slot("date_time").alias("date_time"), "station_id")
        .agg(F.max("rainfall").alias("rainfall"))
    )


def with_local_rain(
    examples: DataFrame, carpark_stations: DataFrame, rainfall: DataFrame
) -> DataFrame:
    """Add the rainfall at each carpark's station.

    ``rainfall`` is the union of one or more :func:`aggregate_rainfall_by_slot` results.
    """
    positive_rainfall = rainfall.filter(F.col("rainfall") > 0)
    rainfall_by_slot = positive_rainfall.groupBy("station_id", "date_time").agg(
        F.max("rainfall").alias("rainfall")
    )
    return _join_station_readings(examples, carpark_stations, rainfall_by_slot)


def _join_station_readings(
    examples: DataFrame, carpark_stations: DataFrame, station_readings: DataFrame
) -> DataFrame:
    """Add station readings to carpark-level examples, filling missing rainfall with zero.

    Readings are shuffled in daily bundles to their carparks' partitions, then merged into the
    examples by union and aggregation. A join would shuffle every example by station and time.
    """
    key_columns = ["carpark_id", "date_time"]
    daily_bundles = _fan_out_to_carparks(
        station_readings, carpark_stations, estimate_task_count(examples)
    )
    readings = bundles.unpack(
        series.repartition_by_carpark(daily_bundles, like=examples)
    ).drop("date")
    flagged_examples = series.repartition_by_carpark(examples).withColumn(
        "is_case", F.lit(True)
    )
    combined = flagged_examples.unionByName(readings, allowMissingColumns=True)
    return (
        combined.groupBy(*key_columns)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in key_columns
            )
        )
        .filter("is_case")
        .drop("is_case")
        .withColumn("wet_occupancy", F.when(F.col("rainfall") > 0, F.col("occupancy")))
        .fillna(0.0, list(LOCAL_RAIN_FEATURES))
    )


def _fan_out_to_carparks(
    station_readings: DataFrame, carpark_stations: DataFrame, num_partitions: int
) -> DataFrame:
    """Replicate each station's daily bundles of readings to the carparks assigned to it."""
    # Salt the join key with the day of month to reduce skew from stations with many carparks.
    join_keys = ["station_id", "day"]
    daily_bundles = bundles.pack(
        bundles.with_bundle_date(station_readings), ["station_id"]
    ).withColumn("day", F.day("date"))
    salted_stations = carpark_stations.withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.lit(31)))
    )
    return (
        daily_bundles.repartition(num_partitions, *join_keys)
        .join(salted_stations.hint("merge"), join_keys)
        .drop(*join_keys)
    )


def _with_availability_time(readings: DataFrame) -> DataFrame:
    """Set ``date_time`` to when a reading became available: the later of event time and slot."""
    return readings.withColumn("date_time", F.greatest("date_time", "slot"))
