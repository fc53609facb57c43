"""Weather analytics: hourly aggregates, rainfall peaks, rain spells and storm detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators import series, spatial
from lotwise.operators.components import with_component
from lotwise.operators.spatial import POSITION
from lotwise.runtime import checkpoint

# Sentinel value reported by a faulty sensor, and the valid temperature range in degrees Celsius.
FAULT_CODE = -99.9
VALID_TEMPERATURE_RANGE = (10, 45)

# A gap of at least this long between wet readings starts a new rain spell.
RAIN_SPELL_GAP = timedelta(minutes=30)

_WIND_SECTORS = 8


def filter_valid_temperatures(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null station id and a temperature in the valid range."""
    in_range = F.col("temperature").between(*VALID_TEMPERATURE_RANGE)
    return readings.filter(F.col("station_id").isNotNull() & in_range)


def filter_valid_rainfall(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null station id and non-negative rainfall."""
    return readings.filter(F.col("station_id").isNotNull() & (F.col("rainfall") >= 0))


def wet_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null station id and positive rainfall."""
    return filter_valid_rainfall(readings).filter(F.col("rainfall") > 0)


def pivot_hourly_readings(readings: DataFrame) -> DataFrame:
    """Pivot a long table of ``metric`` and ``reading`` to one row per station and hour.

    Directions cannot be averaged, so wind direction is reported as the most frequent compass sector.
    """
    valid_readings = readings.dropna().filter(F.col("reading") != FAULT_CODE).distinct()

    def get_reading(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("reading"))

    width = 360 / _WIND_SECTORS
    sector = (
        F.floor((F.pmod(get_reading("wind_direction"), F.lit(360)) + width / 2) / width)
        % _WIND_SECTORS
    )
    counts = F.array(*(F.count_if(F.col("sector") == i) for i in range(_WIND_SECTORS)))
    modal_sector = F.when(
        F.count("sector") > 0, F.array_position(counts, F.array_max(counts)) - 1
    )
    return (
        valid_readings.withColumn("sector", sector)
        .groupBy("station_id", clock.hour_start("date_time").alias("hour_start"))
        .agg(
            F.avg(get_reading("temperature")).alias("temperature"),
            F.sum(get_reading("rainfall")).alias("rainfall"),
            F.avg(get_reading("humidity")).alias("humidity"),
            F.avg(get_reading("wind_speed")).alias("wind_speed"),
            modal_sector.cast("int").alias("wind_sector"),
            F.count("*").alias("readings"),
        )
    )


def compute_daily_rain_peaks(rainfall: DataFrame) -> DataFrame:
    """Compute each station's daily rainfall total and peak rolling 1-hour and 24-hour sums."""
    rain = F.col("rainfall")
    # Rolling sums only increase at wet readings, so only a day's first dry reading can be a peak.
    readings = (
        filter_valid_rainfall(rainfall)
        .groupBy(
            "station_id",
            F.to_date("date_time").alias("date"),
            F.when(rain > 0, F.col("date_time")),
        )
        .agg(
            clock.to_microseconds(F.min("date_time")).alias("moment"),
            F.max(rain).alias("rainfall"),
        )
    )
    # Replicate each reading to the next day so no window partition spans more than two days.
    replicated = readings.withColumn(
        "stat_date", F.explode(F.array("date", F.date_add("date", 1)))
    )
    window = Window.partitionBy("station_id", "stat_date").orderBy("moment")

    def rolling_sum(period: timedelta) -> Column:
        return F.sum(rain).over(
            window.rangeBetween(1 - period // timedelta.resolution, 0)
        )

    rolling_totals = {"hour": rolling_sum(clock.HOUR), "day": rolling_sum(clock.DAY)}
    return (
        replicated.withColumns(rolling_totals)
        .filter(F.col("date") == F.col("stat_date"))
        .groupBy("station_id", "stat_date")
        .agg(
            F.sum(rain).alias("total_mm"),
            F.max("hour").alias("peak_1h_mm"),
            F.max("day").alias("peak_24h_mm"),
        )
    )


def find_rain_spells(rainfall: DataFrame) -> DataFrame:
    """Sessionize each station's wet readings, splitting at gaps of :data:`RAIN_SPELL_GAP` or more.

    Readings in the same half-hour bucket always belong to one spell. Pre-aggregating them
    leaves at most 48 rows per station and day to sort.
    """
    rain_buckets = (
        wet_readings(rainfall)
        .groupBy("station_id", clock.period_number("date_time", RAIN_SPELL_GAP))
        .agg(
            F.min("date_time").alias("start_time"),
            F.max("date_time").alias("end_time"),
            F.count_distinct("date_time").alias("wet_times"),
            F.max("rainfall").alias("peak_rainfall"),
        )
    )
    window = Window.partitionBy("station_id").orderBy("start_time")
    continues_run = (
        F.col("start_time") < F.lag("end_time").over(window) + RAIN_SPELL_GAP
    )
    return (
        series.with_run_number(rain_buckets, window, continues_run)
        .groupBy("station_id", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("wet_times").alias("wet_times"),
            F.max("peak_rainfall").alias("peak_rainfall"),
        )
        .drop("run")
    )


def detect_storms(
    rainfall: DataFrame, stations: DataFrame, radius_m: float = 5000
) -> DataFrame:
    """Detect storms as connected components of wet (station, slot) pairs.

    Pairs are connected if they are within ``radius_m`` and in the same or consecutive slots.
    """
    position_slot_key = [*POSITION, "slot"]
    wet_slots = (
        wet_readings(rainfall)
        .groupBy("station_id", "slot")
        .agg(F.max("rainfall").alias("rain"))
    )
    cells = checkpoint(
        wet_slots.join(spatial.get_station_positions(stations), "station_id")
    )
    patches = spatial.Patches(
        cells.groupBy(*position_slot_key).agg(F.count("*").alias("weight")),
        radius_m,
        same=["slot"],
    )
    current_and_next_slot = F.explode(F.array("slot", F.col("slot") + clock.SLOT))
    edges = patches.contacts(patches.members.withColumn("slot", current_and_next_slot))
    components = with_component(
        patches.members, "patch", edges.select("patch", "other_patch")
    )
    return (
        cells.join(components, position_slot_key)
        .groupBy("component")
        .agg(
            F.min("slot").alias("start_slot"),
            F.min(F.struct("slot", "station_id"))["station_id"].alias(
                "first_station_id"
            ),
            F.max("slot").alias("end_slot"),
            F.count_distinct("station_id").alias("stations"),
            F.count("*").alias("cells"),
            F.max("rain").alias("peak_rainfall"),
        )
        .drop("component")
    )
