"""Streaming weather jobs: deduplication, rain spell detection and a rainfall-temperature join."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.analytics import weather
from lotwise.functions import clock
from lotwise.operators.rows import get_time_range, union_labelled
from lotwise.plans.incremental import replace_rows, insert_missing
from lotwise.runtime import checkpoint
from lotwise.streaming.job import StreamJob, build_arrivals_spec, read_rows_since
from lotwise.warehouse import TableSpec, Warehouse, by_date, columns, star

MATCH_TOLERANCE = timedelta(minutes=20)

DISTINCT_TEMPERATURES = replace(
    star.TEMPERATURE.spec, name="distinct_temperatures", lineage={}
)
WET_READINGS = build_arrivals_spec(
    "wet_readings", "date_time timestamp_ntz, station_id string, rainfall double"
)
SPELLS = TableSpec(
    "rain_spells",
    columns(
        "station_id string, start_time timestamp_ntz, end_time timestamp_ntz, wet_times bigint, "
        "peak_rainfall double"
    ),
    by_date("end_time", "end_date"),
)
MATCHABLE_READINGS = build_arrivals_spec(
    "matchable_readings",
    "metric string, station_id string, date_time timestamp_ntz, value double",
)
RAIN_TEMPERATURE_PAIRS = TableSpec(
    "rain_temperature_pairs",
    columns(
        "station_id string, rain_time timestamp_ntz, rainfall double, "
        "temperature_time timestamp_ntz, temperature double"
    ),
    by_date("rain_time", "rain_date"),
)


def _deduplicate_temperatures(warehouse: Warehouse, batch: DataFrame, _: int) -> None:
    """Insert new distinct readings. Duplicates share a date, so only that partition is checked."""
    insert_missing(warehouse.table(DISTINCT_TEMPERATURES), batch)


def _update_rain_spells(warehouse: Warehouse, wet: DataFrame, _: int) -> None:
    """For each station in the batch, recompute the spells that end late enough to be extended."""
    batch_starts_df = checkpoint(
        wet.groupBy("station_id").agg(F.min("date_time").alias("start_time"))
    )
    if batch_starts_df.isEmpty():
        return
    # Spell detection ignores duplicate readings, so this append is safe to retry.
    readings_table = warehouse.table(WET_READINGS)
    spells_table = warehouse.table(SPELLS)
    readings_table.append(wet)
    lookback_df = batch_starts_df.withColumn(
        "since", F.col("start_time") - weather.RAIN_SPELL_GAP
    )
    affected_spells_df = checkpoint(
        read_rows_since(spells_table, lookback_df, "station_id", "end_time")
    )
    starts_by_station = batch_starts_df.unionByName(
        affected_spells_df.select(*batch_starts_df.columns)
    ).groupBy("station_id")
    start_times_df = starts_by_station.agg(F.min("start_time").alias("since"))
    replace_rows(
        spells_table,
        affected_spells_df,
        weather.find_rain_spells(
            read_rows_since(readings_table, start_times_df, "station_id")
        ),
    )


def _union_matchable_readings(rainfall: DataFrame, temperature: DataFrame) -> DataFrame:
    filtered_by_metric = {
        "rainfall": weather.wet_readings(rainfall),
        "temperature": weather.filter_valid_temperatures(temperature),
    }
    readings_by_metric = {
        metric: df.select("station_id", "date_time", F.col(metric).alias("value"))
        for metric, df in filtered_by_metric.items()
    }
    return union_labelled("metric", readings_by_metric)


def _join_rain_and_temperature(
    rain_source_df: DataFrame, temperature_source_df: DataFrame
) -> DataFrame:
    """Join wet readings to temperatures within ``MATCH_TOLERANCE``, on station and time bucket."""

    def select_metric(
        readings_df: DataFrame, metric: str, time_column: str
    ) -> DataFrame:
        metric_df = readings_df.filter(F.col("metric") == metric)
        time_bucket = clock.period_number("date_time", MATCH_TOLERANCE)
        return metric_df.select("station_id", time_bucket, "date_time", "value").toDF(
            "station_id", "period", time_column, metric
        )

    candidate_buckets = F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))
    rain_df = select_metric(rain_source_df, "rainfall", "rain_time").withColumn(
        "period", candidate_buckets
    )
    temperature_df = select_metric(
        temperature_source_df, "temperature", "temperature_time"
    )
    within_tolerance = (
        F.abs(F.col("rain_time") - F.col("temperature_time")) <= MATCH_TOLERANCE
    )
    return rain_df.join(temperature_df, ["station_id", "period"]).filter(
        within_tolerance
    )


def _update_rain_temperature_pairs(
    warehouse: Warehouse, batch: DataFrame, _: int
) -> None:
    """Insert new pairs by joining the batch to stored readings within the match tolerance."""
    new_df = checkpoint(batch.distinct())
    time_range = get_time_range(new_df)
    if not time_range:
        return
    # This append is safe to retry: duplicate readings only produce pairs that already exist.
    readings_table = warehouse.table(MATCHABLE_READINGS)
    readings_table.append(new_df)
    dates = {
        day + offset * clock.DAY
        for day in readings_table.partitions_of(new_df)
        for offset in (-1, 0, 1)
    }
    in_match_window = clock.is_between(
        "date_time",
        min(time_range) - MATCH_TOLERANCE,
        max(time_range) + MATCH_TOLERANCE,
    )
    stored_df = readings_table.read(dates).filter(in_match_window)
    pairs_df = _join_rain_and_temperature(stored_df, new_df).unionByName(
        _join_rain_and_temperature(new_df, stored_df)
    )
    insert_missing(warehouse.table(RAIN_TEMPERATURE_PAIRS), pairs_df, "rain_time")


DEDUPLICATION_JOB = StreamJob("distinct_temperatures", _deduplicate_temperatures)
RAIN_SPELLS_JOB = StreamJob("rain_spells", _update_rain_spells, weather.wet_readings)
RAIN_TEMPERATURE_JOB = StreamJob(
    "rain_temperature_pairs", _update_rain_temperature_pairs, _union_matchable_readings
)
