"""Queries that read and inspect the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.analytics import feeds as reports
from lotwise.functions import clock
from lotwise.operators.flatten import LOT_REPORTS, READINGS, REGISTER_RECORDS, STATIONS
from lotwise.sources import archive, day_files
from lotwise.sources.inputs import Inputs


def feed_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid response per archived request, with its body unchanged."""
    return archive.scan_snapshots(Inputs(spark, data_dir).responses)


def feed_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all readings from the saved daily weather documents, skipping unparseable ones."""
    return day_files.extract_readings(Inputs(spark, data_dir).day_files)


def datastore_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, renamed records from all pages of every carpark register pull."""
    responses = Inputs(spark, data_dir).responses
    pages_df = archive.select_answers(
        responses, [feeds.REGISTER], feeds.REGISTER_SCHEMA
    )
    return REGISTER_RECORDS.flatten(pages_df, "slot", "area", "page_no")


def datastore_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's field descriptors and when each was in use."""
    return reports.extract_register_fields(Inputs(spark, data_dir).responses)


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the readings of all five weather feeds and add each reading's lag behind its slot."""
    responses = Inputs(spark, data_dir).responses
    payloads_df = archive.select_answers(
        responses, feeds.WEATHER_FEEDS, feeds.WEATHER_SCHEMA
    )
    readings = READINGS.flatten(payloads_df, F.col("feed").alias("metric"), "slot")
    return readings.withColumn(
        "lag_seconds", clock.seconds_between("date_time", "slot")
    )


def flatten_availability_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all lot reports, keeping both the feed's event time and the request slot."""
    responses = Inputs(spark, data_dir).responses
    payloads_df = archive.select_answers(
        responses, [feeds.AVAILABILITY], feeds.AVAILABILITY_SCHEMA
    )
    return LOT_REPORTS.flatten(payloads_df, "slot")


def flatten_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten lot reports as for staging: accepted responses only, timestamped with the slot."""
    responses = archive.select_responses(
        Inputs(spark, data_dir).responses, [feeds.AVAILABILITY]
    )
    return archive.get_accepted_rows(
        archive.validate_responses(responses, LOT_REPORTS), LOT_REPORTS
    ).drop("slot")


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the humidity feed's station list for every slot, not just the monthly refresh."""
    responses = Inputs(spark, data_dir).responses
    payloads_df = archive.select_answers(
        responses, [feeds.STATION_FEED], feeds.WEATHER_SCHEMA
    )
    return STATIONS.flatten(payloads_df, "slot", "area")


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations of all weather feeds, including those missing from the humidity feed."""
    return reports.build_station_catalog(Inputs(spark, data_dir).responses)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's JSON fields and types over time to detect schema drift."""
    return reports.detect_schema_drift(Inputs(spark, data_dir).responses)


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures, retries and delivery latency per feed and day."""
    return reports.compute_daily_health(Inputs(spark, data_dir).responses)
