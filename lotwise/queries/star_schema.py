"""Queries that load and maintain the star schema from the staging tables."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.daily import with_calendar
from lotwise.operators.dimensions import (
    build_carpark_dimension,
    get_latest_load,
    get_reports_at_latest_snapshot,
    build_time_dimension,
    with_register_as_of,
)
from lotwise.operators.rows import (
    get_latest_snapshot,
    scalar_aggregate,
    preview,
    union_labelled,
)
from lotwise.plans import dimensions, facts, maintenance, merges, summaries
from lotwise.queries import split_at_cutoff
from lotwise.runtime import map_concurrently
from lotwise.sources.database import Database, embedded_database
from lotwise.sources.inputs import Inputs
from lotwise.warehouse import Warehouse, star


def daily_carpark_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table of highest, lowest and weighted average free lots per carpark."""
    reports = Inputs(spark, data_dir).availability
    return summaries.rebuild_daily_stats(
        Warehouse.scratch(spark),
        origin=reports,
        time=build_time_dimension(reports),
        destination="daily_carpark_stats",
        measure="lots_available",
        key="carpark_id",
    )


def daily_stats_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute max, min and unweighted mean available lots per carpark, year and day."""
    return summaries.rebuild_unweighted_daily_stats(
        Warehouse.scratch(spark),
        origin=Inputs(spark, data_dir).availability,
        destination="daily_carpark_means",
        measure="lots_available",
        key="carpark_id",
    )


def daily_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted daily temperature and rainfall statistics per station."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    time_dim = build_time_dimension(inputs.availability)

    def summarise(fact: star.Fact) -> DataFrame:
        destination = f"daily_{fact.feed}_stats"
        stats_df = summaries.rebuild_daily_stats(
            warehouse,
            inputs.staged(fact),
            time_dim,
            destination,
            fact.measure,
            fact.entity,
        )
        return stats_df.toDF(
            "month", "day", "station_id", "max_value", "min_value", "average_value"
        )

    stats_by_fact = map_concurrently(
        spark, [star.TEMPERATURE, star.RAINFALL], summarise
    )
    return union_labelled(
        "metric", {fact.feed: df for fact, df in stats_by_fact.items()}
    )


def daily_stats_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late-arriving data into the stored daily statistics per lot type."""
    warehouse = Warehouse.scratch(spark)
    for batch_id, batch in enumerate(
        split_at_cutoff(Inputs(spark, data_dir).availability), 1
    ):
        summaries.merge_daily_lot_type_stats(warehouse, batch, batch_id)
    return summaries.read_daily_lot_type_stats(warehouse, delivery=2)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the time dimension with calendar fields for every staged availability row."""
    table = Warehouse.scratch(spark).table(star.TIME)
    table.append(build_time_dimension(Inputs(spark, data_dir).availability))
    return table.rows()


def time_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge distinct timestamps from all facts into a time dimension, inserting only new ones."""
    warehouse = Warehouse.scratch(spark)
    for staged in Inputs(spark, data_dir).staged_facts.values():
        merges.merge_times(warehouse, staged)
    return warehouse.table(merges.UNIQUE_TIME).rows()


def fact_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join temperature readings to the time dimension, adding month, day and match count."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.temperature.select(*star.TEMPERATURE.spec.columns)
    return with_calendar(readings, build_time_dimension(inputs.availability))


def slot_filter(
    spark: SparkSession, data_dir: str, slot_key: str = "20191225T030000"
) -> DataFrame:
    """Return the rows of all three facts for one slot."""
    slot = clock.parse_slot_key(slot_key)
    return facts.get_rows_at_slot(Inputs(spark, data_dir).staged_facts, slot)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five temperature readings in a deterministic order."""
    return preview(
        Inputs(spark, data_dir).temperature.select(*star.TEMPERATURE.spec.columns)
    )


def carpark_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest register to the current batch's capacities, one row per lot report."""
    inputs = Inputs(spark, data_dir)
    batch = get_latest_load(
        get_reports_at_latest_snapshot(inputs.availability, inputs.carparks)
    )
    return build_carpark_dimension(get_latest_snapshot(inputs.carparks), batch).drop(
        "slot"
    )


def carpark_dimension_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a carpark dimension with one row per carpark and capacity summed over lot types."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimensions.replace_unique_carparks(warehouse, inputs.carparks, inputs.availability)
    return warehouse.table(dimensions.UNIQUE_CARPARK).rows()


def carpark_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier register snapshots, then the latest, into the current carpark table."""
    snapshots = Inputs(spark, data_dir).carparks
    warehouse = Warehouse.scratch(spark)
    is_latest = F.col("slot") == scalar_aggregate(snapshots, F.max("slot"))
    merges.merge_register(warehouse, snapshots.filter(~is_latest))
    merges.merge_register(warehouse, snapshots.filter(is_latest))
    return warehouse.table(merges.CURRENT_CARPARKS).rows()


def carpark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each carpark's version history with validity periods (SCD Type 2)."""
    warehouse = Warehouse.scratch(spark)
    dimensions.replace_carpark_history(warehouse, Inputs(spark, data_dir).carparks)
    return warehouse.table(dimensions.CARPARK_HISTORY).rows()


def availability_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lot report to the register entry that was valid as of its timestamp."""
    inputs = Inputs(spark, data_dir)
    reports = inputs.availability.drop("total_lots", "loaded_at")
    return with_register_as_of(reports, inputs.carparks)


def fact_load_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each fact table in append, overwrite, then append mode, and summarise it by date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_and_summarise(fact: star.Fact) -> DataFrame:
        staged = inputs.staged(fact)
        early_batch, late_batch = split_at_cutoff(staged)
        facts.load_fact(warehouse, fact.name, staged, append=True)
        facts.load_fact(warehouse, fact.name, early_batch, append=False)
        facts.load_fact(warehouse, fact.name, late_batch, append=True)
        return facts.summarise_by_date(warehouse, fact)

    summary_by_fact = map_concurrently(spark, star.FACTS, load_and_summarise)
    return union_labelled(
        "fact", {fact.name: summary for fact, summary in summary_by_fact.items()}
    )


def fact_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write availability partitioned by date, sorted by time and carpark; summarise by time."""
    warehouse = Warehouse.scratch(spark)
    staged = Inputs(spark, data_dir).staged(star.AVAILABILITY)
    facts.load_fact(warehouse, star.AVAILABILITY.name, staged)
    return facts.summarise_availability_by_time(warehouse)


def fact_rerun_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches of lot reports, so reruns update rows instead of duplicating them."""
    warehouse = Warehouse.scratch(spark)
    for batch in split_at_cutoff(Inputs(spark, data_dir).availability):
        merges.merge_lot_reports(warehouse, batch)
    return warehouse.table(merges.LOT_REPORTS).rows()


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rainfall in six batches, compact closed date partitions and summarise each date."""
    staged = Inputs(spark, data_dir).rainfall
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(star.RAINFALL.spec)
    for minute in range(0, 60, 10):
        table.append(staged.filter(F.minute("slot") == minute))
    file_counts = maintenance.compact_closed_dates(table)
    summary = facts.summarise_by_date(warehouse, star.RAINFALL)
    return summary.join(file_counts, "fact_date").select(
        "fact_date",
        "closed",
        "row_count",
        F.col("distinct_ids").alias("stations"),
        F.col("max_measure").alias("max_rainfall"),
        "files_before",
        "files_after",
    )


def star_schema_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the lot reports, then drop, recreate and describe all eleven tables."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(star.STAGING_AVAILABILITY).replace(
        Inputs(spark, data_dir).availability
    )
    maintenance.reset_schema(warehouse)
    return maintenance.describe_schema(warehouse)


def external_database_io(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish the temperature fact table to the database at a JDBC ``url`` and read it back.

    If ``url`` is omitted, use an embedded database in the local session's process.
    """
    batches = [
        batch.select(*star.TEMPERATURE.spec.columns)
        for batch in split_at_cutoff(Inputs(spark, data_dir).temperature)
    ]
    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        return maintenance.publish(database, star.TEMPERATURE.name, batches)
