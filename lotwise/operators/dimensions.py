"""Build the time, carpark and station dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.joins import lookup_join
from lotwise.operators.rows import asc_nulls_last, first_per_group, scalar_aggregate
from lotwise.operators.series import with_run_number
from lotwise.warehouse import star

CARPARK_DETAILS = ("carpark_location", "carpark_latitude", "carpark_longitude")


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Build one time dimension row per input row, without deduplicating timestamps."""
    return df.select("date_time").withColumns(clock.calendar_parts("date_time"))


def to_entity_schema(snapshot: DataFrame) -> DataFrame:
    """Project a carpark or station snapshot onto the common entity schema, with ``slot`` first."""
    projected = snapshot.select("slot", *snapshot.columns[:4])
    return projected.toDF("slot", "entity_id", "location", "latitude", "longitude")


def build_station_dimension(stations: DataFrame) -> DataFrame:
    """Build the station dimension, dropping rows with a null key."""
    return stations.filter(F.col("station_id").isNotNull())


def build_carpark_dimension(register: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per register record and matching lot report, with its ``total_lots``.

    Unmatched records are kept with a null capacity. This left join is written as an inner join
    plus an anti join because the skewed keys are on the right side, which Spark cannot split.
    """
    capacities = reports.select("carpark_id", "total_lots")
    matched = lookup_join(capacities, register, ["carpark_id"], "inner")
    unmatched = lookup_join(
        register, capacities.select("carpark_id").distinct(), ["carpark_id"], "anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *register.columns, "total_lots"
    )


def with_carpark_details(df: DataFrame, carparks: DataFrame) -> DataFrame:
    """Add each id's minimum ``carpark_location`` and maximum ``total_lots`` from the dimension."""
    details = carparks.groupBy("carpark_id").agg(
        F.min("carpark_location").alias("carpark_location"),
        F.max("total_lots").alias("total_lots"),
    )
    return lookup_join(df, details, ["carpark_id"])


def deduplicate_register(snapshots: DataFrame) -> DataFrame:
    """Keep one record per snapshot and non-null id, choosing the one whose details sort first."""
    valid_records = snapshots.filter(F.col("carpark_id").isNotNull())
    return first_per_group(
        valid_records, ["slot", "carpark_id"], asc_nulls_last(*CARPARK_DETAILS)
    )


def build_unique_carpark_dimension(
    register: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per carpark in a register snapshot, with capacity summed over lot types."""
    capacity = reports.groupBy("carpark_id").agg(
        F.sum("total_lots").alias("total_lots")
    )
    joined = deduplicate_register(register).join(capacity, "carpark_id", "left")
    return joined.select(*star.CARPARK.columns)


def get_reports_at_latest_snapshot(
    reports: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the lot reports for the latest snapshot's slot, across all loads."""
    return reports.filter(
        F.col("date_time") == scalar_aggregate(snapshots, F.max("slot"))
    )


def get_latest_load(df: DataFrame) -> DataFrame:
    """Return the rows with the latest ``loaded_at``."""
    return df.filter(F.col("loaded_at") == scalar_aggregate(df, F.max("loaded_at")))


def get_snapshot_periods(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's validity period, ``slot`` to ``next_slot`` (only twelve per year)."""
    sorted_slots = snapshots.agg(F.sort_array(F.collect_set("slot")).alias("slots"))
    exploded = sorted_slots.select(
        "slots", F.posexplode("slots").alias("position", "slot")
    )
    return exploded.select(
        "slot", F.get("slots", F.col("position") + 1).alias("next_slot")
    )


def build_carpark_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 carpark history by merging consecutive snapshots with unchanged details."""
    records = lookup_join(
        deduplicate_register(snapshots), get_snapshot_periods(snapshots), ["slot"]
    )
    window = Window.partitionBy("carpark_id").orderBy("slot")
    details = F.struct(*CARPARK_DETAILS)
    is_consecutive = F.lag("next_slot").over(window) == F.col("slot")
    is_unchanged = F.lag(details).over(window) == details
    versions = with_run_number(records, window, is_consecutive & is_unchanged)
    return versions.groupBy(
        "carpark_id", F.col("run").cast("int").alias("version_no"), *CARPARK_DETAILS
    ).agg(
        F.min("slot").alias("valid_from"),
        F.max_by("next_slot", "slot").alias("valid_to"),
    )


def with_register_as_of(reports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join reports to the register, adding the effective snapshot and carpark coordinates.

    The snapshot is resolved once per distinct timestamp, so the reports need only two equi-joins.
    """
    slots = scalar_aggregate(snapshots, F.collect_set("slot"))
    timestamps = reports.select("date_time").distinct().withColumn("slots", slots)
    effective_slot = F.array_max(
        F.filter("slots", lambda slot: slot <= F.col("date_time"))
    )
    reports_with_slot = lookup_join(
        reports,
        timestamps.select("date_time", effective_slot.alias("snapshot_slot")),
        ["date_time"],
    )

    join_keys = ["snapshot_slot", "carpark_id"]
    coordinate_cols = ["carpark_latitude", "carpark_longitude"]
    register = snapshots.withColumnRenamed("slot", "snapshot_slot").select(
        *join_keys, F.lit(True).alias("registered"), *coordinate_cols
    )
    deduplicated = first_per_group(
        register, join_keys, asc_nulls_last(*coordinate_cols)
    )
    return lookup_join(reports_with_slot, deduplicated, join_keys).fillna(
        False, ["registered"]
    )
