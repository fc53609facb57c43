"""Idempotent merges into the time, lot report and carpark tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.dimensions import (
    CARPARK_DETAILS,
    deduplicate_register,
    build_time_dimension,
)
from lotwise.operators.joins import lookup_join
from lotwise.operators.rows import collect_distinct_slots, scalar_aggregate
from lotwise.plans.incremental import insert_missing
from lotwise.runtime import checkpoint
from lotwise.warehouse import Partition, TableSpec, Warehouse, by_date, columns, star

UNIQUE_TIME = replace(star.TIME, name="time_unique", partition=Partition("year", "int"))
LOT_REPORTS = TableSpec(
    "lot_reports",
    {**star.STAGING_AVAILABILITY.columns, "loaded_at": "timestamp_ntz"},
    by_date("date_time"),
    order=("date_time", "carpark_id"),
)
CURRENT_CARPARKS = TableSpec(
    "carpark_current",
    columns(
        "carpark_id string, carpark_location string, carpark_latitude double, "
        "carpark_longitude double, first_slot timestamp_ntz, last_slot timestamp_ntz, "
        "snapshots bigint, active boolean"
    ),
    lineage=columns("slots array<timestamp_ntz>, as_of timestamp_ntz, change string"),
)
REGISTER_MERGES = TableSpec(
    "reports/carpark_current",
    columns("as_of timestamp_ntz, inserted bigint, updated bigint, deactivated bigint"),
)


def merge_times(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert new ``date_time`` values from ``df`` into the deduplicated time dimension."""
    insert_missing(
        warehouse.table(UNIQUE_TIME),
        build_time_dimension(df.select("date_time").distinct()),
    )


def merge_lot_reports(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert complete loads of lot reports, so a rerun replaces rows instead of duplicating them.

    All rows from the latest load are kept for each time, carpark and lot type, since several
    counters can share an ID. Only date partitions with a redelivered slot are rewritten.
    """
    table = warehouse.table(LOT_REPORTS)
    overlap_df = table.read_at(
        "date_time", collect_distinct_slots(batch_df, "date_time")
    )
    rewrite_dates = {
        slot.date() for slot in collect_distinct_slots(overlap_df, "date_time")
    }
    needs_rewrite = F.to_date("date_time").isin(rewrite_dates)
    incoming_df = _with_version(batch_df, is_new=True)
    table.rewrite(
        lambda existing_df: _keep_latest_version(
            _with_version(existing_df, is_new=False).unionByName(
                incoming_df.filter(needs_rewrite)
            )
        ),
        rewrite_dates,
    )
    table.append(_keep_latest_version(incoming_df.filter(~needs_rewrite)))


def _with_version(reports: DataFrame, is_new: bool) -> DataFrame:
    """Add a ``version`` based on load time. New rows win ties, so a replay replaces stored rows."""
    version = clock.to_microseconds("loaded_at") * 2 + int(is_new)
    return reports.select(*LOT_REPORTS.columns, version.alias("version"))


def _keep_latest_version(reports: DataFrame) -> DataFrame:
    """Return the rows with the highest ``version`` for each time, carpark and lot type."""
    key_cols = ["date_time", "carpark_id", "lot_type"]
    version = F.col("version")

    def find_version_conflicts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        latest_version = F.when(F.min(version) < F.max(version), F.max(version)).alias(
            "newest"
        )
        return (
            df.groupBy(*group_cols)
            .agg(latest_version)
            .filter(F.col("newest").isNotNull())
        )

    # Few slots are ever rerun, and only their rows need to be grouped and joined by key.
    rerun_slots = checkpoint(find_version_conflicts(reports, ["date_time"]))
    rerun_df, single_version_df = (
        lookup_join(reports, rerun_slots, ["date_time"], how)
        for how in ("semi", "anti")
    )
    joined_df = lookup_join(
        rerun_df, find_version_conflicts(rerun_df, key_cols), key_cols, nulls_match=True
    )
    return single_version_df.unionByName(
        joined_df.filter(version == F.coalesce("newest", version)).drop("newest")
    )


def merge_register(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Merge register snapshots, in any order, into one table of every carpark ever listed.

    Inserts new carparks, updates changed ones, and deactivates those missing from the latest
    snapshot. The three counts are appended to ``reports/carpark_current``.
    """
    details = F.struct(*CARPARK_DETAILS)
    source_df = (
        deduplicate_register(snapshots)
        .groupBy("carpark_id")
        .agg(
            F.max_by(details, "slot").alias("listed"),
            F.collect_list("slot").alias("listed_in"),
        )
    )

    def merge_snapshots(existing_df: DataFrame) -> DataFrame:
        as_of = F.greatest(
            scalar_aggregate(existing_df, F.max("as_of")),
            scalar_aggregate(snapshots, F.max("slot")),
        )
        target_df = existing_df.select(
            "carpark_id", details.alias("known"), "slots", "last_slot", "active"
        )
        is_new = F.col("slots").isNull()
        is_source_latest = is_new | (F.array_max("listed_in") >= F.col("last_slot"))
        slots = F.array_union(
            F.coalesce("slots", "listed_in"), F.coalesce("listed_in", "slots")
        )
        current_details = F.when(is_source_latest, F.col("listed")).otherwise(
            F.col("known")
        )
        is_active = F.array_max(slots) == F.col("as_of")
        change_type = (
            F.when(is_new, "inserted")
            .when(F.col("active") & ~is_active, "deactivated")
            .when(
                (current_details != F.col("known")) | (is_active != F.col("active")),
                "updated",
            )
        )
        joined_df = target_df.join(source_df, "carpark_id", "full").withColumn(
            "as_of", as_of
        )
        return joined_df.select(
            "carpark_id",
            *(current_details[name].alias(name) for name in CARPARK_DETAILS),
            F.array_min(slots).alias("first_slot"),
            F.array_max(slots).alias("last_slot"),
            F.size(slots).alias("snapshots"),
            is_active.alias("active"),
            F.sort_array(slots).alias("slots"),
            "as_of",
            change_type.alias("change"),
        )

    table = warehouse.table(CURRENT_CARPARKS)
    table.rewrite(merge_snapshots)
    change_counts = [
        F.count_if(F.col("change") == name).alias(name)
        for name in ("inserted", "updated", "deactivated")
    ]
    summary = table.read().agg(F.max("as_of").alias("as_of"), *change_counts)
    warehouse.table(REGISTER_MERGES).append(summary)
