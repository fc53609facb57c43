"""Streaming summaries of lot counter reports: daily stats, latest availability, sliding occupancy."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.analytics.counters import COUNTER_KEY
from lotwise.operators import series
from lotwise.operators.daily import weighted_average, weighted_totals
from lotwise.operators.joins import lookup_join
from lotwise.operators.rows import first_per_group
from lotwise.plans.incremental import merge_aggregates, upsert
from lotwise.streaming.job import StreamJob, append_batch, build_arrivals_spec
from lotwise.warehouse import TableSpec, Warehouse, by_date, columns, star

RECEIVED_REPORTS = build_arrivals_spec(
    "daily_stats_reports",
    "date_time timestamp_ntz, carpark_id string, lots_available int",
)
LIVE_DAILY_STATS = replace(
    star.DAILY_CARPARK_STATS,
    name="live_daily_carpark_stats",
    lineage={
        "total": "decimal(38, 0)",
        "weights": "decimal(38, 0)",
        "deliveries": "array<long>",
    },
)
LATEST_AVAILABILITY = TableSpec(
    "latest_availability",
    columns(
        "carpark_id string, lot_type string, date_time timestamp_ntz, loaded_at timestamp_ntz, "
        "lots_available int, total_lots int"
    ),
)
OCCUPANCY_WINDOWS = TableSpec(
    "sliding_occupancy",
    columns(
        "period_start timestamp_ntz, period_end timestamp_ntz, lot_type string, "
        "row_count bigint, full_rows bigint, occupancy double"
    ),
    by_date("period_start", "period_date"),
)


def _update_daily_stats(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Incrementally update the daily aggregates, reading only the slots affected by the batch.

    Each value is weighted by its slot's row count. New rows contribute that full weight, while the
    weight of the slot's existing rows, across all carparks, increases by the number of new rows.
    """
    reports_table = warehouse.table(RECEIVED_REPORTS)
    reports = reports_table.read_at(
        "date_time", append_batch(reports_table, batch, batch_id)
    )
    is_new = F.col("batch_id") == batch_id
    slot_counts = reports.groupBy("date_time").agg(
        F.count("*").alias("size"), F.count_if(is_new).alias("growth")
    )
    slot_lookup = slot_counts.withColumns(
        {"month": F.month("date_time"), "day": F.dayofmonth("date_time")}
    )
    weight_delta = F.when(is_new, F.col("size")).otherwise(F.col("growth"))
    min_max_aggs = {"max_lots_available": F.max, "min_lots_available": F.min}
    merge_aggregates(
        warehouse.table(LIVE_DAILY_STATS),
        weighted_totals(
            lookup_join(reports, slot_lookup, ["date_time"]),
            "lots_available",
            "carpark_id",
            weight_delta,
        ),
        {**min_max_aggs, "total": F.sum, "weights": F.sum},
        {"average_lots_available": weighted_average(whole=True)},
        batch_id,
    )


def _update_latest_availability(warehouse: Warehouse, batch: DataFrame, _: int) -> None:
    """Keep each counter's latest row across the table and the batch. No other state is needed."""
    reports = batch.dropna(subset=[*COUNTER_KEY, "lots_available"]).select(
        *LATEST_AVAILABILITY.columns
    )
    newest_first = [
        F.desc_nulls_last(name)
        for name in LATEST_AVAILABILITY.columns
        if name not in COUNTER_KEY
    ]
    warehouse.table(LATEST_AVAILABILITY).rewrite(
        lambda stored: first_per_group(
            stored.unionByName(reports), COUNTER_KEY, newest_first
        )
    )


def sliding_occupancy(reports: DataFrame) -> DataFrame:
    """Compute network occupancy per lot type over one-hour windows that slide every ten minutes.

    When streaming, this uses Spark's state store: 144 small rows per lot type per day.
    """
    return (
        series.filter_valid_reports(reports)
        .groupBy(F.window("date_time", "60 minutes", "10 minutes"), "lot_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("lots_available") == 0).alias("full_rows"),
            series.occupancy(F.sum("lots_available"), F.sum("total_lots")).alias(
                "occupancy"
            ),
        )
        .withColumns(
            {"period_start": F.col("window.start"), "period_end": F.col("window.end")}
        )
        .select(*OCCUPANCY_WINDOWS.columns)
    )


def _upsert_occupancy_windows(warehouse: Warehouse, changed: DataFrame, _: int) -> None:
    upsert(warehouse.table(OCCUPANCY_WINDOWS), changed, ["period_start", "lot_type"])


DAILY_STATS_JOB = StreamJob("daily_stats", _update_daily_stats)
LATEST_AVAILABILITY_JOB = StreamJob("latest_availability", _update_latest_availability)
SLIDING_OCCUPANCY_JOB = StreamJob(
    "sliding_occupancy", _upsert_occupancy_windows, sliding_occupancy, "update"
)
