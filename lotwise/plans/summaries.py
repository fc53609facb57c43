"""Maintain daily summary tables by full rebuild, per-day refresh or incremental merge."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.analytics import coverage
from lotwise.operators.daily import (
    compute_unweighted_daily_stats,
    compute_weighted_daily_stats,
)
from lotwise.operators.dimensions import build_time_dimension
from lotwise.operators.quality import require_rows
from lotwise.plans.checks import filter_published
from lotwise.plans.incremental import merge_aggregates, upsert
from lotwise.warehouse import Partition, Table, TableSpec, Warehouse, columns, star

DAILY_LOT_TYPE_STATS = TableSpec(
    "daily_lot_type_stats",
    columns(
        "stat_date date, carpark_id string, lot_type string, row_count bigint, "
        "max_lots_available int, min_lots_available int, average_lots_available double"
    ),
    Partition("stat_date", "date"),
    columns("lots_sum bigint, lots_count bigint, deliveries array<long>"),
)
COVERAGE_SKETCHES = TableSpec(
    "daily_coverage_sketches",
    columns("day date, row_count bigint, carparks binary, reports binary"),
)


def rebuild_daily_stats(
    warehouse: Warehouse,
    origin: DataFrame,
    time: DataFrame,
    destination: str = star.DAILY_CARPARK_STATS.name,
    measure: str = "lots_available",
    key: str = "carpark_id",
) -> DataFrame:
    """Overwrite ``destination`` with the weighted daily summary of ``origin`` and return its rows.

    Raises :class:`~lotwise.operators.quality.QualityError` if the stored table is empty.
    """
    spec = star.build_daily_summary_spec(
        destination, key, measure, dict(origin.dtypes)[measure]
    )
    table = warehouse.table(spec)
    table.replace(compute_weighted_daily_stats(origin, time, measure, key))
    return require_rows(table.rows(), destination)


def summarise_fact(warehouse: Warehouse, name: str) -> Table:
    """Rebuild and return the daily summary table for the fact table called ``name``."""
    fact = star.get_fact(name)
    fact_df, time_df = (warehouse.table(spec).read() for spec in (fact.spec, star.TIME))
    if fact == star.AVAILABILITY:
        fact_df = filter_published(warehouse, fact_df)
    table = warehouse.table(star.DAILY_SUMMARIES[fact])
    table.replace(
        compute_weighted_daily_stats(fact_df, time_df, fact.measure, fact.entity)
    )
    return table


def rebuild_unweighted_daily_stats(
    warehouse: Warehouse, origin: DataFrame, destination: str, measure: str, key: str
) -> DataFrame:
    """Like :func:`rebuild_daily_stats`, but keep years separate and use an unweighted mean."""
    stats_df = warehouse.replace_as(
        destination, compute_unweighted_daily_stats(origin, measure, key)
    )
    return require_rows(stats_df, destination)


def refresh_daily_carpark_stats(warehouse: Warehouse, dates: Iterable[date]) -> None:
    """Recompute the daily carpark table for ``dates`` only, from the availability fact table.

    The table aggregates across years, so the same month and day is read for all years. Slots
    blocked by an enforced check are excluded.
    """
    month_days = set(map(star.month_day, dates))
    if not month_days:
        return
    fact_table = warehouse.table(star.AVAILABILITY.spec)
    matching_dates = [
        day
        for day in fact_table.partitions()
        if day and star.month_day(day) in month_days
    ]
    fact_df = filter_published(
        warehouse, fact_table.read(matching_dates), matching_dates
    )
    stats_df = compute_weighted_daily_stats(
        fact_df, build_time_dimension(fact_df), "lots_available", "carpark_id"
    )
    warehouse.table(star.DAILY_CARPARK_STATS).rewrite(lambda _: stats_df, month_days)


def merge_daily_lot_type_stats(
    warehouse: Warehouse, reports: DataFrame, delivery: int
) -> None:
    """Merge a batch of reports into the daily statistics per lot type.

    Sums and counts are stored with the mean, so earlier reports are never re-read. Batches may
    arrive in any order, and replaying a batch ID (``delivery``) is a no-op.
    """
    partial_aggs_df = (
        reports.withColumn("stat_date", F.to_date("date_time"))
        .groupBy("stat_date", "carpark_id", "lot_type")
        .agg(
            F.count("*").alias("row_count"),
            F.max("lots_available").alias("max_lots_available"),
            F.min("lots_available").alias("min_lots_available"),
            F.sum("lots_available").alias("lots_sum"),
            F.count("lots_available").alias("lots_count"),
        )
    )
    merge_funcs = {
        "row_count": F.sum,
        "max_lots_available": F.max,
        "min_lots_available": F.min,
        "lots_sum": F.sum,
        "lots_count": F.sum,
    }
    derived_cols = {"average_lots_available": F.try_divide("lots_sum", "lots_count")}
    merge_aggregates(
        warehouse.table(DAILY_LOT_TYPE_STATS),
        partial_aggs_df,
        merge_funcs,
        derived_cols,
        delivery,
    )


def read_daily_lot_type_stats(warehouse: Warehouse, delivery: int) -> DataFrame:
    """Read the statistics with each row's ``merge_action`` from batch ``delivery`` onwards."""
    stats_df = warehouse.table(DAILY_LOT_TYPE_STATS).read()
    merge_action = (
        F.when(F.array_max("deliveries") < delivery, "kept")
        .when(F.array_min("deliveries") >= delivery, "inserted")
        .otherwise("updated")
    )
    return stats_df.select(
        *DAILY_LOT_TYPE_STATS.columns, merge_action.alias("merge_action")
    )


def store_coverage_sketches(warehouse: Warehouse, reports: DataFrame) -> None:
    """Upsert the coverage sketches for each day in ``reports``."""
    upsert(
        warehouse.table(COVERAGE_SKETCHES),
        coverage.build_daily_sketches(reports),
        ["day"],
    )
