"""Rebuild the facts, dimensions and daily carpark table using only landed CSV files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from lotwise.functions import clock
from lotwise.operators import dimensions
from lotwise.operators.quality import require_rows
from lotwise.operators.rows import get_latest_snapshot
from lotwise.plans.dimensions import replace_dimension
from lotwise.plans.facts import replace_fact
from lotwise.plans.lake import stage_files
from lotwise.plans.landing import stage_landed
from lotwise.plans.summaries import rebuild_daily_stats
from lotwise.runtime import map_concurrently, run_concurrently
from lotwise.sources import datasets
from lotwise.warehouse import Warehouse, star


def from_lake(files: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild from a data lake of ``<dataset>_<slot_key>.csv`` files, quarantining invalid ones."""
    _rebuild(warehouse, partial(stage_files, files, warehouse))


def from_landing_zone(warehouse: Warehouse) -> None:
    """Rebuild from the warehouse's own landing zone."""
    _rebuild(warehouse, partial(stage_landed, warehouse))


def _rebuild(
    warehouse: Warehouse, stage_dataset: Callable[[datasets.Dataset], DataFrame]
) -> None:
    staged_dfs = map_concurrently(warehouse.spark, datasets.ALL, stage_dataset)
    # Fail fast: a wrong source would otherwise be noticed only after it had emptied every table.
    reports = require_rows(
        staged_dfs[datasets.AVAILABILITY], "the landed availability data"
    )
    register = get_latest_snapshot(
        staged_dfs[datasets.CARPARKS].filter(clock.is_refresh_slot("slot"))
    )
    stations = get_latest_snapshot(
        staged_dfs[datasets.STATIONS].filter(clock.is_refresh_slot("slot"))
    )

    def replace_carparks() -> None:
        capacities = dimensions.get_reports_at_latest_snapshot(reports, register)
        dimension_df = dimensions.build_carpark_dimension(register, capacities)
        replace_dimension(warehouse, star.CARPARK_DIMENSION, register, dimension_df)

    def replace_stations() -> None:
        dimension_df = dimensions.build_station_dimension(stations)
        replace_dimension(warehouse, star.STATION_DIMENSION, stations, dimension_df)

    fact_tasks = [
        partial(replace_fact, warehouse, fact, staged_dfs[dataset])
        for fact, dataset in datasets.BY_FACT.items()
    ]
    run_concurrently(warehouse.spark, *fact_tasks, replace_carparks, replace_stations)
    fact_table = warehouse.table(star.AVAILABILITY.spec)
    time_table = warehouse.table(star.TIME)
    rebuild_daily_stats(warehouse, fact_table.read(), time_table.read())
