"""History tables for reports and forecasts, stored alongside the star schema.

The facts drop lot types and capacities, and the dimensions keep only their latest snapshot. These
tables keep everything. They have the same names and schemas as the input tables, so a warehouse
with history can serve as the data directory of :class:`lotwise.sources.inputs.Inputs`.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from lotwise.plans.incremental import sync_slots
from lotwise.runtime import map_concurrently
from lotwise.sources import archive, datasets
from lotwise.sources.datasets import Dataset
from lotwise.sources.inputs import SCHEMAS
from lotwise.warehouse import Table, TableSpec, Warehouse, by_date, columns


def _history_spec(name: str, slot_column: str = "slot") -> TableSpec:
    return TableSpec(
        f"{name}.parquet", columns(SCHEMAS[name]), by_date(slot_column, "slot_date")
    )


HISTORY_TABLES = {
    datasets.AVAILABILITY: _history_spec("staged_availability", "date_time"),
    datasets.TEMPERATURE: _history_spec("staged_temperature"),
    datasets.RAINFALL: _history_spec("staged_rainfall"),
    datasets.CARPARKS: _history_spec("staged_carparks"),
    datasets.STATIONS: _history_spec("staged_stations"),
}


def create_missing_tables(warehouse: Warehouse) -> None:
    """Create any missing history tables, so that reading them returns an empty result."""
    missing = [
        table
        for table in map(warehouse.table, HISTORY_TABLES.values())
        if not table.exists()
    ]
    map_concurrently(warehouse.spark, missing, Table.recreate)


def record(
    warehouse: Warehouse,
    dataset: Dataset,
    screened: DataFrame,
    slots: Collection[datetime],
) -> None:
    """Sync a dataset's history table to exactly match the accepted responses for ``slots``.

    ``loaded_at`` is the response's fetch time, so splitting or repeating a load changes no rows.
    """
    spec = HISTORY_TABLES[dataset]
    rows = archive.get_accepted_rows(screened, dataset.listing, "fetched_at")
    rows = rows.toDF(*dataset.staging.columns, "slot", "loaded_at")
    dates = {slot.date() for slot in slots}
    sync_slots(warehouse.table(spec), rows, slots, dates, spec.partition.derived_from)
