"""The monthly refresh of the carpark and station dimensions."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.functions import clock
from lotwise.operators import dimensions, quality
from lotwise.operators.flatten import LOT_REPORTS
from lotwise.operators.rows import get_latest_snapshot
from lotwise.plans.landing import land_accepted, stage_landed
from lotwise.runtime import checkpoint
from lotwise.sources import archive, datasets
from lotwise.warehouse import TableSpec, Warehouse, columns, star

UNIQUE_CARPARK = replace(
    star.CARPARK,
    name="carpark_unique",
    columns={**star.CARPARK.columns, "total_lots": "bigint"},
)
CARPARK_HISTORY = TableSpec(
    "carpark_history",
    columns(
        "carpark_id string, version_no int, carpark_location string, carpark_latitude double, "
        "carpark_longitude double, valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
)


def refresh_report_spec(dimension: star.Dimension) -> TableSpec:
    """Return the spec of the table that records the count check of each dimension refresh."""
    schema = columns(
        "slot timestamp_ntz, staged_count bigint, dimension_count bigint, passed boolean"
    )
    return TableSpec(f"reports/{dimension.spec.name}", schema, star.BY_SLOT_DATE)


def replace_dimension(
    warehouse: Warehouse, dimension: star.Dimension, staged: DataFrame, rows: DataFrame
) -> None:
    """Overwrite a dimension with ``rows``, and record a key count check against ``staged``."""
    table = warehouse.table(dimension.spec)
    report = warehouse.table(refresh_report_spec(dimension))
    table.replace(rows)
    check = quality.reconcile_dimension(
        staged, table.read(), dimension.key, dimension.repeats_key
    )
    report.rewrite(lambda _: check, report.partitions_of(staged))


def refresh_stations(
    responses: DataFrame, warehouse: Warehouse, keep_history: bool = False
) -> None:
    """Rebuild the station dimension from the humidity feed's list in the latest refresh slot."""
    _refresh(
        responses, warehouse, star.STATION_DIMENSION, lambda rows, _: rows, keep_history
    )


def refresh_carparks(
    responses: DataFrame, warehouse: Warehouse, keep_history: bool = False
) -> None:
    """Rebuild the carpark dimension from the latest register and the same slot's capacities."""

    def with_capacities(register: DataFrame, slot: datetime) -> DataFrame:
        snapshot = archive.select_responses(responses, [feeds.AVAILABILITY], slot, slot)
        reports = archive.get_accepted_rows(
            archive.validate_responses(snapshot, LOT_REPORTS), LOT_REPORTS
        )
        return dimensions.build_carpark_dimension(register, checkpoint(reports))

    _refresh(
        responses, warehouse, star.CARPARK_DIMENSION, with_capacities, keep_history
    )


def _refresh(
    responses: DataFrame,
    warehouse: Warehouse,
    dimension: star.Dimension,
    build_rows: Callable[[DataFrame, datetime], DataFrame],
    keep_history: bool,
) -> None:
    """Land the refresh slots and load the latest non-empty one, unless a newer one is stored.

    A rerun can invalidate the current snapshot if the response for its slot has no accepted rows.
    The dimension then rolls back to the latest snapshot still in the landing table.
    """
    dataset = datasets.BY_DIMENSION[dimension]
    refresh_responses = responses.filter(
        clock.is_refresh_slot(clock.slot_from_key("slot_key"))
    )
    landed_counts = land_accepted(refresh_responses, warehouse, dataset, keep_history)
    if not landed_counts:
        return
    slot = max(
        (slot for slot, row_count in landed_counts.items() if row_count), default=None
    )
    current_slot = warehouse.table(dimension.spec).read().agg(F.max("slot")).first()[0]
    current_responses = archive.select_responses(
        refresh_responses, [dataset.feed], current_slot, current_slot
    )
    if (
        landed_counts.get(current_slot) == 0
        and not current_responses.filter(archive.is_valid()).isEmpty()
    ):
        latest_key = (
            warehouse.table(dataset.landing).read().agg(F.max("slot_key")).first()[0]
        )
        slot = clock.parse_slot_key(latest_key) if latest_key else current_slot
    elif slot is None or current_slot and current_slot > slot:
        return
    staged = stage_landed(warehouse, dataset, [slot])
    replace_dimension(warehouse, dimension, staged, build_rows(staged, slot))


def replace_unique_carparks(
    warehouse: Warehouse, snapshots: DataFrame, reports: DataFrame
) -> None:
    """Rebuild the deduplicated carpark table, with capacities from the current batch."""
    batch = dimensions.get_latest_load(
        dimensions.get_reports_at_latest_snapshot(reports, snapshots)
    )
    carparks = checkpoint(
        dimensions.build_unique_carpark_dimension(get_latest_snapshot(snapshots), batch)
    )
    quality.enforce(
        quality.find_key_violations(carparks, "carpark_id"),
        "the carpark key",
        F.lit(False),
    )
    warehouse.table(UNIQUE_CARPARK).replace(carparks)


def replace_carpark_history(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Rebuild the SCD Type 2 carpark history, preserving versions the monthly refresh overwrites."""
    warehouse.table(CARPARK_HISTORY).replace(
        dimensions.build_carpark_versions(snapshots)
    )
