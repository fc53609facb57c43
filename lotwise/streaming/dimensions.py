"""Sync carpark and station dimensions to the latest monthly snapshot, handling out-of-order rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.dimensions import build_station_dimension
from lotwise.operators.rows import get_latest_snapshot, scalar_aggregate, union_all
from lotwise.plans.dimensions import replace_dimension
from lotwise.runtime import run_concurrently
from lotwise.streaming.job import BATCH_LINEAGE, StreamJob
from lotwise.warehouse import Warehouse, star

UNIDENTIFIED_STATIONS = replace(
    star.STAGING_STATIONS, name="quarantine/unidentified_stations"
)
# Register snapshots have no capacity data, so their stream must not overwrite ``carpark``.
LIVE_CARPARKS = replace(
    star.CARPARK_DIMENSION, spec=replace(star.STAGING_CARPARKS, name="live_carpark")
)


def _update_latest_snapshot(
    warehouse: Warehouse, dimension: star.Dimension, batch: DataFrame, batch_id: int
) -> DataFrame | None:
    """Merge a batch into the snapshot state. Return the latest snapshot, or ``None`` if unchanged."""
    spec = dimension.spec
    lineage = {**spec.lineage, **BATCH_LINEAGE}
    state_table = warehouse.table(
        replace(spec, name=f"state/{spec.name}", lineage=lineage)
    )
    new_rows = batch.withColumn("batch_id", F.lit(batch_id))
    dimension_rows = warehouse.table(spec).read().withColumn("batch_id", F.lit(-1))

    def merge_snapshot(stored: DataFrame) -> DataFrame:
        # Another job may have loaded a newer snapshot than this stream has seen.
        max_stored_slot = scalar_aggregate(stored, F.max("slot"))
        external_rows = dimension_rows.filter(
            max_stored_slot.isNull() | (F.col("slot") > max_stored_slot)
        )
        previous_rows = stored.filter(F.col("batch_id") != batch_id)
        return get_latest_snapshot(union_all([previous_rows, external_rows, new_rows]))

    if (
        merge_snapshot(state_table.read())
        .filter(F.col("batch_id") == batch_id)
        .isEmpty()
    ):
        return None
    state_table.rewrite(merge_snapshot)
    return state_table.read()


def _update_carpark_dimension(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    snapshot = _update_latest_snapshot(warehouse, LIVE_CARPARKS, batch, batch_id)
    if snapshot is not None:
        replace_dimension(warehouse, LIVE_CARPARKS, snapshot, snapshot)


def _update_station_dimension(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    snapshot = _update_latest_snapshot(
        warehouse, star.STATION_DIMENSION, batch, batch_id
    )
    if snapshot is not None:
        dimension_rows = build_station_dimension(snapshot)
        null_id_rows = snapshot.filter(F.col("station_id").isNull())
        run_concurrently(
            warehouse.spark,
            partial(warehouse.table(UNIDENTIFIED_STATIONS).replace, null_id_rows),
            partial(
                replace_dimension,
                warehouse,
                star.STATION_DIMENSION,
                snapshot,
                dimension_rows,
            ),
        )


def _filter_refresh_slots(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(clock.is_refresh_slot("slot"))


CARPARKS_JOB = StreamJob("carparks", _update_carpark_dimension, _filter_refresh_slots)
STATIONS_JOB = StreamJob("stations", _update_station_dimension, _filter_refresh_slots)
