"""Score incoming availability snapshots with the latest eligible saved model.

To avoid data leakage, a model never scores a snapshot from its training period. A late snapshot is
scored by the version in effect at its event time, and no forecast uses data dated after its origin.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotwise.forecasting import features, hour_ahead
from lotwise.forecasting.features import (
    CALENDAR_FEATURES,
    HISTORY_FEATURES,
    HORIZON,
    LOCAL_RAIN_FEATURES,
)
from lotwise.forecasting.models import ModelStore, ModelSpec, predict
from lotwise.functions import clock
from lotwise.operators import bundles, series
from lotwise.operators.joins import lookup_join
from lotwise.operators.rows import collect_distinct_slots, top_n_per_group, union_all
from lotwise.plans.incremental import sync_slots
from lotwise.runtime import run_concurrently, scratch_table, with_shuffle_reuse
from lotwise.streaming.job import (
    StreamJob,
    append_batch,
    build_arrivals_spec,
    list_partitions_from,
)
from lotwise.warehouse import TableSpec, Warehouse, by_date, columns

LIVE_MODEL = "live_occupancy"
LIVE_MODEL_CONFIG = ModelSpec(
    "habits_and_rain",
    (*HISTORY_FEATURES, *CALENDAR_FEATURES, *LOCAL_RAIN_FEATURES),
    "change",
)

# Each batch reads weeks of history, so points are stored in bundles (arrays). ``date_time`` is a
# bundle's first timestamp.
OCCUPANCY_POINTS = build_arrivals_spec(
    "forecast_points",
    "date_time timestamp_ntz, carpark_id string, times array<bigint>, free_lots array<bigint>, "
    "capacity array<bigint>",
)
GAUGE_READINGS = build_arrivals_spec(
    "forecast_gauges", "date_time timestamp_ntz, station_id string, rainfall double"
)
_FORECAST_COLUMNS = columns(
    "carpark_id string, origin_time timestamp_ntz, target_time timestamp_ntz, model_version int, "
    "current_occupancy double, forecast double"
)
FORECAST_LOG = TableSpec(
    "live_forecasts",
    _FORECAST_COLUMNS,
    by_date("origin_time", "origin_date"),
    rebalance=False,
    options={"compression": "zstd"},
)
NEXT_HOUR_FORECASTS = TableSpec("coming_hour_forecasts", _FORECAST_COLUMNS)

_HORIZON_STEPS = HORIZON // clock.SLOT


def train_live_model(
    warehouse: Warehouse, cutoff: datetime, register: DataFrame, stations: DataFrame
) -> int:
    """Train on streamed data dated before ``cutoff``. The next batch uses the new model version.

    The ``register`` and ``stations`` snapshots are used to map each carpark to a rain gauge.
    """
    gauge_mapping = warehouse.table(_build_gauge_mapping_spec(cutoff))
    gauge_mapping.replace(features.assign_stations_as_of(register, stations, cutoff))
    points = series.unpack_point_bundles(
        bundles.with_bundle_date(warehouse.table(OCCUPANCY_POINTS).read())
    )
    points = features.with_local_rain(
        points, gauge_mapping.read(), warehouse.table(GAUGE_READINGS).read()
    )
    # The model is fitted in a single pass, so the training examples are not worth persisting.
    training_columns = [
        "date_time",
        *LIVE_MODEL_CONFIG.features,
        LIVE_MODEL_CONFIG.label,
    ]
    examples = with_shuffle_reuse(
        hour_ahead.build_labelled_examples(points).select(*training_columns)
    )
    return hour_ahead.train_and_save(
        ModelStore(warehouse, LIVE_MODEL), LIVE_MODEL_CONFIG, examples, cutoff
    )


def read_forecasts(warehouse: Warehouse) -> DataFrame:
    """Read all forecasts. ``is_current`` flags those from each carpark's latest snapshot."""
    join_keys = ["carpark_id", "origin_time"]
    current = (
        warehouse.table(NEXT_HOUR_FORECASTS)
        .read()
        .select(*join_keys, F.lit(True).alias("is_current"))
    )
    flagged = lookup_join(
        warehouse.table(FORECAST_LOG).rows(), current.distinct(), join_keys
    )
    return flagged.fillna(False, ["is_current"])


def _build_gauge_mapping_spec(cutoff: datetime) -> TableSpec:
    """Build the carpark-to-gauge mapping table spec for the model trained up to ``cutoff``."""
    name = f"models/{LIVE_MODEL}/homes_{clock.format_slot_key(cutoff)}"
    return TableSpec(name, columns("carpark_id string, station_id string"))


def _union_reports_and_rainfall(reports: DataFrame, rainfall: DataFrame) -> DataFrame:
    return reports.unionByName(rainfall, allowMissingColumns=True)


def _store_and_score_batch(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Store the batch, then score its slots."""
    occupancy_slots, rainfall_slots = run_concurrently(
        warehouse.spark,
        partial(_append_occupancy_points, warehouse, batch, batch_id),
        partial(_append_wet_readings, warehouse, batch, batch_id),
    )
    versions = sorted(
        ModelStore(warehouse, LIVE_MODEL).versions.rows().collect(), reverse=True
    )
    if not versions:
        return
    pending_slots = (
        occupancy_slots | rainfall_slots | _find_pending_slots(warehouse, versions[0])
    )
    scored_slots, tasks = set(), []
    for version in versions:
        if origins := {
            slot
            for slot in pending_slots - scored_slots
            if slot >= version["trained_until"]
        }:
            tasks.append(partial(_compute_forecasts, warehouse, version, origins))
            scored_slots |= origins
    if scored_slots:
        _publish_forecasts(
            warehouse,
            union_all(run_concurrently(warehouse.spark, *tasks)),
            scored_slots,
        )


def _append_occupancy_points(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> set[datetime]:
    first_timestamp = bundles.moment(F.col(bundles.TIMES)[0])
    point_bundles = series.build_point_bundles(batch).withColumn(
        "date_time", first_timestamp
    )
    return append_batch(
        warehouse.table(OCCUPANCY_POINTS),
        series.filter_car_reports(batch),
        batch_id,
        point_bundles,
    )


def _append_wet_readings(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> set[datetime]:
    """Append only readings with positive rainfall, since missing rainfall is treated as zero."""
    wet_readings = features.aggregate_rainfall_by_slot(
        batch.filter(F.col("rainfall") > 0)
    )
    return append_batch(
        warehouse.table(GAUGE_READINGS),
        features.aggregate_rainfall_by_slot(batch),
        batch_id,
        wet_readings,
    )


def _read_points_at(warehouse: Warehouse, times: set[datetime]) -> DataFrame:
    """Read the points at ``times``, pruning other dates and non-matching single-point bundles."""
    is_requested_time = clock.is_any_of("date_time", times)
    point_bundles = warehouse.table(OCCUPANCY_POINTS).read(
        {time.date() for time in times}
    )
    point_bundles = bundles.with_bundle_date(
        point_bundles.filter(is_requested_time | (F.size(bundles.TIMES) > 1))
    )
    return series.unpack_point_bundles(point_bundles).filter(is_requested_time)


def _find_pending_slots(warehouse: Warehouse, latest_version: Row) -> set[datetime]:
    """Find slots to backfill: those a new model version should score that arrived before it was saved."""
    current_forecasts = warehouse.table(NEXT_HOUR_FORECASTS).read()
    if not current_forecasts.filter(
        F.col("model_version") == latest_version["version"]
    ).isEmpty():
        return set()
    points_table = warehouse.table(OCCUPANCY_POINTS)
    cutoff = latest_version["trained_until"]
    point_bundles = bundles.with_bundle_date(
        points_table.read(list_partitions_from(points_table, cutoff.date()))
    )
    return collect_distinct_slots(
        features.filter_starting_from(bundles.unpack(point_bundles), cutoff),
        "date_time",
    )


def _compute_forecasts(
    warehouse: Warehouse, version: Row, origins: set[datetime]
) -> DataFrame:
    """Forecast each slot in the hour after ``origins`` by interpolating the predicted hourly change.

    For earlier days, only the timestamps needed by the features are aggregated and sorted.
    """
    points = features.with_local_rain(
        _read_points_at(warehouse, features.get_lookback_times(origins)),
        warehouse.table(_build_gauge_mapping_spec(version["trained_until"])).read(),
        warehouse.table(GAUGE_READINGS).read_at("date_time", origins),
    )
    examples = features.build_hour_ahead_examples(points).filter(
        clock.is_any_of("date_time", origins)
    )
    model = ModelStore(warehouse, LIVE_MODEL).load(version["version"])
    predictions = predict(model, examples).select(
        "carpark_id", "date_time", "occupancy", "prediction"
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(_HORIZON_STEPS)))
    exploded = scratch_table(predictions).withColumn("step", steps)
    step = F.col("step")
    current_occupancy = F.col("occupancy")
    return exploded.select(
        "carpark_id",
        F.col("date_time").alias("origin_time"),
        (F.col("date_time") + F.lit(clock.SLOT) * step).alias("target_time"),
        F.lit(version["version"]).alias("model_version"),
        current_occupancy.alias("current_occupancy"),
        features.clip_to_unit_interval(
            current_occupancy + F.col("prediction") * step / _HORIZON_STEPS
        ).alias("forecast"),
    )


def _publish_forecasts(
    warehouse: Warehouse, forecasts: DataFrame, origins: set[datetime]
) -> None:
    """Log the forecasts, then update the serving table with those from each carpark's latest origin."""
    dates = {origin.date() for origin in origins}
    sync_slots(warehouse.table(FORECAST_LOG), forecasts, origins, dates, "origin_time")

    def merge_latest_forecasts(stored: DataFrame) -> DataFrame:
        combined = stored.filter(~clock.is_any_of("origin_time", origins)).unionByName(
            forecasts
        )
        return top_n_per_group(
            combined, ["carpark_id"], [F.desc("origin_time")], _HORIZON_STEPS
        )

    warehouse.table(NEXT_HOUR_FORECASTS).rewrite(merge_latest_forecasts)


SCORING_JOB = StreamJob(
    "forecast_scoring", _store_and_score_batch, _union_reports_and_rainfall
)
