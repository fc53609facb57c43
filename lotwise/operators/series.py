"""Build clean time series from raw lot counter reports, with window helpers for those series.

Carpark ids can be heavily skewed, as many counters may share one id. Reports are therefore
aggregated into *points*, one per carpark and slot, which spreads a hot key across tasks by slot.
After that no carpark has more than 144 rows a day, so the date range bounds per-carpark windows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators import bundles
from lotwise.runtime import spread, estimate_task_count

CAR_LOTS = "C"

# The report columns needed to build points.
POINT_INPUT_SCHEMA = (
    "date_time timestamp_ntz, carpark_id string, lot_type string, lots_available int, "
    "total_lots int"
)

# A point takes two to five bytes on disk, but hundreds in memory during feature computation.
_SERIES_TASK_BYTES = 1_500_000


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a positive capacity and a free lot count between zero and that capacity."""
    capacity = F.col("total_lots")
    return reports.filter((capacity > 0) & F.col("lots_available").between(0, capacity))


def filter_car_reports(reports: DataFrame) -> DataFrame:
    """Keep valid reports for car lots that have a non-null carpark id."""
    is_car_report = F.col("carpark_id").isNotNull() & (F.col("lot_type") == CAR_LOTS)
    return filter_valid_reports(reports).filter(is_car_report)


def lot_totals() -> list[Column]:
    """Return aggregate expressions that sum reports into ``free_lots`` and ``capacity``."""
    return [
        F.sum("lots_available").alias("free_lots"),
        F.sum("total_lots").alias("capacity"),
    ]


def occupancy(free_lots: Column, capacity: Column) -> Column:
    """Return the fraction of lots that are occupied."""
    return 1 - free_lots / capacity


def aggregate_occupancy() -> Column:
    """Return an aggregate expression for the overall occupancy of pre-aggregated rows."""
    return occupancy(F.sum("free_lots"), F.sum("capacity")).alias("occupancy")


def count_distinct_slots_of_day() -> Column:
    """Return an aggregate expression for the exact number of distinct ``slot_of_day`` values.

    A day's slots fit in three bitmasks, which can be combined map-side. ``count_distinct`` would
    shuffle a row per slot.
    """
    slot = F.col("slot_of_day")
    width = clock.SLOTS_PER_DAY // 3
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot % width)
    masks = (
        F.when(F.floor(slot / width) == index, bit).otherwise(0) for index in range(3)
    )
    return sum(F.bit_count(F.bit_or(mask)) for mask in masks).cast("bigint")


def points(reports: DataFrame) -> DataFrame:
    """Aggregate reports to ``free_lots``, ``capacity`` and ``occupancy`` per carpark and time.

    Most points have one report, so map-side aggregation would hold a whole input split in memory
    and barely reduce it. Reports are aggregated after a shuffle sized to the input instead.
    """
    keys = ("carpark_id", "date_time")
    return _with_occupancy(
        spread(filter_car_reports(reports), *keys).groupBy(*keys).agg(*lot_totals())
    )


def build_partitioned_series(reports: DataFrame) -> DataFrame:
    """Build :func:`points` in bounded partitions, so later per-carpark steps need no shuffle."""
    return spread(points(reports), "carpark_id")


def build_point_bundles(reports: DataFrame) -> DataFrame:
    """Bundle the ``free_lots`` and ``capacity`` of :func:`points` by carpark and date.

    Aggregation and packing share one shuffle. The reports of a hot key are distributed by date and
    summed as they stream into their task.
    """
    partitioned = bundles.with_bundle_date(filter_car_reports(reports)).repartition(
        "carpark_id", "date"
    )
    aggregated = partitioned.groupBy("carpark_id", "date", "date_time").agg(
        *lot_totals()
    )
    return bundles.pack(aggregated, ["carpark_id"])


def unpack_point_bundles(bundles_df: DataFrame) -> DataFrame:
    """Unpack and merge :func:`build_point_bundles` outputs into points, partitioned by carpark."""
    totals = [F.sum(name).alias(name) for name in ("free_lots", "capacity")]
    aggregated = (
        bundles.unpack(repartition_by_carpark(bundles_df))
        .groupBy("carpark_id", "date_time")
        .agg(*totals)
    )
    return _with_occupancy(aggregated)


def repartition_by_carpark(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition by ``carpark_id``, so that later per-carpark steps need no shuffle.

    If ``like`` is given, it determines the partition count, so the two can be co-partitioned.
    """
    num_partitions = estimate_task_count(
        df if like is None else like, _SERIES_TASK_BYTES
    )
    return df.repartition(num_partitions, "carpark_id")


def _with_occupancy(df: DataFrame) -> DataFrame:
    return df.withColumn("occupancy", occupancy(F.col("free_lots"), F.col("capacity")))


def time_ordered_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``date_time``."""
    return Window.partitionBy(*keys).orderBy("date_time")


def with_slot_number(series: DataFrame) -> DataFrame:
    """Add the ``slot_no`` column required by :func:`value_at_offset`."""
    return series.withColumn("slot_no", clock.period_number("date_time"))


def value_at_offset(column: Column | str, offset: timedelta) -> Column:
    """Return the carpark's value exactly ``offset`` away. Unlike ``lag``, a gap yields null."""
    slot_offset = offset // clock.SLOT
    window = (
        Window.partitionBy("carpark_id")
        .orderBy("slot_no")
        .rangeBetween(slot_offset, slot_offset)
    )
    return F.max(column).over(window)


def with_run_number(
    df: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add ``run``, numbered from 1 per series and incremented unless ``continues_run`` is true."""
    flagged = df.withColumn("run", F.when(continues_run, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("run", F.sum("run").over(cumulative_window))
