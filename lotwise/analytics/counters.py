"""Data quality reports for lot counters. Each function takes staged lot counter reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators import series

COUNTER_KEY = ["carpark_id", "lot_type"]


def compute_daily_quality(
    reports: DataFrame, late_after: timedelta = clock.HOUR
) -> DataFrame:
    """Count invalid, incomplete, late and duplicate reports per day and carpark."""
    available = F.col("lots_available")
    capacity = F.col("total_lots")
    checks = {
        "row_count": F.lit(True),
        "missing_rows": available.isNull() | capacity.isNull(),
        "negative_rows": available < 0,
        "over_capacity_rows": available > capacity,
        "no_capacity_rows": capacity <= 0,
        "late_rows": F.col("loaded_at") > F.col("date_time") + late_after,
    }
    per_counter = (
        reports.withColumn("slot_of_day", clock.slot_of_day("date_time"))
        .groupBy(F.to_date("date_time").alias("stat_date"), *COUNTER_KEY)
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
            (F.count("*") - series.count_distinct_slots_of_day()).alias("surplus_rows"),
        )
    )
    totals = [F.sum(name).alias(name) for name in (*checks, "surplus_rows")]
    return per_counter.groupBy("stat_date", "carpark_id").agg(*totals)


def find_stuck_counters(
    reports: DataFrame,
    min_duration: timedelta = timedelta(hours=6),
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find long runs of a constant counter value, excluding zero, which means no free lots."""
    time = F.col("date_time")
    value = F.col("lots_available")
    readings = (
        reports.dropna(subset=[*COUNTER_KEY, "lots_available"])
        .groupBy(*COUNTER_KEY, "date_time")
        .agg(F.max(value).alias("lots_available"))
    )
    window = series.time_ordered_window(*COUNTER_KEY)
    within_gap = time <= F.lag(time).over(window) + max_gap
    return (
        series.with_run_number(
            readings, window, within_gap & (F.lag(value).over(window) == value)
        )
        .filter(value != 0)
        .groupBy(*COUNTER_KEY, "run", "lots_available")
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.count("*").alias("slots"),
        )
        .filter(F.col("last_time") >= F.col("first_time") + min_duration)
        .select(*COUNTER_KEY, "first_time", "last_time", "lots_available", "slots")
    )


def capacity_changes(reports: DataFrame) -> DataFrame:
    """Find each counter's capacity changes, skipping timestamps with conflicting values."""
    consistent_capacities = (
        reports.dropna(subset=[*COUNTER_KEY, "total_lots"])
        .groupBy(*COUNTER_KEY, "date_time")
        .agg(
            F.min("total_lots").alias("lowest"),
            F.max("total_lots").alias("new_total_lots"),
        )
        .filter(F.col("lowest") == F.col("new_total_lots"))
    )
    window = series.time_ordered_window(*COUNTER_KEY)
    return consistent_capacities.select(
        *COUNTER_KEY,
        "date_time",
        F.lag("date_time").over(window).alias("previous_time"),
        F.lag("new_total_lots").over(window).alias("old_total_lots"),
        "new_total_lots",
    ).filter(F.col("old_total_lots") != F.col("new_total_lots"))


def estimate_free_lot_quantiles(
    reports: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of free lots per counter using mergeable, bounded-size sketches."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    sketch = F.percentile_approx(
        "lots_available", list(quantiles.values()), int(1 / rank_error)
    )
    counter_stats = (
        reports.filter(F.col("lots_available").isNotNull())
        .groupBy(*COUNTER_KEY)
        .agg(F.count("*").alias("value_count"), sketch.alias("quantiles"))
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return counter_stats.select(*COUNTER_KEY, "value_count", *quantile_cols)
