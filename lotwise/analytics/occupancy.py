"""How full carparks are, and when. Each function takes staged lot counter reports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators import series
from lotwise.operators.rows import get_latest_snapshot, top_n_per_group

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def fill_gaps(reports: DataFrame, longest_gap: timedelta = clock.HOUR) -> DataFrame:
    """Each carpark's occupancy series, with short outages bridged by straight lines."""
    in_order = series.time_ordered_window("carpark_id")
    ahead = series.with_slot_number(series.points(reports)).withColumns(
        {
            "gap": F.lead("slot_no").over(in_order) - F.col("slot_no"),
            "rise": F.lead("occupancy").over(in_order) - F.col("occupancy"),
        }
    )
    bridged = F.when(
        F.col("gap") <= longest_gap // clock.SLOT, F.col("gap") - 1
    ).otherwise(0)
    step = F.col("step")
    climbed = F.coalesce(F.col("rise") * step / F.col("gap"), F.lit(0.0))
    return ahead.withColumn("step", F.explode(F.sequence(F.lit(0), bridged))).select(
        "carpark_id",
        clock.period_start(F.col("slot_no") + step).alias("date_time"),
        (F.col("occupancy") + climbed).alias("occupancy"),
        (step > 0).alias("filled"),
    )


def compute_weekly_profile(reports: DataFrame) -> DataFrame:
    """Typical occupancy and the chance of being full, per carpark, weekday and hour.

    A group gains six points a week, so its exact percentile is cheap.
    """
    when = [
        clock.weekday("date_time").alias("weekday"),
        F.hour("date_time").alias("hour"),
    ]
    return (
        series.build_partitioned_series(reports)
        .groupBy("carpark_id", *when)
        .agg(
            F.count("*").alias("points"),
            F.avg("occupancy").alias("mean_occupancy"),
            F.percentile("occupancy", 0.9).alias("p90_occupancy"),
            F.avg((F.col("free_lots") == 0).cast("double")).alias("full_share"),
        )
    )


def build_occupancy_cube(reports: DataFrame) -> DataFrame:
    """Network occupancy by lot type, weekday and hour, with every subtotal.

    Reports are pooled per carpark first, so the cube multiplies the pooled rows only.
    """
    axes = ["lot_type", "weekday", "hour"]
    pooled = (
        series.filter_valid_reports(reports)
        .withColumns(
            {"weekday": clock.weekday("date_time"), "hour": F.hour("date_time")}
        )
        .groupBy(*axes, "carpark_id")
        .agg(F.count("*").alias("reports"), *series.lot_totals())
    )
    cube = pooled.cube(*axes).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("reports").alias("row_count"),
        F.count_distinct("carpark_id").alias("carparks"),
        series.aggregate_occupancy(),
    )
    return cube.select("level", *axes, "row_count", "carparks", "occupancy")


def rank_fullest_per_day(
    reports: DataFrame, register: DataFrame, places: int = 10, fewest_slots: int = 72
) -> DataFrame:
    """Each day's fullest carparks, among those that reported for half the day, with addresses."""
    days = (
        series.filter_car_reports(reports)
        .withColumn("slot_of_day", clock.slot_of_day("date_time"))
        .groupBy(F.to_date("date_time").alias("stat_date"), "carpark_id")
        .agg(
            series.occupancy(F.sum("lots_available"), F.sum("total_lots")).alias(
                "occupancy"
            ),
            series.count_distinct_slots_of_day().alias("slots"),
        )
        .filter(F.col("slots") >= fewest_slots)
    )
    fullest = top_n_per_group(
        days, ["stat_date"], [F.desc("occupancy"), "carpark_id"], places
    )
    addresses = (
        get_latest_snapshot(register)
        .groupBy("carpark_id")
        .agg(F.min("carpark_location").alias("carpark_location"))
    )
    return fullest.join(addresses, "carpark_id", "left").select(
        "stat_date", "place", "carpark_id", "carpark_location", "occupancy", "slots"
    )


def full_episodes(
    reports: DataFrame, longest_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """The stretches in which a carpark had no free car lot, and when a lot came free again."""
    in_order = series.time_ordered_window("carpark_id")
    time = F.col("date_time")
    is_full = F.col("free_lots") == 0
    following = F.lead(time).over(in_order)
    points = series.points(reports).withColumn(
        "next_time", F.when(following <= time + longest_gap, following)
    )
    continues = F.lag(is_full).over(in_order) & (
        time <= F.lag(time).over(in_order) + longest_gap
    )
    return (
        series.with_run_number(points, in_order, continues)
        .filter(is_full)
        .groupBy("carpark_id", "run")
        .agg(
            F.min(time).alias("start_time"),
            F.max(time).alias("end_time"),
            F.count("*").alias("points"),
            F.max_by("next_time", time).alias("freed_at"),
        )
        .drop("run")
    )


def daily_turnover(reports: DataFrame) -> DataFrame:
    """Arrivals and departures per carpark and day, from changes between successive slots.

    A step in which the capacity changes says nothing about cars, and is left out.
    """
    in_order = series.time_ordered_window("carpark_id")
    comparable = (
        F.lag("date_time").over(in_order) + clock.SLOT == F.col("date_time")
    ) & (F.lag("capacity").over(in_order) == F.col("capacity"))
    change = F.col("change")
    steps = series.points(reports).withColumn(
        "change",
        F.when(comparable, F.col("free_lots") - F.lag("free_lots").over(in_order)),
    )
    # One number orders steps by change and then by time, which keeps this a hash aggregation.
    rush = F.when(
        change < 0, change * clock.SLOTS_PER_DAY + clock.slot_of_day("date_time")
    )
    return (
        steps.filter(change.isNotNull())
        .groupBy("carpark_id", F.to_date("date_time").alias("stat_date"))
        .agg(
            F.count("*").alias("step_count"),
            F.sum(F.greatest(-change, F.lit(0))).alias("arrivals"),
            F.sum(F.greatest(change, F.lit(0))).alias("departures"),
            F.min_by("date_time", rush).alias("busiest_time"),
        )
    )


def build_lagged_pairs(reports: DataFrame, lags: Sequence[timedelta]) -> DataFrame:
    """Each point's occupancy beside the ``earlier`` one exactly ``lag_minutes`` before it."""
    earlier = [
        F.struct(
            F.lit(lag // timedelta(minutes=1)).alias("lag_minutes"),
            series.value_at_offset("occupancy", -lag).alias("earlier"),
        )
        for lag in lags
    ]
    return (
        series.with_slot_number(series.build_partitioned_series(reports))
        .withColumn("lags", F.array(*earlier))
        .select("carpark_id", "occupancy", F.inline("lags"))
        .filter(F.col("earlier").isNotNull())
    )


def compute_autocorrelation(
    reports: DataFrame,
    lags: Sequence[timedelta] = (clock.SLOT, clock.HOUR, clock.DAY, clock.WEEK),
    fewest_pairs: int = 30,
) -> DataFrame:
    """How well a carpark's occupancy correlates with its own some time before."""
    varies = (F.min("earlier") < F.max("earlier")) & (
        F.min("occupancy") < F.max("occupancy")
    )
    # `corr` would raise a division error for a constant series.
    pearson = F.try_divide(
        F.covar_pop("earlier", "occupancy"),
        F.stddev_pop("earlier") * F.stddev_pop("occupancy"),
    )
    return (
        build_lagged_pairs(reports, lags)
        .groupBy("carpark_id", "lag_minutes")
        .agg(
            F.count("*").alias("pairs"),
            F.when(varies & (F.count("*") >= fewest_pairs), pearson).alias(
                "correlation"
            ),
        )
    )


def flag_anomalies(
    reports: DataFrame,
    threshold: float = 3.5,
    least_spread: float = 0.02,
    fewest_peers: int = 12,
) -> DataFrame:
    """Every point, flagged if it lies far from the median of its carpark, hour and kind of day.

    A point has at most six peers a day, so exact medians are cheap. Both share one shuffle.
    """
    peers = Window.partitionBy("carpark_id", "hour", "weekend")
    deviation = F.abs(F.col("occupancy") - F.col("typical"))
    spread = F.greatest(
        _MAD_TO_STDDEV * F.median(deviation).over(peers), F.lit(least_spread)
    )
    unusual = F.round(deviation / F.col("spread"), 6) > threshold
    return (
        series.build_partitioned_series(reports)
        .withColumns(
            {"hour": F.hour("date_time"), "weekend": clock.is_weekend("date_time")}
        )
        .withColumns(
            {
                "typical": F.median("occupancy").over(peers),
                "peers": F.count("*").over(peers),
            }
        )
        .withColumn("spread", spread)
        .withColumn("anomalous", (F.col("peers") >= fewest_peers) & unusual)
        .select(
            "carpark_id", "date_time", "occupancy", "typical", "spread", "anomalous"
        )
    )
