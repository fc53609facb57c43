"""Daily maximum, minimum and average aggregations over fact tables.

The time dimension has one row per availability report, so a slot with *n* reports has *n* duplicate
rows, and joining a fact table to it directly would produce *n* squared rows per slot. This fan-out
only weights each fact by its number of matches, so the time dimension is pre-aggregated and the
count is used as a weight (Yan and Larson, "Eager Aggregation and Lazy Aggregation", VLDB 1995).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lotwise.functions import clock
from lotwise.operators.joins import lookup_join


def with_calendar(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add ``month`` and ``day`` from the time dimension, and the match count as ``time_rows``."""
    time_counts = time_dim.groupBy("date_time", "month", "day").agg(
        F.count("*").alias("time_rows")
    )
    return lookup_join(fact, time_counts, ["date_time"]).fillna(0, ["time_rows"])


def weighted_totals(df: DataFrame, measure: str, key: str, weight: Column) -> DataFrame:
    """Compute the max, min, weighted ``total`` and summed ``weights`` by month, day and ``key``."""
    value = F.col(measure)
    weight = F.when(value.isNotNull(), weight)
    # Sum integers as decimals, since a hot key weighted by a large slot can overflow 64 bits.
    sum_type = "decimal(28, 0)" if _is_integral(df, measure) else "double"
    return df.groupBy("month", "day", key).agg(
        F.max(value).alias(f"max_{measure}"),
        F.min(value).alias(f"min_{measure}"),
        F.sum((value * weight).cast(sum_type)).alias("total"),
        F.sum(weight.cast(sum_type)).alias("weights"),
    )


def weighted_average(whole: bool) -> Column:
    """Compute the average from :func:`weighted_totals`, truncating toward zero if ``whole``."""
    return F.expr("total div weights" if whole else "total / weights")


def compute_weighted_daily_stats(
    fact: DataFrame, time_dim: DataFrame, measure: str, key: str
) -> DataFrame:
    """Aggregate ``measure`` by month, day and ``key``, weighted as if left-joined to ``time_dim``.

    The same day in different years forms one group. Unmatched facts get weight 1 and a null month
    and day. The average of an integer measure is truncated to an integer.
    """
    enriched = with_calendar(fact.select("date_time", key, measure), time_dim)
    totals = weighted_totals(enriched, measure, key, F.greatest("time_rows", F.lit(1)))
    average = weighted_average(_is_integral(fact, measure))
    return totals.withColumn(f"average_{measure}", average).drop("total", "weights")


def _is_integral(df: DataFrame, measure: str) -> bool:
    return isinstance(df.schema[measure].dataType, IntegralType)


def compute_unweighted_daily_stats(
    fact: DataFrame, measure: str, key: str
) -> DataFrame:
    """Compute the max, min and exact, unweighted mean of ``measure`` by date and ``key``."""
    agg_funcs = {
        f"max_{measure}": F.max,
        f"min_{measure}": F.min,
        f"average_{measure}": F.avg,
    }
    daily_stats = fact.groupBy(F.to_date("date_time").alias("date"), key).agg(
        *(agg_func(measure).alias(name) for name, agg_func in agg_funcs.items())
    )
    parts = clock.calendar_parts("date")
    date_parts = [parts[name].alias(name) for name in ("year", "month", "day")]
    return daily_stats.select(*date_parts, key, *agg_funcs)
