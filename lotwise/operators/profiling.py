"""Table profiling with exact counts, moments and quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.rows import union_labelled
from lotwise.runtime import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Compute exact row, non-null and distinct counts for every column in a single scan."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    column_stats = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    return column_stats.withColumn("has_rows", F.col("row_count") > 0)


def compute_sorted_value_counts(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``count`` and ``extra_aggs`` per group and ``value``, in ascending range partitions.

    Spark resamples the range boundaries on every run, so the result is checkpointed to keep the
    partition ids in ``stretch`` stable.
    """
    value_counts = df.groupBy(*keys, "value").agg(
        F.count("*").alias("count"), *extra_aggs
    )
    partitioned = value_counts.repartitionByRange(*keys, "value")
    return checkpoint(partitioned.withColumn("stretch", F.spark_partition_id()))


def compute_quantiles(
    value_counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group.

    ``value_counts`` is the output of :func:`compute_sorted_value_counts`. Spark's ``percentile``
    holds all of a group's distinct values in one task. Here each range partition ranks its own
    values, offset by the number of values in the preceding partitions.
    """
    value_counts = value_counts.filter(F.col("value").isNotNull())
    group_window = Window.partitionBy(*keys)
    partition_sizes = value_counts.groupBy(*keys, "stretch").agg(
        F.sum("count").alias("size")
    )
    offsets = partition_sizes.select(
        *keys,
        "stretch",
        (F.sum("size").over(group_window.orderBy("stretch")) - F.col("size")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("total"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "stretch").orderBy("value")
    )
    ranked = value_counts.join(offsets, [*keys, "stretch"]).withColumn(
        "up_to", F.col("offset") + running_count
    )

    def quantile(probability: float) -> Column:
        position = (F.col("total") - 1) * probability
        low, high = (
            F.min(F.when(F.col("up_to") > rank, F.col("value")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return low + (high - low) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in probabilities.items())
    )


def describe(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per measure.

    ``measures`` maps each column name to the DataFrame containing it. Each column is scanned once.
    """
    value_dfs = {
        name: df.select(F.col(name).cast("double").alias("value")).dropna()
        for name, df in measures.items()
    }
    value_counts = compute_sorted_value_counts(
        union_labelled("measure", value_dfs), ["measure"]
    )
    value, count = F.col("value"), F.col("count")
    means = value_counts.groupBy("measure").agg(
        (F.sum(value * count) / F.sum(count)).alias("mean_value")
    )
    sum_of_squares = F.sum(count * (value - F.col("mean_value")) ** 2)
    # The means are safe to broadcast: there is only one row per measure.
    moments = (
        value_counts.join(F.broadcast(means), "measure")
        .groupBy("measure", "mean_value")
        .agg(
            F.sum(count).alias("value_count"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)).alias("std_dev"),
        )
    )
    probabilities = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    measure_names = value_counts.sparkSession.range(1).select(
        F.explode(F.lit(list(measures))).alias("measure")
    )
    return (
        measure_names.join(moments, "measure", "left")
        .join(
            compute_quantiles(value_counts, ["measure"], probabilities),
            "measure",
            "left",
        )
        .fillna(0, ["value_count"])
        .select("measure", "value_count", "mean_value", "std_dev", *probabilities)
    )
