"""Helpers for selecting and combining DataFrame rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.runtime import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that names each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a very large group costs no more
    than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``columns``."""
    return [F.asc_nulls_last(name) for name in columns]


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ``slot``."""
    return snapshots.filter(F.col("slot") == scalar_aggregate(snapshots, F.max("slot")))


def get_time_range(
    df: DataFrame, column: str = "date_time"
) -> tuple[datetime, datetime] | None:
    """Return the earliest and latest timestamps in ``column``, or ``None`` if there are none."""
    earliest, latest = df.agg(F.min(column), F.max(column)).first()
    return None if earliest is None else (earliest, latest)


def collect_distinct_slots(df: DataFrame, column: str = "slot") -> set[datetime]:
    """Collect the distinct slots to the driver (at most 144 per day, regardless of data volume)."""
    return {slot for (slot,) in df.select(column).distinct().collect()}


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), in chunks spread across tasks."""
    chunks = F.sequence(count_col, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    chunk_size = F.least(count_col, F.lit(_COPIES_PER_CHUNK))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunked = df.withColumn(count_col, F.explode(chunks)).repartition(
        num_partitions, *df.columns
    )
    return chunked.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), chunk_size))
    ).drop(count_col)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, independent of storage order."""
    return df.orderBy(asc_nulls_last(*df.columns)).limit(n)
