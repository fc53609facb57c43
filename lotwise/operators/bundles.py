"""Pack time series into bundles: one row per series and ``date``, with an array per measure.

Shuffling a reading as its own row costs about 20 bytes, mostly for the key and timestamp, compared
with about 5 in a bundle. Aggregate each series to one row per timestamp before packing, so that
bundle size is bounded by the number of timestamps in a day.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock

# Array column holding a bundle's times as microseconds since midnight, in ascending order.
TIMES = "times"


def with_bundle_date(df: DataFrame) -> DataFrame:
    """Add a ``date`` column, derived from ``date_time``, that assigns each row to a bundle."""
    return df.withColumn("date", F.to_date("date_time"))


def pack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bundle :func:`with_bundle_date` output by ``keys``, treating other columns as measures."""
    measures = [name for name in df.columns if name not in (*keys, "date", "date_time")]
    entries = F.sort_array(
        F.collect_list(F.struct(_time_of_day().alias(TIMES), *measures))
    )
    packed = df.groupBy(*keys, "date").agg(entries.alias("entries"))
    return packed.select(
        *keys, "date", *(f"entries.{name}" for name in (TIMES, *measures))
    )


def unpack(bundles: DataFrame) -> DataFrame:
    """Explode bundles back into one row per reading."""
    exploded = bundles.select("*", F.posexplode(TIMES).alias("entry", "time_of_day"))
    unpacked = _extract_entry(exploded, F.col("entry")).withColumn(
        "date_time", moment(F.col("time_of_day"))
    )
    return unpacked.drop("entry", "time_of_day")


def extract_measures_at_time(joined: DataFrame) -> DataFrame:
    """Look up the measures at each row's ``date_time`` in its joined bundle, or null if absent."""
    return _extract_entry(
        joined, (F.array_position(TIMES, _time_of_day()) - 1).cast("int")
    )


def moment(time_of_day: Column) -> Column:
    """Convert microseconds since midnight on the bundle's ``date`` to a wall-clock timestamp."""
    return _midnight() + F.lit(timedelta.resolution) * time_of_day


def _extract_entry(bundles: DataFrame, index: Column) -> DataFrame:
    array_cols = [
        name
        for name, dtype in bundles.dtypes
        if dtype.startswith("array") and name != TIMES
    ]
    return bundles.withColumns({name: F.get(name, index) for name in array_cols}).drop(
        TIMES
    )


def _midnight() -> Column:
    return F.col("date").cast("timestamp_ntz")


def _time_of_day() -> Column:
    return clock.to_microseconds("date_time") - clock.to_microseconds(_midnight())
