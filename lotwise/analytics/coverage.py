"""Data coverage of scheduled slots and distinct counts of reporting carparks."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.rows import union_labelled
from lotwise.runtime import checkpoint

# 2^14 HyperLogLog registers give a 0.8% standard error and use at most 16 kB per sketch.
_SKETCH_BITS = 14


def missing_slot_ranges(
    loads: Mapping[str, DataFrame], start: datetime = clock.HISTORY_START
) -> DataFrame:
    """Find missing slot ranges per fact table, from ``start`` to the latest ``slot`` in any table.

    Gaps are derived from the distinct loaded slots (at most 144 per day) without generating the
    full schedule.
    """
    slots = {fact: df.select("slot") for fact, df in loads.items()}
    scheduled = union_labelled("fact", slots).filter(
        F.col("slot") >= clock.timestamp_lit(start)
    )
    loaded = checkpoint(scheduled.distinct())
    # Add a sentinel slot just outside each end of the schedule to detect leading and trailing gaps.
    bounds = F.array(
        clock.timestamp_lit(start - clock.SLOT), F.max("slot") + clock.SLOT
    )
    sentinels = (
        loaded.agg(bounds.alias("posts"))
        .select(F.explode("posts").alias("slot"))
        .dropna()
        .withColumn("fact", F.explode(F.lit(list(loads))))
    )
    previous_slot = F.lag("slot").over(Window.partitionBy("fact").orderBy("slot"))
    gaps = loaded.unionByName(sentinels).withColumn("previous", previous_slot)
    return gaps.select(
        "fact",
        (F.col("previous") + clock.SLOT).alias("first_slot"),
        (F.col("slot") - clock.SLOT).alias("last_slot"),
        (clock.period_number("slot") - clock.period_number("previous") - 1).alias(
            "missing_slots"
        ),
    ).filter(F.col("missing_slots") > 0)


def compute_daily_slot_coverage(
    facts: Mapping[str, DataFrame], start: datetime, end: datetime
) -> DataFrame:
    """Count expected slots, loaded slots and rows per feed and date, ``start`` through ``end``."""
    slots = {feed: df.select("slot") for feed, df in facts.items()}
    in_range = union_labelled("feed", slots).filter(
        clock.is_between("slot", start, end)
    )
    row_counts = in_range.groupBy("feed", "slot").count()
    slot_offsets = row_counts.sparkSession.range(
        max((end - start) // clock.SLOT + 1, 0)
    )
    expected_slots = slot_offsets.select(
        F.explode(F.lit(list(facts))).alias("feed"),
        (clock.timestamp_lit(start) + F.lit(clock.SLOT) * F.col("id")).alias("slot"),
    )
    return (
        expected_slots.join(row_counts, ["feed", "slot"], "left")
        .groupBy("feed", F.to_date("slot").alias("slot_date"))
        .agg(
            F.count("*").alias("due_slots"),
            F.count("count").alias("loaded_slots"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("fact_rows"),
        )
    )


def build_daily_sketches(reports: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the distinct carparks and reports for each day."""
    report_hash = F.xxhash64("carpark_id", "date_time")
    return (
        reports.filter(F.col("carpark_id").isNotNull())
        .groupBy(F.to_date("date_time").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("carpark_id"), _SKETCH_BITS).alias("carparks"),
            F.hll_sketch_agg(report_hash, _SKETCH_BITS).alias("reports"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_daily_sketches` into daily, monthly and overall estimates."""
    totals = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("carparks")).alias("carparks"),
        F.hll_sketch_estimate(F.hll_union_agg("reports")).alias("reports"),
    ]
    grains = {
        "day": sketches.groupBy(F.col("day").alias("period_start")).agg(*totals),
        "month": sketches.groupBy(F.trunc("day", "month").alias("period_start")).agg(
            *totals
        ),
        "all": sketches.agg(F.lit(None).cast("date").alias("period_start"), *totals),
    }
    return union_labelled("grain", grains)
