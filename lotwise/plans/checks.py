"""Row count checks for a run. When enforced, failures withhold slots from the daily table."""

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.quality import enforce
from lotwise.operators.rows import (
    collect_distinct_slots,
    scalar_aggregate,
    union_labelled,
)
from lotwise.plans import facts
from lotwise.plans.dimensions import refresh_report_spec
from lotwise.runtime import checkpoint
from lotwise.warehouse import Partition, TableSpec, Warehouse, columns, star

# The table has only 432 rows a day, so it is partitioned by month.
SLOT_CHECKS = TableSpec(
    "reports/slot_checks",
    columns(
        "feed string, slot timestamp_ntz, staged_rows bigint, fact_rows bigint, passed boolean, "
        "published boolean"
    ),
    Partition("slot_month", "date", "trunc(CAST(slot AS date), 'month')"),
)


def record_checks(
    warehouse: Warehouse, slots: Collection[datetime], enforcing: bool = False
) -> set[datetime]:
    """Check the loaded ``slots`` in the three fact tables, and record which may be published.

    Unless ``enforcing``, all of them may. Otherwise every slot from the first failure onwards is
    withheld, even if that failure was in an earlier run, until a rerun fixes it. Returns the slots
    whose results were written.
    """
    table, slots, published = warehouse.table(SLOT_CHECKS), set(slots), F.lit(True)
    if not slots:
        return slots
    checks = _compute_count_checks(warehouse, slots)
    if enforcing:
        unpublished = table.rows().filter(
            ~F.col("published") & ~clock.is_any_of("slot", slots)
        )
        checks = checkpoint(checks.unionByName(unpublished.drop("published")))
        slots = collect_distinct_slots(checks)
        first_failure = scalar_aggregate(checks.filter(~F.col("passed")), F.min("slot"))
        published = F.coalesce(F.col("slot") < first_failure, published)

    def upsert_checks(existing: DataFrame) -> DataFrame:
        unchanged = existing.filter(~clock.is_any_of("slot", slots)).select(
            *SLOT_CHECKS.columns
        )
        return unchanged.unionByName(checks.withColumn("published", published))

    table.rewrite(upsert_checks, _month_starts(slot.date() for slot in slots))
    return slots


def filter_published(
    warehouse: Warehouse, df: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Drop availability rows in unpublished slots. If given, ``dates`` must cover all the rows."""
    checks = warehouse.table(SLOT_CHECKS).read(
        None if dates is None else _month_starts(dates)
    )
    unpublished_slots = collect_distinct_slots(checks.filter(~F.col("published")))
    return df.filter(~clock.is_any_of("date_time", unpublished_slots))


def enforce_checks(warehouse: Warehouse) -> None:
    """Raise ``QualityError`` if a failed check is withholding slots or a dimension check failed."""
    unpublished = warehouse.table(SLOT_CHECKS).rows().filter(~F.col("published"))
    enforce(unpublished.orderBy("slot", "feed"), "the count check of the facts")
    for dimension in star.DIMENSIONS:
        latest = (
            warehouse.table(refresh_report_spec(dimension))
            .rows()
            .orderBy(F.desc("slot"))
            .limit(1)
        )
        enforce(latest, f"the count check of {dimension.spec.name}")


def _month_starts(dates: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in dates}


def _compute_count_checks(warehouse: Warehouse, slots: set[datetime]) -> DataFrame:
    """Reconcile row counts for each feed and slot.

    Compares the rows loaded from a slot with the rows whose event time is that slot and that
    arrived no later than it.
    """
    dates = {slot.date() for slot in slots}
    facts_by_feed = {
        fact.feed: facts.read_slot_partitions(warehouse, fact, dates).select(
            "slot", "date_time"
        )
        for fact in star.FACTS
    }
    counts = (
        union_labelled("feed", facts_by_feed)
        .groupBy("feed", "slot", "date_time")
        .count()
    )
    unpivoted = counts.selectExpr(
        "feed",
        "stack(2, slot, count, 0L, date_time, 0L, if(slot <= date_time, count, 0L)) "
        "AS (slot, staged_rows, fact_rows)",
    )
    # Add zero counts so that feeds with no rows are checked too.
    slot_keys = F.explode(
        F.split(F.lit(",".join(map(clock.format_slot_key, slots))), ",")
    )
    expected_slots = warehouse.spark.range(0, 1, 1, 1).select(slot_keys.alias("key"))
    feed = F.explode(F.lit(list(facts_by_feed)))
    zero = F.lit(0)
    zero_counts = expected_slots.select(feed, clock.slot_from_key("key"), zero, zero)
    return (
        unpivoted.filter(clock.is_any_of("slot", slots))
        .union(zero_counts)
        .groupBy("feed", "slot")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.sum("fact_rows").alias("fact_rows"),
        )
        .withColumn("passed", F.col("staged_rows") == F.col("fact_rows"))
    )
