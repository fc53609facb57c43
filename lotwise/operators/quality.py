"""Data quality checks.

Each check returns a report with one row per result, so a single run shows every failure. Use
:func:`enforce` to raise an error when a report contains failures.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.rows import scalar_aggregate, union_all, union_labelled
from lotwise.warehouse import star

_MAX_EXAMPLES = 5


class QualityError(ValueError):
    """Raised when a data quality check fails."""


def enforce(
    report: DataFrame, check_name: str, passed: Column | str = "passed"
) -> DataFrame:
    """Return ``report``, or raise :class:`QualityError` with a sample of the failing rows."""
    condition = F.col(passed) if isinstance(passed, str) else passed
    failures = report.filter(~condition.eqNullSafe(True)).take(_MAX_EXAMPLES)
    if failures:
        examples = "; ".join(str(failure.asDict()) for failure in failures)
        raise QualityError(f"{check_name} failed, for example: {examples}")
    return report


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Return ``df``, or raise :class:`QualityError` if it is empty."""
    if df.isEmpty():
        raise QualityError(f"{name} has no rows")
    return df


def reconcile_loads(staged: DataFrame) -> DataFrame:
    """Compare each load's row count with the fact table's count for that slot as of the load.

    A load is identified by ``slot`` and ``loaded_at``. Reruns fail the check because they duplicate
    the slot in the fact table. Readings whose timestamp differs from their slot fail because the
    fact table stores them under that timestamp.
    """
    counts = staged.groupBy("slot", "date_time", "loaded_at").count()
    # Unpivot each count into two rows: one keyed by slot and one by reading timestamp.
    unpivoted = counts.selectExpr(
        "loaded_at",
        "stack(2, slot, count, 0L, date_time, 0L, count) AS (slot, staged_rows, added_rows)",
    )
    load_counts = unpivoted.groupBy("slot", "loaded_at").agg(
        F.sum("staged_rows").alias("staged_rows"),
        F.sum("added_rows").alias("added_rows"),
    )
    running_count = F.sum("added_rows").over(
        Window.partitionBy("slot").orderBy("loaded_at")
    )
    return (
        load_counts.select(
            "slot", "loaded_at", "staged_rows", running_count.alias("fact_rows")
        )
        .filter(F.col("staged_rows") > 0)
        .withColumn("passed", F.col("staged_rows") == F.col("fact_rows"))
    )


def reconcile_slots(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each slot's staged row count with the stored counts by slot and by timestamp.

    ``complete`` means every staged row was stored once. ``passed`` means the fact table has the
    same number of rows at the slot's timestamp, so it also fails for readings that lag their slot.
    """
    staged_counts = staged.groupBy("slot").agg(F.count("*").alias("staged_rows"))
    unpivoted = (
        stored.groupBy("slot", "date_time")
        .count()
        .selectExpr(
            "stack(2, slot, count, 0L, date_time, 0L, count) AS (slot, stored, timed)"
        )
    )
    stored_counts = unpivoted.groupBy("slot").agg(
        F.sum("stored").alias("stored_rows"), F.sum("timed").alias("fact_rows")
    )
    report = staged_counts.join(stored_counts, "slot", "left").fillna(0)
    return report.withColumns(
        {
            "complete": F.col("staged_rows") == F.col("stored_rows"),
            "passed": F.col("staged_rows") == F.col("fact_rows"),
        }
    )


def reconcile_dimension(
    staged: DataFrame, dimension: DataFrame, key: str, distinct: bool
) -> DataFrame:
    """Compare each slot's staged key count with the dimension's (optionally ``distinct``) count."""
    count_func = F.count_distinct if distinct else F.count
    staged_counts = staged.groupBy("slot").agg(F.count(key).alias("staged_count"))
    dimension_counts = dimension.groupBy("slot").agg(
        count_func(key).alias("dimension_count")
    )
    report = staged_counts.join(dimension_counts, "slot", "left").fillna(0)
    return report.withColumn(
        "passed", F.col("staged_count") == F.col("dimension_count")
    )


def reconcile_snapshots(snapshots: Mapping[star.Dimension, DataFrame]) -> DataFrame:
    """Reconcile each dimension for every slot in which any dimension has a snapshot.

    A dimension has the same ids as its snapshot, so the check runs without building it.
    """
    slots = union_all(df.select("slot") for df in snapshots.values()).distinct()
    checks = {
        dimension.spec.name: reconcile_dimension(
            df.unionByName(slots, allowMissingColumns=True),
            df,
            dimension.key,
            dimension.repeats_key,
        )
        for dimension, df in snapshots.items()
    }
    return union_labelled("dimension", checks)


def find_key_violations(
    df: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Find null and duplicate primary keys, counting each row ``weight`` times if given."""
    row_count = F.count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(key).agg(row_count.alias("row_count"))
    violation = F.when(F.col(key).isNull(), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    report = counts.select(
        F.col(key).cast("string").alias("key_value"),
        violation.alias("problem"),
        "row_count",
    )
    return report.filter(F.col("problem").isNotNull())


def find_carpark_key_violations(register: DataFrame, reports: DataFrame) -> DataFrame:
    """Find key violations in the carpark dimension without materialising its join fan-out."""
    record_counts = register.groupBy("carpark_id").agg(F.count("*").alias("records"))
    match_counts = reports.groupBy("carpark_id").agg(F.count("*").alias("matches"))
    weight = F.col("records") * F.coalesce("matches", F.lit(1))
    return find_key_violations(
        record_counts.join(match_counts, "carpark_id", "left"), "carpark_id", weight
    )


def find_orphan_keys(fact: DataFrame, snapshots: DataFrame, key: str) -> DataFrame:
    """Find foreign keys in a fact table that are missing from the latest dimension snapshot."""
    fact_keys = (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
        )
    )
    dimension_keys = snapshots.groupBy(key).agg(F.max("slot").alias("last_listed"))
    ever_listed = F.col("last_listed").isNotNull()
    return (
        fact_keys.join(dimension_keys, key, "left")
        .filter(
            ~ever_listed
            | (F.col("last_listed") < scalar_aggregate(snapshots, F.max("slot")))
        )
        .withColumn("listed_before", ever_listed)
        .withColumnRenamed(key, "orphan_id")
        .drop("last_listed")
    )
