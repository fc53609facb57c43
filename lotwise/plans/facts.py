"""Load the three fact tables and the time dimension."""

import math
from collections.abc import Collection, Iterator, Mapping
from datetime import date, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.dimensions import build_time_dimension
from lotwise.operators.quality import reconcile_slots
from lotwise.operators.rows import collect_distinct_slots, union_labelled
from lotwise.plans.incremental import sync_slots
from lotwise.plans.landing import land_accepted, stage_landed
from lotwise.runtime import run_concurrently
from lotwise.sources import datasets
from lotwise.warehouse import TableSpec, Warehouse, columns, star

_SORTED_ROWS_PER_TASK = 1_000_000


def load_report_spec(fact: star.Fact) -> TableSpec:
    """Return the spec of a fact's count report: one row per slot, written last in its load."""
    schema = columns(
        "slot timestamp_ntz, staged_rows bigint, stored_rows bigint, fact_rows bigint, "
        "complete boolean, passed boolean"
    )
    return TableSpec(f"reports/{fact.name}", schema, star.BY_SLOT_DATE)


def _stray_dates(fact: star.Fact) -> TableSpec:
    """Return the spec of the table tracking date partitions a slot wrote to besides its own."""
    schema = columns("slot timestamp_ntz, filed_under date")
    return TableSpec(f"state/{fact.name}_stray_dates", schema, star.BY_SLOT_DATE)


def load_fact(
    warehouse: Warehouse, target: str, staged: DataFrame, append: bool = True
) -> None:
    """Append staged rows to the fact table named ``target``, or overwrite it with them.

    Large loads are range-partitioned by time and entity. Rebalancing cannot split one scan task's
    output for a date, so its sorts would be as large as the input splits.
    """
    table = warehouse.table(star.get_fact(target).spec)
    num_tasks = math.ceil(staged.count() / _SORTED_ROWS_PER_TASK)
    num_ranges = (
        num_tasks
        if num_tasks > warehouse.spark.sparkContext.defaultParallelism
        else None
    )
    if append:
        table.append(staged, num_ranges)
    else:
        table.replace(staged, num_ranges)


def ingest_feed(
    responses: DataFrame,
    warehouse: Warehouse,
    fact: star.Fact,
    keep_history: bool = False,
) -> list[datetime]:
    """Land, stage and load a fact's feed from raw responses, and return the loaded slots."""
    dataset = datasets.BY_FACT[fact]
    slots = sorted(land_accepted(responses, warehouse, dataset, keep_history))
    store_slots(warehouse, fact, stage_landed(warehouse, dataset, slots), slots)
    return slots


def store_slots(
    warehouse: Warehouse,
    fact: star.Fact,
    staged: DataFrame,
    slots: Collection[datetime],
) -> None:
    """Append the staged rows of ``slots`` to a fact table, and record the row counts.

    The load is idempotent: rows written by an earlier or interrupted run are accounted for, so
    reloading a slot never duplicates it. Availability also populates the time dimension.
    """
    table = warehouse.table(fact.spec)
    report = warehouse.table(load_report_spec(fact))
    dates = {slot.date() for slot in slots}
    report.delete(clock.is_any_of("slot", slots), dates)

    if fact == star.AVAILABILITY:
        time_table = warehouse.table(star.TIME)
        run_concurrently(
            warehouse.spark,
            partial(sync_slots, table, staged, slots, dates),
            partial(
                sync_slots,
                time_table,
                build_time_dimension(staged),
                slots,
                dates,
                "date_time",
            ),
        )
    else:
        dates |= _record_spillover_dates(warehouse, fact, staged, dates)
        sync_slots(table, staged, slots, dates)
    report.append(reconcile_slots(staged, table.read(dates)))


def loaded_slots(
    warehouse: Warehouse, fact: star.Fact, start: datetime, end: datetime
) -> set[datetime]:
    """Return the slots in a range that have a load report and still match its row count."""
    report = warehouse.table(load_report_spec(fact))
    in_range = clock.is_between("slot", start, end)
    if not report.exists():
        return set()
    dates = clock.dates_between(start, end)
    actual_counts = (
        read_slot_partitions(warehouse, fact, dates)
        .filter(in_range)
        .groupBy("slot")
        .count()
    )
    reported_counts = report.read(dates).filter(in_range).select("slot", "staged_rows")
    return collect_distinct_slots(reported_counts.intersect(actual_counts))


def read_slot_partitions(
    warehouse: Warehouse, fact: star.Fact, dates: set[date]
) -> DataFrame:
    """Read only the fact partitions that can contain rows from slots on ``dates``."""
    return warehouse.table(fact.spec).read(
        dates | _read_spillover_dates(warehouse, fact, dates)
    )


def replace_fact(warehouse: Warehouse, fact: star.Fact, staged: DataFrame) -> None:
    """Overwrite a fact table and its count report, plus the time dimension for availability."""
    table = warehouse.table(fact.spec)
    if fact == star.AVAILABILITY:
        replace_auxiliary = partial(
            warehouse.table(star.TIME).replace, build_time_dimension(staged)
        )
    else:
        replace_auxiliary = partial(
            warehouse.table(_stray_dates(fact)).replace, _find_spillover_dates(staged)
        )
    run_concurrently(warehouse.spark, partial(table.replace, staged), replace_auxiliary)
    warehouse.table(load_report_spec(fact)).replace(
        reconcile_slots(staged, table.read())
    )


def to_measure_schema(df: DataFrame, fact: star.Fact, *extra_cols: str) -> DataFrame:
    """Project fact rows to the common schema: ``date_time``, ``entity_id`` and ``measure``."""
    return df.select(
        *extra_cols,
        "date_time",
        F.col(fact.entity).alias("entity_id"),
        F.col(fact.measure).cast("double").alias("measure"),
    )


def get_rows_at_slot(facts: Mapping[star.Fact, DataFrame], slot: datetime) -> DataFrame:
    """Return the rows of all facts at one timestamp, with the filter pushed down to the scans."""
    at_slot = F.col("date_time") == clock.timestamp_lit(slot)
    rows_by_fact = {
        fact.name: to_measure_schema(df.filter(at_slot), fact)
        for fact, df in facts.items()
    }
    return union_labelled("fact", rows_by_fact)


def summarise_by_date(warehouse: Warehouse, fact: star.Fact) -> DataFrame:
    """Compute counts and the minimum and maximum measure for each date of a fact table."""
    measures = to_measure_schema(warehouse.table(fact.spec).read(), fact, "fact_date")
    return measures.groupBy("fact_date").agg(
        F.count("*").alias("row_count"),
        F.count("measure").alias("measure_count"),
        F.count_distinct("entity_id").alias("distinct_ids"),
        F.min("measure").alias("min_measure"),
        F.max("measure").alias("max_measure"),
    )


def _find_spillover_dates(staged: DataFrame) -> DataFrame:
    partition_dates = staged.select("slot", F.to_date("date_time").alias("filed_under"))
    return partition_dates.filter(F.col("filed_under") != F.to_date("slot")).distinct()


def _record_spillover_dates(
    warehouse: Warehouse, fact: star.Fact, staged: DataFrame, slot_dates: set[date]
) -> set[date]:
    """Record the spillover dates in ``staged``, and return all those known for ``slot_dates``.

    Readings are partitioned by event time, which may fall on any date. Recording these dates before
    the write lets a later run find all of a slot's rows without a full table scan.
    """
    warehouse.table(_stray_dates(fact)).append(_find_spillover_dates(staged))
    return _read_spillover_dates(warehouse, fact, slot_dates)


def _read_spillover_dates(
    warehouse: Warehouse, fact: star.Fact, slot_dates: set[date]
) -> set[date]:
    table = warehouse.table(_stray_dates(fact))
    if slot_dates.isdisjoint(table.partitions()):
        return set()
    return {
        day
        for (day,) in table.read(slot_dates).select("filed_under").distinct().collect()
    }


def summarise_availability_by_time(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, id range and total free lots per timestamp of the availability fact.

    Spark sorts all rows of a task to compute a string min or max, so each Arrow batch is
    pre-aggregated first. Files are sorted by time, so each batch reduces to a few rows.
    """
    keys = ["date_time", "fact_date"]
    aggregations = [
        ([], "count_all"),
        ("carpark_id", "min"),
        ("carpark_id", "max"),
        ("lots_available", "sum"),
    ]
    schema = (
        "date_time timestamp_ntz, fact_date date, count_all bigint, carpark_id_min string, "
        "carpark_id_max string, lots_available_sum bigint"
    )
    column_names = list(columns(schema))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            yield from grouped.aggregate(aggregations).select(column_names).to_batches()

    availability = warehouse.table(star.AVAILABILITY.spec).read()
    partials = availability.select(*keys, "carpark_id", "lots_available").mapInArrow(
        aggregate_batches, schema
    )
    return partials.groupBy(*keys).agg(
        F.sum("count_all").alias("row_count"),
        F.min("carpark_id_min").alias("first_carpark_id"),
        F.max("carpark_id_max").alias("last_carpark_id"),
        F.sum("lots_available_sum").alias("lots_sum"),
    )
