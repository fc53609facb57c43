"""Idempotent strategies for incrementally loading a batch into a table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.joins import join_on
from lotwise.operators.rows import (
    collect_distinct_slots,
    replicate_rows,
    get_time_range,
)
from lotwise.runtime import checkpoint
from lotwise.warehouse import Table


def insert_missing(
    table: Table, rows: DataFrame, time_column: str = "date_time"
) -> None:
    """Append the distinct rows not already in the table, scanning only the batch's time range."""
    cols = list(table.spec.columns)
    deduplicated = checkpoint(rows.select(*cols).distinct())
    if time_range := get_time_range(deduplicated, time_column):
        existing = table.read(table.partitions_of(deduplicated))
        existing_in_range = existing.filter(
            clock.is_between(time_column, *time_range)
        ).select(*cols)
        table.append(
            join_on(deduplicated, existing_in_range, cols, "anti", nulls_match=True)
        )


def sync_slots(
    table: Table,
    rows: DataFrame,
    slots: Collection[datetime],
    dates: Collection[date],
    slot_column: str = "slot",
) -> None:
    """Sync ``slots`` to exactly match ``rows``. Their existing rows must lie within ``dates``.

    New slots are appended, as are the missing rows of a slot that grew, e.g. after a successful
    retry or a resumed write. A date partition is rewritten only if one of its slots loses rows.
    """
    cols = [*table.spec.columns, *table.spec.lineage]
    rows = rows.select(*cols)
    existing = (
        table.read(dates).filter(clock.is_any_of(slot_column, slots)).select(*cols)
    )
    if existing_slots := collect_distinct_slots(existing, slot_column):
        incoming = rows.filter(clock.is_any_of(slot_column, existing_slots)).withColumn(
            "copies", F.lit(1)
        )
        diff = checkpoint(
            incoming.unionByName(existing.withColumn("copies", F.lit(-1)))
            .groupBy(*cols)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies != 0")
        )
        if slots_to_rewrite := collect_distinct_slots(
            diff.filter("copies < 0"), slot_column
        ):
            table.delete(clock.is_any_of(slot_column, slots_to_rewrite), dates)
        is_append_only = clock.is_any_of(slot_column, existing_slots - slots_to_rewrite)
        rows = rows.filter(~is_append_only).unionByName(
            replicate_rows(diff.filter(is_append_only), "copies")
        )
    table.append(rows)


def merge_aggregates(
    table: Table,
    partials: DataFrame,
    merge_funcs: Mapping[str, Callable[[str], Column]],
    derived_cols: Mapping[str, Column],
    batch_id: int,
) -> None:
    """Merge partial aggregates into the stored ones, and recompute ``derived_cols``.

    ``merge_funcs`` maps each aggregate to its merge function; the other columns are grouping keys.
    Rows track batch ids in ``deliveries``, so batches can come in any order and replays are no-ops.
    """
    group_keys = [name for name in partials.columns if name not in merge_funcs]
    incoming = checkpoint(
        partials.withColumn("deliveries", F.array(F.lit(batch_id).cast("bigint")))
    )
    merge_funcs = {
        **merge_funcs,
        "deliveries": lambda name: F.sort_array(F.flatten(F.collect_list(name))),
    }
    aggregations = [merge(name).alias(name) for name, merge in merge_funcs.items()]

    def merge_batch(existing: DataFrame) -> DataFrame:
        already_merged = existing.filter(
            F.array_contains("deliveries", batch_id)
        ).select(*group_keys)
        new_rows = join_on(
            incoming, already_merged, group_keys, "anti", nulls_match=True
        )
        combined = existing.select(*new_rows.columns).unionByName(new_rows)
        return (
            combined.groupBy(*group_keys)
            .agg(*aggregations)
            .withColumns(dict(derived_cols))
        )

    table.rewrite(merge_batch, table.partitions_of(incoming))


def upsert(table: Table, rows: DataFrame, key_cols: Sequence[str]) -> None:
    """Upsert ``rows`` on ``key_cols``, which must determine each row's partition."""
    rows = checkpoint(rows)

    def merge_batch(existing: DataFrame) -> DataFrame:
        unchanged = join_on(
            existing, rows.select(*key_cols), key_cols, "anti", nulls_match=True
        )
        return unchanged.select(*rows.columns).unionByName(rows)

    table.rewrite(
        merge_batch, table.partitions_of(rows) if table.spec.partition else None
    )


def replace_rows(table: Table, old_rows: DataFrame, new_rows: DataFrame) -> None:
    """Replace ``old_rows`` with ``new_rows``, rewriting only the partitions that differ.

    The table must not contain duplicate rows.
    """
    cols = list(table.spec.columns)
    signed = old_rows.select(*cols, F.lit(-1).alias("change")).union(
        new_rows.select(*cols, F.lit(1))
    )
    changes = signed.groupBy(*cols).agg(F.sum("change").alias("change"))
    changes = checkpoint(changes.filter("change != 0"))

    def apply_changes(existing: DataFrame) -> DataFrame:
        unchanged = join_on(
            existing.select(*cols), changes, cols, "anti", nulls_match=True
        )
        return unchanged.unionByName(changes.filter("change > 0").drop("change"))

    table.rewrite(apply_changes, table.partitions_of(changes))
