"""Streaming ingestion of the ten-minute feed responses.

Incoming responses are archived first. The affected slots are then loaded from the archive with the
same code as a batch run. The result for a request therefore depends only on which responses have
arrived, not on arrival order, and a newer response replaces the rows of an older one.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.quality import require_rows
from lotwise.operators.rows import union_labelled
from lotwise.plans import checks, schedule, summaries
from lotwise.plans.facts import load_report_spec, store_slots
from lotwise.plans.landing import quarantine_responses
from lotwise.runtime import cached, map_concurrently, run_concurrently
from lotwise.sources import archive, datasets
from lotwise.streaming.job import StreamJob
from lotwise.warehouse import Partition, TableSpec, Warehouse, columns, star

RECEIVED_RESPONSES = archive.archive_spec("state/received_responses")
BATCH_REPORT = TableSpec(
    "reports/ingest_batches",
    columns(
        "batch_id bigint, fact string, slots bigint, staged_rows bigint, stored_rows bigint"
    ),
    Partition("batch_id", "bigint"),
)


def _load_warehouse_batch(
    warehouse: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    """Run the full scheduled pipeline for the slots in one micro-batch."""
    slots = archive.list_slots(batch)
    if not slots:
        return
    # Archived responses are deduplicated on load, so replaying the append is safe.
    warehouse.table(RECEIVED_RESPONSES).append(batch)
    loaded = schedule.load_slots(
        _read_received_responses(warehouse, slots), warehouse, keep_history=True
    )
    run_concurrently(
        warehouse.spark,
        partial(checks.record_checks, warehouse, loaded),
        partial(
            _write_batch_report, warehouse, dict.fromkeys(star.FACTS, slots), batch_id
        ),
    )
    summaries.refresh_daily_carpark_stats(warehouse, loaded)


def _load_facts_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Load only the fact tables and the time dimension, skipping the CSV landing zone."""
    feed_slots = archive.with_slot(
        batch.select("feed", "slot_key").distinct()
    ).collect()
    if not feed_slots:
        return
    warehouse.table(RECEIVED_RESPONSES).append(batch)
    slots_by_fact = {
        fact: [row.slot for row in feed_slots if row.feed == fact.feed]
        for fact in star.FACTS
    }
    slots_to_reload = {fact: slots for fact, slots in slots_by_fact.items() if slots}
    map_concurrently(
        warehouse.spark,
        slots_to_reload,
        lambda fact: _reload_fact_slots(warehouse, fact, slots_to_reload[fact]),
    )
    _write_batch_report(warehouse, slots_to_reload, batch_id)


def _read_received_responses(warehouse: Warehouse, slots: list[datetime]) -> DataFrame:
    return archive.filter_by_slots(
        warehouse.table(RECEIVED_RESPONSES).read({slot.date() for slot in slots}), slots
    )


def _reload_fact_slots(
    warehouse: Warehouse, fact: star.Fact, slots: list[datetime]
) -> None:
    """Reload the given slots of a fact table from all responses received so far."""
    dataset = datasets.BY_FACT[fact]
    responses = archive.select_responses(
        _read_received_responses(warehouse, slots), [fact.feed]
    )
    with cached(archive.validate_responses(responses, dataset.listing)) as validated:
        accepted_rows = archive.get_accepted_rows(validated, dataset.listing)
        staged = accepted_rows.toDF(*dataset.staging.columns, "slot")
        run_concurrently(
            warehouse.spark,
            partial(quarantine_responses, warehouse, fact.feed, validated, slots),
            partial(store_slots, warehouse, fact, staged, slots),
        )


def _write_batch_report(
    warehouse: Warehouse, slots: dict[star.Fact, list[datetime]], batch_id: int
) -> None:
    """Write each fact's slot count and total row counts to the report partition for ``batch_id``."""
    totals = [F.sum(name).alias(name) for name in ("staged_rows", "stored_rows")]
    counts = {
        fact.name: warehouse.table(load_report_spec(fact))
        .read_at("slot", fact_slots)
        .agg(F.lit(len(fact_slots)).alias("slots"), *totals)
        for fact, fact_slots in slots.items()
    }
    report = (
        union_labelled("fact", counts).fillna(0).withColumn("batch_id", F.lit(batch_id))
    )
    warehouse.table(BATCH_REPORT).rewrite(lambda _: report, [batch_id])


def _require_daily_rows(warehouse: Warehouse) -> None:
    require_rows(
        warehouse.table(star.DAILY_CARPARK_STATS).rows(), star.DAILY_CARPARK_STATS.name
    )


def _filter_fact_responses(responses: DataFrame) -> DataFrame:
    return archive.select_responses(responses, [fact.feed for fact in star.FACTS])


INGEST_JOB = StreamJob("ingest", _load_warehouse_batch, verify=_require_daily_rows)
FACTS_JOB = StreamJob("facts", _load_facts_batch, _filter_fact_responses)
