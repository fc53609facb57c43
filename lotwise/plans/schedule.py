"""Run the full ten-minute schedule as batch jobs, for a single slot or years of history."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.analytics.coverage import compute_daily_slot_coverage
from lotwise.functions import clock
from lotwise.operators.quality import require_rows
from lotwise.plans import checks, dimensions, facts, history, summaries
from lotwise.runtime import map_concurrently, run_concurrently
from lotwise.sources import archive
from lotwise.warehouse import Warehouse, star


def run_schedule(
    responses: DataFrame,
    warehouse: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
    *,
    enforcing: bool = False,
    keep_history: bool = False,
) -> DataFrame:
    """Land, stage, load and check the slots from ``start`` through ``end``.

    Count checks are written to ``reports/`` and drop no rows. If ``enforcing``, the daily table
    stops before the first failing slot, and any failed check raises ``QualityError`` after all
    writes finish. Rerunning a range, even after an interrupted run, creates no duplicates.

    Returns the daily carpark table, and raises if it is empty. A full run overwrites that table;
    a run over a range recomputes only the days that it checked.
    """
    fact_table = warehouse.table(star.AVAILABILITY.spec)
    daily_table = warehouse.table(star.DAILY_CARPARK_STATS)
    is_incremental = (
        (start or end) and daily_table.exists() and any(fact_table.partitions())
    )
    in_range_df = archive.select_responses(responses, start=start, end=end)
    loaded_slots = load_slots(in_range_df, warehouse, keep_history)
    checked_slots = checks.record_checks(warehouse, loaded_slots, enforcing)
    if is_incremental:
        summaries.refresh_daily_carpark_stats(warehouse, checked_slots)
    else:
        summaries.summarise_fact(warehouse, star.AVAILABILITY.name)
    if enforcing:
        checks.enforce_checks(warehouse)
    return require_rows(daily_table.rows(), daily_table.spec.name)


def load_slots(
    responses: DataFrame, warehouse: Warehouse, keep_history: bool = False
) -> set[datetime]:
    """Load the three fact tables and both dimensions concurrently, and return the facts' slots.

    ``keep_history`` also populates the tables in :mod:`lotwise.plans.history`.
    """
    if keep_history:
        history.create_missing_tables(warehouse)
    _, _, *slots_per_fact = run_concurrently(
        warehouse.spark,
        partial(dimensions.refresh_carparks, responses, warehouse, keep_history),
        partial(dimensions.refresh_stations, responses, warehouse, keep_history),
        *(
            partial(facts.ingest_feed, responses, warehouse, fact, keep_history)
            for fact in star.FACTS
        ),
    )
    return set().union(*slots_per_fact)


def backfill(
    responses: DataFrame,
    warehouse: Warehouse,
    start: datetime = clock.HISTORY_START,
    end: datetime | None = None,
) -> DataFrame:
    """Load missing slots from ``start`` onwards into the fact tables and return daily coverage.

    ``end`` defaults to the archive's latest slot. If the warehouse has a daily carpark table, it
    is refreshed for the days in the range.
    """
    if end is None:
        latest_slot_key = responses.agg(F.max("slot_key")).first()[0]
        end = (
            clock.parse_slot_key(latest_slot_key)
            if latest_slot_key
            else start - clock.SLOT
        )

    def backfill_fact(fact: star.Fact) -> None:
        in_range_df = archive.select_responses(responses, [fact.feed], start, end)
        loaded_slots = facts.loaded_slots(warehouse, fact, start, end)
        if missing_slots := set(archive.list_slots(in_range_df)) - loaded_slots:
            facts.ingest_feed(
                archive.filter_by_slots(in_range_df, missing_slots), warehouse, fact
            )

    map_concurrently(warehouse.spark, star.FACTS, backfill_fact)
    dates = clock.dates_between(start, end)
    if warehouse.table(star.DAILY_CARPARK_STATS).exists():
        # An earlier run may have stopped after loading its slots and before summarising them.
        loaded_dates = dates.intersection(
            warehouse.table(star.AVAILABILITY.spec).partitions()
        )
        summaries.refresh_daily_carpark_stats(warehouse, loaded_dates)
    dfs_by_feed = {
        fact.feed: facts.read_slot_partitions(warehouse, fact, dates)
        for fact in star.FACTS
    }
    return compute_daily_slot_coverage(dfs_by_feed, start, end)
