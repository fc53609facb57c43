"""Poll the live services and archive every raw response.

Each poll cycle derives the pending requests from the archive and sends those that are due, so
executors never sleep through a retry delay. A cycle starts at the oldest slot with a pending
request, so it catches up after an outage of any length. Run a cycle every few minutes.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.functions import clock, values
from lotwise.functions.documents import parse_json_document, let
from lotwise.operators.rows import first_per_group, union_all
from lotwise.plans.incremental import upsert
from lotwise.runtime import checkpoint
from lotwise.sources import archive
from lotwise.sources.live import build_scheduled_requests
from lotwise.warehouse import TableSpec, Warehouse, columns

# A failed request is retried five times, 15 minutes apart.
RETRIES = 5
RETRY_DELAY = timedelta(minutes=15)

# Uses the input table's name so that a polling warehouse can serve as a data directory.
# Each response is stored with its outcome so that later cycles do not re-parse the body.
RESPONSES = replace(
    archive.archive_spec("feed_responses.parquet"),
    lineage=columns("answered boolean, records int, total int"),
)
PROGRESS = TableSpec(
    "state/poll_progress", columns("area string, open_since timestamp_ntz")
)
REGISTER_PULLS = TableSpec(
    "reports/register_pulls",
    columns(
        "area string, slot_key string, pages bigint, records bigint, total int, finished boolean, "
        "adds_up boolean"
    ),
)

# Adds ``status`` and ``body`` to request rows, like :meth:`lotwise.sources.live.Service.fetch`.
Fetch = Callable[[DataFrame], DataFrame]

_PULL_KEY = ["area", "slot_key"]
_RESPONSE_COLUMNS = [*feeds.REQUEST_KEY, "response_id", "fetched_at"]
_log = logging.getLogger(__name__)


def poll_on_schedule(
    areas: DataFrame,
    warehouse: Warehouse,
    fetch: Fetch,
    now: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
) -> int:
    """Run one poll cycle over each ``area``'s schedule through ``end``, capped at ``now``.

    Resumes from the oldest pending slot, or from ``start`` if that is earlier. The first cycle
    begins at ``start``, or at the latest slot if unset. Returns the number of responses archived.
    """
    end = min(end or now, now)
    progress_table = warehouse.table(PROGRESS)
    watermark = (
        progress_table.read()
        .join(areas, "area", "semi")
        .agg(F.min("open_since"))
        .first()[0]
    )
    start_slot = clock.floor_to_slot(min(filter(None, [watermark, start, end])))

    def save_watermark(slot: datetime) -> None:
        upsert(
            progress_table,
            areas.distinct().withColumn("open_since", clock.timestamp_lit(slot)),
            ["area"],
        )

    if start_slot != watermark:
        save_watermark(start_slot)
    archived_count, pending_df = _run_poll_cycle(
        build_scheduled_requests(areas, start_slot, end), warehouse, fetch, now
    )
    oldest_pending_key = pending_df.agg(F.min("slot_key")).first()[0]
    if (
        new_watermark := (
            clock.parse_slot_key(oldest_pending_key)
            if oldest_pending_key
            else clock.floor_to_slot(end)
        )
    ) != start_slot:
        save_watermark(new_watermark)
    return archived_count


def poll(requests: DataFrame, warehouse: Warehouse, fetch: Fetch, now: datetime) -> int:
    """Send the ``requests`` due at ``now``, archive the responses, and return their count.

    The register is paginated within a single cycle. Pagination ends only on an empty page,
    because the reported ``total`` may be missing or wrong. Whether the record count matches that
    total is stored in ``reports/``. Cycles must be at least one second apart.
    """
    return _run_poll_cycle(requests, warehouse, fetch, now)[0]


def _run_poll_cycle(
    requests: DataFrame, warehouse: Warehouse, fetch: Fetch, now: datetime
) -> tuple[int, DataFrame]:
    """Run one poll cycle and return the archived response count and the requests still pending."""
    table = warehouse.table(RESPONSES)
    requests = (
        archive.select_responses(requests, end=now)
        .select(*feeds.REQUEST_KEY)
        .distinct()
    )
    slots = archive.list_slots(requests)
    archived_df = archive.filter_by_slots(
        table.read({slot.date() for slot in slots}), slots
    )
    outcome = _parse_outcome()
    has_outcome = F.col("answered").isNotNull()
    stored_outcomes = archived_df.filter(has_outcome).select(
        *_RESPONSE_COLUMNS, *RESPONSES.lineage
    )
    outcomes = checkpoint(
        stored_outcomes.union(
            archived_df.filter(~has_outcome).select(*_RESPONSE_COLUMNS, outcome)
        )
    )

    # IDs increase across cycles: the cycle time in seconds, then a number unique within the cycle.
    next_id = (now - clock.HISTORY_START) // timedelta(seconds=1) * 2**31
    archived_count = 0
    is_due = F.col("last_tried").isNull() | (
        F.col("last_tried") <= clock.timestamp_lit(now - RETRY_DELAY)
    )
    pending_df = checkpoint(_get_pending_requests(requests, outcomes))
    due_df = pending_df.filter(is_due)
    failed_dfs = []
    has_register_pages = False
    has_more = True
    while has_more:
        # Checkpoint so that Spark does not resend requests when it recomputes a partition.
        fetched_df = checkpoint(fetch(due_df).select("*", outcome))
        num_partitions = fetched_df.rdd.getNumPartitions()
        row_in_partition = F.monotonically_increasing_id() % 2**33
        response_id = (
            next_id + row_in_partition * num_partitions + F.spark_partition_id()
        )
        fetched_df = fetched_df.withColumns(
            {"response_id": response_id, "fetched_at": clock.timestamp_lit(now)}
        )
        response_count, page_count, has_more = fetched_df.agg(
            F.count("*"), F.count_if(_is_page()), F.max("records") > 0
        ).first()
        if response_count:
            table.append(fetched_df)
        next_id = next_id + response_count * num_partitions
        archived_count = archived_count + response_count
        has_register_pages = has_register_pages or page_count
        due_df = _build_next_page_requests(fetched_df)
        outcomes = outcomes.union(fetched_df.select(outcomes.columns))
        failed_dfs.append(fetched_df.filter("NOT answered").select(*feeds.REQUEST_KEY))
    if has_register_pages:
        _report_pulls(warehouse, outcomes)
    final_attempts_df = pending_df.filter(is_due & (F.col("attempt") > RETRIES))
    retry_df = union_all(failed_dfs).join(
        final_attempts_df, list(feeds.REQUEST_KEY), "anti"
    )
    return archived_count, retry_df.unionByName(
        pending_df.filter(~is_due).select(*feeds.REQUEST_KEY)
    )


def _parse_outcome() -> Column:
    """Parse a response into the ``answered``, ``records`` and ``total`` columns polling needs."""

    def build_outcome_struct(page: Column) -> Column:
        return F.struct(
            archive.is_valid().alias("answered"),
            F.array_size(page["result"]["records"]).alias("records"),
            values.as_count(page["result"]["total"]).alias("total"),
        )

    is_register_success = (F.col("feed") == feeds.REGISTER) & archive.succeeded()
    page = F.when(
        is_register_success, parse_json_document(F.col("body"), feeds.REGISTER_SCHEMA)
    )
    return F.inline(F.array(let(page, build_outcome_struct)))


def _is_page() -> Column:
    return (F.col("feed") == feeds.REGISTER) & F.col("answered")


def _filter_answered_pages(outcomes: DataFrame) -> DataFrame:
    """Return the latest valid response for each register page."""
    pages_df = outcomes.filter(_is_page())
    return first_per_group(pages_df, feeds.REQUEST_KEY, [F.desc("response_id")]).fillna(
        0, ["records"]
    )


def _build_next_page_requests(fetched_df: DataFrame) -> DataFrame:
    """Build the next request for each non-empty page. These are new, so no history is needed."""
    next_page_cols = {
        "page_no": F.col("page_no") + 1,
        "offset": F.col("offset") + F.col("records"),
        "attempt": F.lit(1),
    }
    next_pages_df = fetched_df.filter(_is_page() & (F.col("records") > 0)).withColumns(
        next_page_cols
    )
    return next_pages_df.select(*feeds.REQUEST_KEY, "offset", "attempt")


def _get_pending_requests(first_pages_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return unanswered, retryable requests with ``offset``, ``last_tried`` and ``attempt``."""
    cumulative_records = F.sum("records").over(
        Window.partitionBy(*_PULL_KEY).orderBy("page_no")
    )
    next_pages_df = (
        _filter_answered_pages(outcomes)
        .withColumn("offset", cumulative_records)
        .filter(F.col("records") > 0)
        .withColumn("page_no", F.col("page_no") + 1)
        .select(*feeds.REQUEST_KEY, "offset")
    )
    # Sorting is fastest with a high-cardinality leading key, and there are only a few feeds.
    key_cols = [*_PULL_KEY, "feed", "page_no"]
    by_request = outcomes.repartition(*key_cols).groupBy(*key_cols)
    history_df = by_request.agg(
        F.count_distinct("response_id").cast("int").alias("tries"),
        F.max("fetched_at").alias("last_tried"),
        F.bool_or("answered").alias("answered"),
    )
    attempt = F.coalesce("tries", F.lit(0)) + 1
    return (
        first_pages_df.withColumn("offset", F.lit(0))
        .unionByName(next_pages_df)
        .join(history_df, key_cols, "left")
        .filter(~F.col("answered").eqNullSafe(True) & (attempt <= RETRIES + 1))
        .select(*feeds.REQUEST_KEY, "offset", "last_tried", attempt.alias("attempt"))
    )


def _report_pulls(warehouse: Warehouse, outcomes: DataFrame) -> None:
    """Upsert each register pull's progress and warn of count mismatches in finished pulls."""
    pulls = _filter_answered_pages(outcomes).groupBy(*_PULL_KEY)
    pulls = pulls.agg(
        F.count("*").alias("pages"),
        F.sum("records").alias("records"),
        F.max("total").alias("total"),
        F.bool_or(F.col("records") == 0).alias("finished"),
    ).withColumn("adds_up", F.col("records") == F.col("total"))
    pulls = checkpoint(pulls)
    upsert(warehouse.table(REGISTER_PULLS), pulls, _PULL_KEY)
    if mismatch_count := pulls.filter("finished AND NOT adds_up").count():
        _log.warning(
            "%d registers do not add up to their total; see %s",
            mismatch_count,
            REGISTER_PULLS.name,
        )
