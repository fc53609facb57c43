"""Read and validate the archive of raw HTTP responses.

A request may have multiple responses due to retries, reruns and duplicate archive rows. Readers
use the latest *valid* response: one with status 200 and a parseable body. A later failure never
supersedes it. Each body is parsed once, in the scan stage, and shuffled at most once.
"""

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import feeds
from lotwise.functions import clock
from lotwise.functions.documents import with_pushdown_barrier, parse_json_document, let
from lotwise.functions.values import as_time
from lotwise.operators.flatten import PayloadListSpec, dispatch_by_feed, cast_fields
from lotwise.operators.rows import collect_distinct_slots, first_per_group
from lotwise.sources.inputs import SCHEMAS
from lotwise.warehouse import Partition, TableSpec, columns

# Keep row groups small: scans cannot skip or split at a finer level, and parsing bodies is slow.
_ARCHIVE_OPTIONS = {"parquet.block.row.count.limit": "2048"}


def archive_spec(name: str) -> TableSpec:
    """Return an archive table spec, partitioned by slot date and sorted by feed for pruning."""
    by_slot_date = Partition(
        "slot_date", "date", "to_timestamp_ntz(left(slot_key, 8), 'yyyyMMdd')"
    )
    schema = columns(SCHEMAS["feed_responses"])
    return TableSpec(
        name, schema, by_slot_date, order=("feed",), options=_ARCHIVE_OPTIONS
    )


def succeeded() -> Column:
    """Check whether a response has status 200. Null-safe, since timeouts have a null status."""
    return F.col("status").eqNullSafe(200)


def is_valid() -> Column:
    """Check whether a response from any feed succeeded and has a parseable body."""
    is_parseable = dispatch_by_feed(
        lambda spec: parse_json_document(F.col("body"), spec.payload_schema).isNotNull()
    )
    return succeeded() & is_parseable


def select_responses(
    responses: DataFrame,
    feed_names: Iterable[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter responses by feed and inclusive slot range. Each filter is optional."""
    predicate = (
        F.lit(True)
        if feed_names is None
        else F.col("feed").isin(feeds.validate_feeds(feed_names))
    )
    if start:
        predicate &= F.col("slot_key") >= clock.format_slot_key(start)
    if end:
        predicate &= F.col("slot_key") <= clock.format_slot_key(end)
    if "slot_date" in responses.columns:
        # Filter on the stored archive's partition column to enable partition pruning.
        start_date = (start or datetime.min).date()
        end_date = (end or datetime.max).date()
        predicate &= F.col("slot_date").between(
            start_date.isoformat(), end_date.isoformat()
        )
    return responses.filter(predicate)


def filter_by_slots(responses: DataFrame, slots: Collection[datetime]) -> DataFrame:
    """Filter responses to the given slots, pushing their range down to the scan."""
    if not slots:
        return responses.limit(0)
    in_range = select_responses(responses, start=min(slots), end=max(slots))
    in_range = in_range.withColumn(
        "slot", with_pushdown_barrier(clock.slot_from_key("slot_key"))
    )
    return in_range.filter(clock.is_any_of("slot", slots)).select(*responses.columns)


def with_slot(responses: DataFrame) -> DataFrame:
    """Add a ``slot`` timestamp column parsed from ``slot_key``."""
    return responses.withColumn("slot", clock.slot_from_key("slot_key"))


def list_slots(responses: DataFrame) -> list[datetime]:
    """Return the distinct requested slots in ascending order."""
    return sorted(collect_distinct_slots(with_slot(responses)))


def select_answers(
    responses: DataFrame, feed_names: Iterable[str], payload_schema: str
) -> DataFrame:
    """Return the latest valid response per request for the given feeds.

    Each row includes its ``slot`` and parsed ``payload``.
    """
    parsed = (
        select_responses(responses, feed_names)
        .filter(succeeded())
        .select(*feeds.REQUEST_KEY, "response_id", _parse_payload(payload_schema))
        .filter(F.col("payload").isNotNull())
    )
    return with_slot(
        first_per_group(parsed, feeds.REQUEST_KEY, [F.desc("response_id")])
    )


def scan_snapshots(
    responses: DataFrame,
    feed_names: Iterable[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return one row per request with its response count and latest valid raw body, if any."""
    selected = select_responses(responses, feed_names, start, end)
    response_counts = selected.groupBy(*feeds.REQUEST_KEY).agg(
        F.count_distinct("response_id").alias("responses")
    )
    valid = selected.filter(is_valid()).select(
        *feeds.REQUEST_KEY, "response_id", "body"
    )
    latest = first_per_group(valid, feeds.REQUEST_KEY, [F.desc("response_id")])
    return with_slot(
        response_counts.join(latest, list(feeds.REQUEST_KEY), "left")
    ).select(
        "feed",
        "area",
        "slot",
        "page_no",
        clock.format_time("slot", "T").alias("request_time"),
        "responses",
        "response_id",
        "body",
    )


def validate_responses(responses: DataFrame, spec: PayloadListSpec) -> DataFrame:
    """Validate one feed's responses, marking each for loading or quarantine.

    Returns the latest valid response per request and every failed response, deduplicated.
    Accepted rows have string-typed ``records``; all others have a ``reason`` and the raw ``body``.
    If the latest valid response fails record validation, there is no fallback to an older one.
    """
    parsed = responses.select("*", _parse_payload(spec.payload_schema)).withColumns(
        {
            "failure": _failure_reason(F.col("payload")),
            "records": spec.records(F.col("payload")),
        }
    )
    rejection_reason = spec.objection(F.col("records"))
    validated = parsed.withColumn("reason", F.coalesce("failure", rejection_reason))
    is_accepted = F.col("reason").isNull()
    projected = validated.select(
        *feeds.REQUEST_KEY,
        "response_id",
        "fetched_at",
        "status",
        "reason",
        F.when(F.col("failure").isNotNull(), F.col("response_id")).alias("failed_id"),
        F.when(~is_accepted, F.col("body")).alias("body"),
        F.when(is_accepted, F.col("records")).alias("records"),
    )
    deduplicated = first_per_group(
        projected, [*feeds.REQUEST_KEY, "failed_id"], [F.desc("response_id")]
    )
    return with_slot(deduplicated.drop("failed_id"))


def get_accepted_rows(
    validated: DataFrame, spec: PayloadListSpec, *extra_cols: str
) -> DataFrame:
    """Explode the records accepted by :func:`validate_responses` into typed rows.

    The record columns are followed by ``slot`` and ``extra_cols``.
    """
    records = validated.select(
        "slot", *extra_cols, F.explode("records").alias("record")
    )
    df = records.select(
        *cast_fields(F.col("record"), spec.columns), "slot", *extra_cols
    )
    return df.withColumn("date_time", F.col("slot")) if spec.stamped_with_slot else df


def explode_text_records(documents: DataFrame, spec: PayloadListSpec) -> DataFrame:
    """Explode ``records`` into string-typed rows with their slot and a normalised timestamp."""
    df = documents.select("slot_key", "slot", F.inline("records"))
    if "date_time" not in spec.columns:
        return df
    timestamp = F.col("slot") if spec.stamped_with_slot else as_time(F.col("date_time"))
    return df.withColumn("date_time", clock.format_time(timestamp))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify all responses, including superseded ones, keeping ``body`` for those that fail."""

    def validate_body(spec: PayloadListSpec) -> Column:
        def validate_records(records: Column) -> Column:
            record_count = F.size(records).cast("bigint")
            return F.struct(
                spec.objection(records).alias("objection"),
                record_count.alias("entries"),
            )

        return let(
            parse_json_document(F.col("body"), spec.payload_schema),
            lambda payload: F.when(
                payload.isNotNull(), let(spec.records(payload), validate_records)
            ),
        )

    validation_result = with_pushdown_barrier(
        F.when(succeeded(), dispatch_by_feed(validate_body))
    )
    classified = responses.withColumn("found", validation_result).withColumn(
        "verdict",
        F.coalesce(_failure_reason(F.col("found")), "found.objection", F.lit("ok")),
    )
    rejected_body = F.when(F.col("verdict") != "ok", F.col("body")).alias("body")
    projected = classified.select(
        "response_id", "feed", "verdict", "found.entries", rejected_body
    )
    return projected.distinct()


def _parse_payload(schema: str) -> Column:
    return with_pushdown_barrier(
        F.when(succeeded(), parse_json_document(F.col("body"), schema))
    ).alias("payload")


def _failure_reason(parsed: Column) -> Column:
    return F.when(~succeeded(), "http_error").when(parsed.isNull(), "malformed")
