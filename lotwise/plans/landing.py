"""Load archived responses into the CSV landing zone and from there into staging tables.

The slot is a column, so any number of slots can be processed in one pass. Slot lists stay small:
there are 144 slots per day, regardless of data volume.
"""

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.operators.flatten import cast_fields
from lotwise.operators.quality import enforce
from lotwise.operators.rows import union_labelled
from lotwise.plans import history
from lotwise.runtime import cached, checkpoint, run_concurrently
from lotwise.sources import archive
from lotwise.sources.datasets import Dataset
from lotwise.sources.landed_files import file_name
from lotwise.warehouse import TableSpec, Warehouse, columns, star

INVALID_PAYLOADS = TableSpec(
    "quarantine/payloads",
    columns("response_id bigint, feed string, verdict string, body string"),
)


def response_quarantine_spec(feed: str) -> TableSpec:
    """Return the quarantine table spec for a feed's failed or rejected responses."""
    schema = columns(
        "slot timestamp_ntz, area string, page_no int, response_id bigint, status int, "
        "reason string, body string"
    )
    return TableSpec(f"quarantine/{feed}_responses", schema, star.BY_SLOT_DATE)


def quarantine_responses(
    warehouse: Warehouse, feed: str, screened: DataFrame, slots: Collection[datetime]
) -> None:
    """Quarantine responses that failed validation, overwriting existing rows for ``slots``."""
    warehouse.table(response_quarantine_spec(feed)).replace_where(
        clock.is_any_of("slot", slots),
        screened.filter(F.col("reason").isNotNull()),
        {slot.date() for slot in slots},
    )


def land(
    warehouse: Warehouse,
    dataset: Dataset,
    documents: DataFrame,
    slots: Iterable[datetime],
) -> None:
    """Write the documents' ``records`` as CSV, overwriting only the partitions for ``slots``."""
    records_df = archive.explode_text_records(documents, dataset.listing).drop("slot")
    warehouse.table(dataset.landing).rewrite(
        lambda _: records_df.toDF("slot_key", *dataset.header),
        list(map(clock.format_slot_key, slots)),
    )


def land_accepted(
    responses: DataFrame,
    warehouse: Warehouse,
    dataset: Dataset,
    keep_history: bool = False,
) -> dict[datetime, int]:
    """Land a feed's valid responses, quarantine the rest, and return landed row counts by slot."""
    feed_df = archive.select_responses(responses, [dataset.feed])
    with cached(archive.validate_responses(feed_df, dataset.listing)) as validated_df:
        counts_df = validated_df.groupBy("slot").agg(F.sum(F.array_size("records")))
        counts_by_slot = {
            slot: row_count or 0 for slot, row_count in counts_df.collect()
        }
        tasks = [
            partial(
                quarantine_responses,
                warehouse,
                dataset.feed,
                validated_df,
                counts_by_slot,
            ),
            partial(land, warehouse, dataset, validated_df, counts_by_slot),
        ]
        if keep_history:
            tasks.append(
                partial(
                    history.record, warehouse, dataset, validated_df, counts_by_slot
                )
            )
        run_concurrently(warehouse.spark, *tasks)
    return counts_by_slot


def land_as_received(
    responses: DataFrame, warehouse: Warehouse, dataset: Dataset
) -> None:
    """Land all of a feed's successful responses, including any with unparseable values."""
    listing = dataset.listing
    documents = archive.select_answers(
        responses, [dataset.feed], listing.payload_schema
    )
    slots = archive.list_slots(archive.select_responses(responses, [dataset.feed]))
    records = listing.records(F.col("payload"))
    land(warehouse, dataset, documents.withColumn("records", records), slots)


def stage_landed(
    warehouse: Warehouse, dataset: Dataset, slots: Iterable[datetime] | None = None
) -> DataFrame:
    """Overwrite staging with the typed landed rows for ``slots`` (default: all) and return them."""
    slot_keys = None if slots is None else list(map(clock.format_slot_key, slots))
    landed_df = warehouse.table(dataset.landing).read(slot_keys)
    renamed_df = landed_df.toDF(*dataset.staging.columns, "slot_key")
    slot = clock.slot_from_key("slot_key").alias("slot")
    staging = warehouse.table(dataset.staging)
    staging.replace(
        renamed_df.select(*cast_fields(renamed_df, dataset.staging.columns), slot)
    )
    return staging.read()


def count_landed_rows(warehouse: Warehouse, datasets: Iterable[Dataset]) -> DataFrame:
    """Count the data rows in the landed files for each dataset and slot."""
    slot_key_dfs = {
        dataset.name: warehouse.table(dataset.landing).read().select("slot_key")
        for dataset in datasets
    }
    counts_df = (
        union_labelled("dataset", slot_key_dfs).groupBy("dataset", "slot_key").count()
    )
    return archive.with_slot(counts_df).select(
        "dataset",
        "slot",
        file_name(F.col("dataset"), F.col("slot")).alias("landing_name"),
        F.col("count").alias("data_rows"),
    )


def validate_payloads(
    responses: DataFrame, warehouse: Warehouse, enforcing: bool = False
) -> DataFrame:
    """Classify each response and quarantine invalid ones. If ``enforcing``, raise on any failure."""
    classified_df = checkpoint(archive.classify_responses(responses))
    is_ok = F.col("verdict") == "ok"
    warehouse.table(INVALID_PAYLOADS).replace(classified_df.filter(~is_ok))
    report = classified_df.drop("body")
    return enforce(report, "payload validation", is_ok) if enforcing else report
