"""Shared utilities for Structured Streaming jobs.

The streams do not use watermarks, because late rows must never be dropped. Unbounded state is
therefore stored in date-partitioned tables instead of Spark's state store, and each micro-batch
rewrites only the partitions it can affect. Spark replays the last micro-batch after a restart,
so every batch handler must be idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotwise.functions import clock
from lotwise.operators.joins import lookup_join
from lotwise.operators.rows import collect_distinct_slots
from lotwise.warehouse import Table, TableSpec, Warehouse, by_date, columns

BATCH_LINEAGE = columns("batch_id bigint")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates warehouse tables.

    ``prepare`` combines the input streams into one. ``absorb`` is the batch handler, called with
    the warehouse, micro-batch and batch ID. ``verify`` runs checks after the job ends and may raise.
    """

    name: str
    absorb: Callable[[Warehouse, DataFrame, int], None]
    prepare: Callable[..., DataFrame] = lambda stream_df: stream_df
    output_mode: str = "append"
    verify: Callable[[Warehouse], object] = lambda warehouse: None

    def start(
        self, warehouse: Warehouse, *input_streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        If ``every`` gives a trigger interval, such as ``"10 minutes"``, the query keeps running.
        Otherwise it processes the available data and stops. The checkpoint is stored inside the
        warehouse so that it always stays with the tables.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*input_streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", warehouse.path("_progress", self.name))
            .foreachBatch(
                lambda batch_df, batch_id: self.absorb(warehouse, batch_df, batch_id)
            )
            .trigger(**trigger)
            .start()
        )


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``input_path``, about ``batch_bytes`` per micro-batch."""
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(schema).options(**rate_limit_options)
    return reader.parquet(input_path, recursiveFileLookup=True)


def build_arrivals_spec(name: str, schema_ddl: str) -> TableSpec:
    """Build the spec for a state table of incoming rows, date-partitioned on ``date_time``."""
    return TableSpec(
        f"state/{name}",
        columns(schema_ddl),
        by_date("date_time"),
        BATCH_LINEAGE,
        rebalance=False,
    )


def append_batch(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    compact_df: DataFrame | None = None,
) -> set[datetime]:
    """Append a micro-batch idempotently and return its distinct time slots.

    If given, ``compact_df`` is a more compact form of the batch that is stored instead.
    """
    slots = collect_distinct_slots(batch_df, "date_time")
    output_df = (batch_df if compact_df is None else compact_df).withColumn(
        "batch_id", F.lit(batch_id)
    )
    table.replace_where(
        F.col("batch_id") == batch_id, output_df, {slot.date() for slot in slots}
    )
    return slots


def list_partitions_from(table: Table, start_date: date) -> list[date]:
    """List the table's date partitions on or after ``start_date``."""
    return [day for day in table.partitions() if day and day >= start_date]


def read_rows_since(
    table: Table,
    start_times_df: DataFrame,
    key_column: str,
    time_column: str = "date_time",
) -> DataFrame:
    """Read the rows for each key in ``start_times_df`` at or after that key's ``since`` timestamp.

    The table must be date-partitioned on ``time_column``. Earlier partitions are pruned, and a
    min/max filter lets the scan skip data outside the key range.
    """
    min_time, min_key, max_key = start_times_df.agg(
        F.min("since"), F.min(key_column), F.max(key_column)
    ).first()
    stored_df = table.read(list_partitions_from(table, min_time.date()))
    stored_df = stored_df.filter(
        F.col(key_column).between(min_key, max_key)
        & (F.col(time_column) >= clock.timestamp_lit(min_time))
    )
    matched_df = lookup_join(
        stored_df, start_times_df.select(key_column, "since"), [key_column], "inner"
    )
    return matched_df.filter(F.col(time_column) >= F.col("since")).select(
        *table.spec.columns
    )
