"""Replay historical data through a streaming job to backfill its tables or simulate a run."""

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.rows import union_all
from lotwise.runtime import run_concurrently
from lotwise.streaming.job import StreamJob, read_parquet_stream
from lotwise.warehouse import Warehouse
from lotwise.warehouse.folder import Folder

# Small row groups let Spark split a file across several tasks.
_DELIVERY_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "65536",
    "compression": "zstd",
}


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    *tables: DataFrame,
    arrival: Column | str = "loaded_at",
    batches: int = 3,
) -> None:
    """Replay full tables in several batches, stopping and resuming the job after each one.

    Batches are ordered by ``arrival``, which must be a non-null timestamp or numeric column.
    """
    arrival_column = F.col(arrival) if isinstance(arrival, str) else arrival
    arrivals_df = union_all(
        df.select(arrival_column.alias("moment")) for df in tables
    ).distinct()
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = sorted(
        set(arrivals_df.agg(F.percentile_approx("moment", quantiles)).first()[0] or [])
    )
    arrival_type = arrivals_df.schema["moment"].dataType
    boundary_conditions = [
        F.lit(True),
        *(
            arrival_column > F.lit(str(boundary)).cast(arrival_type)
            for boundary in boundaries
        ),
        F.lit(False),
    ]
    batch_filters = [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(boundary_conditions)
    ]
    _replay_deliveries(
        job,
        warehouse,
        [[df.filter(batch_filter) for df in tables] for batch_filter in batch_filters],
    )


def deliver(job: StreamJob, warehouse: Warehouse, *tables: DataFrame) -> None:
    """Write each table to its input directory, then resume the job and run it until it is idle."""
    _replay_deliveries(job, warehouse, [tables])


def _replay_deliveries(
    job: StreamJob, warehouse: Warehouse, deliveries: Sequence[Sequence[DataFrame]]
) -> None:
    """Stage all deliveries concurrently, then run the job on each one in order."""
    spark = warehouse.spark

    def write_to_staging(df: DataFrame) -> str:
        staging_path = warehouse.path("_parcels", uuid.uuid4().hex)
        df.write.options(**_DELIVERY_WRITE_OPTIONS).parquet(staging_path)
        return staging_path

    write_tasks = [
        partial(write_to_staging, df) for tables in deliveries for df in tables
    ]
    staging_paths = iter(run_concurrently(spark, *write_tasks))
    for tables in deliveries:
        input_streams = []
        for index, df in enumerate(tables):
            input_path = warehouse.path("inbox", job.name, str(index))
            Folder(spark, input_path).take_in(next(staging_paths))
            input_streams.append(read_parquet_stream(spark, input_path, df.schema))
        job.start(warehouse, *input_streams).awaitTermination()
    job.verify(warehouse)
