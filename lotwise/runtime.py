"""Spark session configuration, shared scratch storage, checkpointing and concurrency helpers."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The on-disk size of about a million counter readings.
_TASK_BYTES = 4_000_000

# Readings buffered for a shuffle take about twenty times their on-disk size.
_SPLIT_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("lotwise")
    if master:
        builder = builder.master(master)
    return tune(
        builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()
    )


def tune(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset task-sizing options. These do not affect query results."""
    num_tasks = max(spark.sparkContext.defaultParallelism, 8)
    sizing_defaults = {
        # Counter readings compress to about three bytes per row, so the default minimum sizes
        # would put a million rows in a single task while other cores idle.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # The default maximum sizes would let one task aggregate or sort forty million rows.
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
        # Otherwise a small cached batch keeps all shuffle partitions and writes many small files.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Otherwise a hot key stays in one task if the next step reuses the join's partitioning.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Otherwise a task holds several off-heap copies of a 64 MB Arrow batch.
        "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
        # Otherwise listing the landing zone launches one task per slot.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
    }
    if is_local(spark):
        # In local mode, balanced tasks matter more than large output files.
        sizing_defaults["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8m"
    for option, value in sizing_defaults.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, task_bytes: int = _TASK_BYTES) -> int:
    """Estimate one task per ``task_bytes`` of source files, at least the default parallelism."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf.relation().sizeInBytes()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(input_bytes / task_bytes),
    )


def spread(rows: DataFrame, *keys: str, task_bytes: int = _TASK_BYTES) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into :func:`estimate_task_count` partitions.

    This overrides the session's preferred partition sizes. Adaptive query execution (AQE) still
    chooses the partition count for inputs that are small or not file-backed.
    """
    num_tasks = estimate_task_count(rows, task_bytes)
    if num_tasks > rows.sparkSession.sparkContext.defaultParallelism:
        scale_scan_partitions(rows)
        return rows.repartition(num_tasks, *keys)
    return rows.repartition(*keys)


def scale_scan_partitions(rows: DataFrame) -> None:
    """Raise the session's minimum scan partition count to read ``rows`` in small splits.

    A task that shuffles to more than 200 partitions first buffers its entire split in memory.
    This is a no-op if splits are already small or the user has configured a minimum.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows, _SPLIT_BYTES)
    if _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes") <= _SPLIT_BYTES:
        return
    option = "spark.sql.files.minPartitionNum"
    marker_option = "lotwise.scansWidenedTo"
    min_partitions = spark.conf.get(option, None)
    parallelism = spark.sparkContext.defaultParallelism
    default_partitions = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) or parallelism
    )
    if min_partitions == spark.conf.get(marker_option, None) and num_tasks > int(
        min_partitions or default_partitions
    ):
        spark.conf.set(option, num_tasks)
        spark.conf.set(marker_option, num_tasks)


def scale_shuffle_partitions(rows: DataFrame) -> None:
    """Raise the session's initial shuffle partition count to suit the size of ``rows``.

    AQE coalesces small partitions but cannot split those of an aggregation or window.
    A user-configured initial partition count is left unchanged.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows)
    option = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    marker_option = "lotwise.widenedTo"
    initial_partitions = spark.conf.get(option, None)
    if initial_partitions == spark.conf.get(marker_option, None) and num_tasks > int(
        initial_partitions or get_shuffle_partitions(spark)
    ):
        spark.conf.set(option, num_tasks)
        spark.conf.set(marker_option, num_tasks)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _get_conf_bytes(spark: SparkSession, option: str) -> int:
    size = spark.conf.get(option).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lotwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/lotwise-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for column pruning and predicate pushdown."""
    path = scratch_folder(rows.sparkSession)
    # Computed measures have high cardinality, so dictionary encoding would only add overhead.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_shuffle_reuse(rows: DataFrame) -> DataFrame:
    """Wrap ``rows`` so that multiple actions reuse its shuffle output, without caching."""
    spark = rows.sparkSession
    # Equivalent to ``createDataFrame(rows.rdd, rows.schema)``, but avoids Python serialisation.
    jdf = spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema())
    return DataFrame(jdf, spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first exception is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], step: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``step`` to all items concurrently and return the results keyed by item."""
    items = list(items)
    results = run_concurrently(spark, *(partial(step, item) for item in items))
    return dict(zip(items, results, strict=True))
