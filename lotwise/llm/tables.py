"""Helpers for reading input tables, deduplicating by id and materialising intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.runtime import scratch_folder, tune

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet with its predefined schema."""
    return (
        tune(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def get_reference_sql(query: Callable) -> str:
    """Return DuckDB SQL that reproduces ``query`` on the input tables, as far as SQL allows."""
    return (files("lotwise.llm") / "sql" / f"{query.__name__}.sql").read_text()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars``."""
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_by_id(
    rows: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators that require a unique key.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``content_col`` is
    kept. Ties are broken by the other columns cast to a string, so task retries are deterministic.
    Uniqueness is checked first to avoid shuffling full rows when there are no duplicates.
    """
    rows = rows.filter(F.col(key_col).isNotNull())
    duplicate_count = rows.select(F.count(key_col) - F.count_distinct(key_col)).first()[
        0
    ]
    if not duplicate_count:
        return rows
    row = F.struct("*")
    selected_row = F.max_by(
        row, F.struct(content_col, row.dropFields(content_col).cast("string"))
    )
    return (
        rows.groupBy(F.col(key_col).alias("key"))
        .agg(selected_row.alias("row"))
        .select("row.*")
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids``, using a null-safe anti join."""
    # Materialise the ids so Spark knows their size when deciding whether to broadcast them.
    excluded_ids = stored(ids.select("doc_id").distinct())
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet, by default in a new scratch folder, and read them back.

    The result survives executor loss. Unless the session configures otherwise, upstream shuffle
    files are cleaned up immediately, so a job only needs enough disk for its largest step.
    """
    spark = rows.sparkSession
    path = path or scratch_folder(spark)
    is_cleanup_unset = spark.conf.get(_RELEASE_SHUFFLES, None) is None
    if is_cleanup_unset:
        spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        if is_cleanup_unset:
            spark.conf.unset(_RELEASE_SHUFFLES)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` that writes to a temporary folder, deleted on exit."""
    temp_dir = scratch_folder(spark)
    table_ids = count()
    try:
        yield lambda rows: stored(rows, f"{temp_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
