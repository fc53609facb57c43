"""Read and validate daily weather documents stored as ``<area>/<metric>/<date>.json``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.documents import with_pushdown_barrier, parse_json_document
from lotwise.operators.flatten import READINGS


def read_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read JSON files under ``folder`` as ``file_path``, ``metric`` and ``body``."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", r"([^/]+)/[^/]+\z", 1).alias("metric"),
        F.col("content").cast("string").alias("body"),
    )


def extract_readings(day_files: DataFrame) -> DataFrame:
    """Flatten parseable documents to one row per reading, with ``metric`` as the first column."""
    return READINGS.flatten(_with_parsed_payload(day_files), "metric")


def validate_documents(day_files: DataFrame) -> DataFrame:
    """Add each document's raw string ``records`` and its rejection ``reason`` (null if valid)."""
    parse_error = F.when(F.col("payload").isNull(), "malformed")
    return (
        _with_parsed_payload(day_files)
        .withColumn("records", READINGS.records(F.col("payload")))
        .withColumn(
            "reason", F.coalesce(parse_error, READINGS.objection(F.col("records")))
        )
        .drop("payload")
    )


def _with_parsed_payload(day_files: DataFrame) -> DataFrame:
    payload = parse_json_document(F.col("body"), READINGS.payload_schema)
    return day_files.withColumn("payload", with_pushdown_barrier(payload))
