"""Read and validate a data lake of small CSV files named ``<dataset>_<slot_key>.csv``.

The lake is a table with one row per file version: ``file_id``, ``file_path`` and ``csv_text``.
Each file covers a single area and slot, so it is parsed and validated within its own row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.functions.documents import (
    with_pushdown_barrier,
    parse_csv_record,
    split_csv_records,
    let,
)
from lotwise.operators.flatten import record_error_flags, cast_fields
from lotwise.operators.rows import first_per_group
from lotwise.sources import datasets
from lotwise.sources.datasets import Dataset

ERROR_TYPES = ("wrong_width", "missing_time", "bad_time", "bad_number")

_FILE_NAME_PATTERN = r"(?:^|/)([a-z_]+)_(\d{8}T\d{6})\.csv\z"


def read_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read CSV files under ``folder``. On disk, each path has only one version."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("content").cast("string").alias("csv_text"),
    )


def file_name(dataset: Column, slot: Column) -> Column:
    """Build the landing file name for a dataset and slot."""
    return F.format_string("%s_%s.csv", dataset, clock.slot_key(slot))


def identify_files(
    files: DataFrame, selected_datasets: Iterable[Dataset] = datasets.ALL
) -> DataFrame:
    """Parse ``dataset`` and ``slot`` from file names and filter to the selected datasets."""
    identified = files.withColumns(
        {
            "dataset": F.regexp_extract("file_path", _FILE_NAME_PATTERN, 1),
            "slot": clock.slot_from_key(
                F.regexp_extract("file_path", _FILE_NAME_PATTERN, 2)
            ),
        }
    )
    is_selected = F.col("dataset").isin([dataset.name for dataset in selected_datasets])
    return identified.filter(is_selected & F.col("slot").isNotNull())


def validate_latest_files(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate the latest version of each file in a dataset, adding its raw string ``records``.

    One invalid record rejects the whole file. ``reason`` is the first error found, or null.
    """
    latest_files = first_per_group(
        identify_files(files, [dataset]), ["file_path"], [F.desc("file_id")]
    )
    fields = list(dataset.staging.columns)
    records = F.transform(
        split_csv_records(F.col("csv_text")),
        lambda line: parse_csv_record(line, fields),
    )
    reasons = F.transform(
        "records", lambda record: first_error_type(_error_flags(record, dataset))
    )
    return latest_files.withColumn(
        "records", with_pushdown_barrier(records)
    ).withColumn("reason", F.get(F.array_compact(reasons), 0))


def get_accepted_rows(validated_files: DataFrame, dataset: Dataset) -> DataFrame:
    """Return typed rows from files that passed validation, with ``slot`` as the first column."""
    accepted = validated_files.filter(F.col("reason").isNull())
    records = accepted.select("slot", F.explode("records").alias("record"))
    return records.select(
        "slot", *cast_fields(F.col("record"), dataset.staging.columns)
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Return ``data_rows`` and ``offences`` for every version of every recognised file.

    ``offences`` lists invalid records, each with ``record_no``, ``line`` and a flag per error type.
    """

    def find_invalid_records(dataset: Dataset) -> Column:
        def validate_line(line: Column, index: Column) -> Column:
            def build_result(record: Column) -> Column:
                flags = [
                    flag.alias(name)
                    for name, flag in _error_flags(record, dataset).items()
                ]
                return F.struct(
                    (index + 1).alias("record_no"), line.alias("line"), *flags
                )

            return let(
                parse_csv_record(line, list(dataset.staging.columns)), build_result
            )

        return F.filter(
            F.transform("lines", validate_line),
            lambda result: first_error_type(result).isNotNull(),
        )

    errors_by_dataset = [
        F.when(F.col("dataset") == dataset.name, find_invalid_records(dataset))
        for dataset in datasets.ALL
    ]
    files_with_lines = identify_files(files).withColumn(
        "lines", split_csv_records(F.col("csv_text"))
    )
    return files_with_lines.select(
        "file_id",
        "file_path",
        "dataset",
        F.size("lines").cast("bigint").alias("data_rows"),
        F.coalesce(*errors_by_dataset).alias("offences"),
    )


def first_error_type(flags: Column | dict[str, Column]) -> Column:
    """Return the first error type whose flag is set, or null."""
    return F.coalesce(
        *(F.when(flags[error_type], error_type) for error_type in ERROR_TYPES)
    )


def _error_flags(record: Column, dataset: Dataset) -> dict[str, Column]:
    """Flag a record's errors. A wrong field count makes field errors meaningless, so it masks them."""
    has_valid_width = record["misfit"].isNull()
    field_errors = record_error_flags(record, dataset.staging.columns)
    return {
        "wrong_width": ~has_valid_width,
        **{name: has_valid_width & flag for name, flag in field_errors.items()},
    }
