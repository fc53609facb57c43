"""Load data from a lake of landed CSV files and from saved daily documents.

Fields are mapped by position, regardless of the header. One invalid record rejects its whole file,
and files are validated before anything is written.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.flatten import READINGS, cast_fields
from lotwise.runtime import cached, checkpoint
from lotwise.sources import datasets, day_files, landed_files
from lotwise.sources.datasets import Dataset
from lotwise.warehouse import TableSpec, Warehouse, by_date, columns, star

INVALID_RECORDS = TableSpec(
    "quarantine/records",
    columns(
        "file_id bigint, file_path string, record_no int, reason string, line string"
    ),
)
REJECTED_DAY_FILES = TableSpec(
    "quarantine/day_files", columns("file_path string, reason string, body string")
)
WEATHER_TABLE = TableSpec("weather_table", star.STAGING_TEMPERATURE.columns)
WEATHER_READINGS = TableSpec(
    "weather_readings",
    {**star.STAGING_TEMPERATURE.columns, **star.STAGING_RAINFALL.columns},
)


def file_quarantine_spec(dataset: Dataset) -> TableSpec:
    """Return the table spec for the files rejected by a dataset's last load, with the reasons."""
    schema = columns("file_id bigint, file_path string, reason string, csv_text string")
    return TableSpec(f"quarantine/{dataset.name}_files", schema)


def day_landing_spec(metric: str) -> TableSpec:
    """Return the CSV landing table spec for a metric's full-day readings, partitioned by day."""
    return TableSpec(
        f"landing/{metric}_days",
        dict.fromkeys(datasets.READING_HEADER, "string"),
        by_date("timestamp", "day"),
        file_format="csv",
        options=datasets.CSV_OPTIONS,
    )


@contextmanager
def _stage_accepted_rows(
    files: DataFrame, warehouse: Warehouse, dataset: Dataset
) -> Iterator[DataFrame]:
    """Quarantine a dataset's invalid files, and yield the typed rows of the accepted ones."""
    with cached(landed_files.validate_latest_files(files, dataset)) as validated:
        rejected = validated.filter(F.col("reason").isNotNull())
        warehouse.table(file_quarantine_spec(dataset)).replace(rejected)
        yield landed_files.get_accepted_rows(validated, dataset)


def stage_files(files: DataFrame, warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Overwrite a dataset's staging table with the rows of its accepted files, and return them."""
    staging = warehouse.table(dataset.staging)
    with _stage_accepted_rows(files, warehouse, dataset) as rows:
        staging.replace(rows)
    return staging.read()


def append_files(
    files: DataFrame,
    warehouse: Warehouse,
    dataset: Dataset,
    target: TableSpec,
    column_list: Sequence[str],
) -> None:
    """Append a dataset's accepted files to the listed columns of ``target``."""
    table = warehouse.table(target)
    table.require_columns(column_list)
    if len(column_list) != len(dataset.header):
        raise ValueError(f"{dataset.name} files have {len(dataset.header)} fields")
    with _stage_accepted_rows(files, warehouse, dataset) as rows:
        table.append_columns(rows.drop("slot"), column_list)


def validate_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count each file's invalid records by error type, and quarantine those records."""
    inspected = checkpoint(landed_files.inspect_files(files))
    errors = inspected.select(
        "file_id", "file_path", F.explode("offences").alias("offence")
    )
    reason = landed_files.first_error_type(F.col("offence")).alias("reason")
    warehouse.table(INVALID_RECORDS).replace(errors.select("*", "offence.*", reason))
    error_counts = [
        F.size(F.array_remove(F.col("offences")[error_type], False))
        .cast("bigint")
        .alias(error_type)
        for error_type in landed_files.ERROR_TYPES
    ]
    accepted = (F.size("offences") == 0).alias("accepted")
    return inspected.select("file_id", "dataset", "data_rows", *error_counts, accepted)


def load_day_files(
    documents: DataFrame,
    warehouse: Warehouse,
    metric: str,
    target: TableSpec,
    column_list: Sequence[str],
) -> None:
    """Land a metric's daily documents as CSV and append them to ``target``'s listed columns."""
    table = warehouse.table(target)
    landing = warehouse.table(day_landing_spec(metric))
    table.require_columns(column_list)
    with cached(
        day_files.validate_documents(documents.filter(F.col("metric") == metric))
    ) as validated:
        warehouse.table(REJECTED_DAY_FILES).replace(
            validated.filter(F.col("reason").isNotNull())
        )
        records = validated.filter(F.col("reason").isNull()).select(F.inline("records"))
        readings = records.select(*cast_fields(records, READINGS.columns))
        landing.replace(readings.toDF(*datasets.READING_HEADER))
    landed = landing.rows().toDF(*READINGS.columns)
    table.append_columns(
        landed.select(*cast_fields(landed, READINGS.columns)), column_list
    )
