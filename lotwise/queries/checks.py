"""Data quality checks and profiling. With ``enforcing``, a failed check raises an error."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotwise.analytics import counters, coverage
from lotwise.operators import profiling, quality
from lotwise.operators.dimensions import get_reports_at_latest_snapshot
from lotwise.operators.rows import get_latest_snapshot, union_labelled
from lotwise.plans import lake, landing, summaries
from lotwise.sources.inputs import SCHEMAS, Inputs
from lotwise.warehouse import Warehouse, star


def validate_payloads(
    spark: SparkSession, data_dir: str, enforcing: bool = False
) -> DataFrame:
    """Validate the status, schema and values of every archived response."""
    responses = Inputs(spark, data_dir).responses
    return landing.validate_payloads(responses, Warehouse.scratch(spark), enforcing)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records in each landed CSV file that would cause the file to be rejected."""
    return lake.validate_files(
        Inputs(spark, data_dir).landing_files, Warehouse.scratch(spark)
    )


def reconcile_facts(
    spark: SparkSession, data_dir: str, enforcing: bool = False
) -> DataFrame:
    """Reconcile each load's staged row count with the fact table's row count for that slot."""
    staged_dfs = Inputs(spark, data_dir).staged_facts
    results = {
        fact.name: quality.reconcile_loads(df) for fact, df in staged_dfs.items()
    }
    report = union_labelled("fact", results)
    return quality.enforce(report, "the fact count check") if enforcing else report


def reconcile_dimensions(
    spark: SparkSession, data_dir: str, enforcing: bool = False
) -> DataFrame:
    """Reconcile each monthly snapshot's staged IDs with the dimension built from it."""
    inputs = Inputs(spark, data_dir)
    report = quality.reconcile_snapshots(
        {
            star.CARPARK_DIMENSION: inputs.carparks,
            star.STATION_DIMENSION: inputs.stations,
        }
    )
    return quality.enforce(report, "the dimension count check") if enforcing else report


def table_counts(
    spark: SparkSession, data_dir: str, enforcing: bool = False
) -> DataFrame:
    """Compute exact row, non-null and distinct counts for every column of the staged tables.

    A missing table is always an error.
    """
    inputs = Inputs(spark, data_dir)
    try:
        staged_dfs = {
            name: inputs.read(name) for name in SCHEMAS if name.startswith("staged_")
        }
    except AnalysisException as exc:
        raise quality.QualityError(f"a staged table cannot be read: {exc}") from exc
    counts = {
        name: profiling.compute_column_counts(df) for name, df in staged_dfs.items()
    }
    report = union_labelled("table_name", counts)
    return (
        quality.enforce(report, "the check for rows", "has_rows")
        if enforcing
        else report
    )


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric measure."""
    inputs = Inputs(spark, data_dir)
    return profiling.describe(
        {
            "temperature": inputs.temperature,
            "rainfall": inputs.rainfall,
            "lots_available": inputs.availability,
            "total_lots": inputs.availability,
        }
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the three dimensions; Parquet cannot enforce keys."""
    inputs = Inputs(spark, data_dir)
    reports = get_reports_at_latest_snapshot(inputs.availability, inputs.carparks)
    violations = {
        "time": quality.find_key_violations(inputs.availability, "date_time"),
        "weather_stations": quality.find_key_violations(
            get_latest_snapshot(inputs.stations), "station_id"
        ),
        "carpark": quality.find_carpark_key_violations(
            get_latest_snapshot(inputs.carparks), reports
        ),
    }
    return union_labelled("table_name", violations)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carparks and stations that appear in the facts but not in the current dimensions."""
    inputs = Inputs(spark, data_dir)
    snapshots = {"carpark_id": inputs.carparks, "station_id": inputs.stations}
    orphans = {
        fact.name: quality.find_orphan_keys(df, snapshots[fact.entity], fact.entity)
        for fact, df in inputs.staged_facts.items()
    }
    return union_labelled("fact", orphans)


def missing_slot_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slot ranges that were never loaded for each fact, for use in backfills."""
    staged_dfs = Inputs(spark, data_dir).staged_facts
    return coverage.missing_slot_ranges(
        {fact.name: df for fact, df in staged_dfs.items()}
    )


def approx_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting carparks and reports per day, month and overall from sketches."""
    warehouse = Warehouse.scratch(spark)
    summaries.store_coverage_sketches(warehouse, Inputs(spark, data_dir).availability)
    return coverage.roll_up_sketches(
        warehouse.table(summaries.COVERAGE_SKETCHES).rows()
    )


def counter_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise implausible, missing, duplicate and late lot reports per carpark and day."""
    return counters.compute_daily_quality(Inputs(spark, data_dir).availability)


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lot counters that report the same number of available lots for six hours or more."""
    return counters.find_stuck_counters(Inputs(spark, data_dir).availability)


def capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every change in carpark capacity, which the dimension captures only once a month."""
    return counters.capacity_changes(Inputs(spark, data_dir).availability)
