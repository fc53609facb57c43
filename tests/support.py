"""Helpers for building small inputs, and for comparing results with SQL and with literal rows."""

import io
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lotwise.queries.catalog import get_reference_sql
from lotwise.sources.inputs import SCHEMAS
from lotwise.warehouse import columns

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_data_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def time(text: str) -> datetime:
    """Parse an ISO 8601 string into a wall-clock datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from literal rows.

    ``schema`` is either a DDL string of primitive columns or the name of an input table.
    """
    column_types = columns(SCHEMAS.get(schema, schema))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from literal rows. See :func:`make_arrow_table` for ``schema``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def list_data_files(path: str) -> set[Path]:
    """Recursively list the data files under a local directory."""
    return set(Path(path).rglob("part-*"))


@contextmanager
def setting(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config option."""
    original_value = spark.conf.get(option)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        spark.conf.set(option, original_value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, query_name: str, folder: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of the query's reference SQL."""
    assert_same_table(df.toArrow(), run_sql(get_reference_sql(query_name), folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _in_order(actual), _in_order(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i in range(len(actual_col))
                if not actual_col[i].equals(expected_col[i])
            )
            actual_row, expected_row = (
                table.slice(index, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def _in_order(table: pa.Table) -> pa.Table:
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        n: pc.round(table[n], 7) for n in table.column_names if n not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def collect_multiset(df: DataFrame, *cols: str) -> Counter:
    """Collect a small DataFrame as a multiset of tuples, optionally selecting only ``cols``."""
    return Counter(map(tuple, (df.select(*cols) if cols else df).collect()))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    assert collect_multiset(df) == Counter(expected)
