"""Fault injection helpers that interrupt jobs at specific points."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from lotwise.warehouse import Table, TableSpec


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_during_swap(spec: TableSpec) -> Iterator[None]:
    """Fail a table rewrite after the old rows are deleted but before the new ones are written."""
    original_overwrite = Table._overwrite

    def failing_overwrite(table: Table, df: DataFrame, *args) -> None:
        if table.spec.name != spec.name:
            return original_overwrite(table, df, *args)
        if spec.partition:
            for value in table.partitions_of(df):
                table._empty_folder(spec.partition.folder(value))
        else:
            original_overwrite(table, df.limit(0), *args)
        raise Stopped

    with patch.object(Table, "_overwrite", failing_overwrite):
        yield


@contextmanager
def stop_before_append(spec: TableSpec) -> Iterator[None]:
    """Fail a job just before it appends to the given table."""
    original_append = Table.append

    def failing_append(table: Table, df: DataFrame) -> None:
        if table.spec.name == spec.name:
            raise Stopped
        original_append(table, df)

    with patch.object(Table, "append", failing_append):
        yield
