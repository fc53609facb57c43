"""Table specifications: schema, partitioning and sort order."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

PartitionValue = date | int | str | None

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PARSERS = {
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
    "string": str,
}


def columns(schema_ddl: str) -> dict[str, str]:
    """Names and types, in order, from text like ``"station_id string, rainfall double"``."""
    return dict(column.split() for column in schema_ddl.split(","))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True)
class Partition:
    """A table's partition column and the optional SQL expression that derives it.

    Tables are partitioned by calendar period or batch number. The partition count never grows
    with data volume, so a list of partitions is always small.
    """

    name: str
    data_type: str
    derived_from: str | None = None

    @property
    def expression(self) -> str:
        """The SQL expression that computes a row's partition value."""
        return f"CAST({self.derived_from or self.name} AS {self.data_type})"

    def folder(self, value: PartitionValue) -> str:
        """Return the Hive-style partition directory name for ``value``."""
        return f"{self.name}={_NULL_PARTITION_NAME if value is None else value}"

    def value(self, partition_dir: str) -> PartitionValue:
        """Parse the partition value from a directory name."""
        raw_value = partition_dir.removeprefix(f"{self.name}=")
        return (
            None
            if raw_value == _NULL_PARTITION_NAME
            else _PARTITION_PARSERS[self.data_type](raw_value)
        )


def by_date(time_column: str, name: str = "fact_date") -> Partition:
    """Define a partition column holding the calendar date of ``time_column``."""
    return Partition(name, "date", time_column)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema and storage layout of a table.

    ``columns`` is the user-facing schema. ``lineage`` columns record where rows came from so that
    jobs can be rerun; they are null when a writer does not supply them. ``order`` is the sort
    order within each file. ``rebalance`` shuffles rows by partition before writing, and can be
    disabled if each write touches only a few partitions.
    """

    name: str
    columns: Mapping[str, str]
    partition: Partition | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ()
    rebalance: bool = True
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Guard against path traversal, since replacing a table overwrites its directory.
        if not re.fullmatch(r"\w[\w.]*(/\w[\w.]*)*", self.name):
            raise ValueError(f"{self.name!r} does not name a folder inside a warehouse")

    @property
    def stored_columns(self) -> dict[str, str]:
        """The full storage schema, including lineage and partition columns."""
        partition_columns = (
            {self.partition.name: self.partition.data_type} if self.partition else {}
        )
        return {**self.columns, **self.lineage, **partition_columns}
