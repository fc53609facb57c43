"""Read and write warehouse tables using Spark's file sources.

Each table supports one writer at a time. Appends and full overwrites are plain Spark writes.
Updating existing rows needs more care: Spark swaps partition directories one at a time, so a
failure midway could lose data. :meth:`Table.rewrite` therefore stages the new rows as a draft
first, and a marker file flags the draft as pending until the swap is complete.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import clock
from lotwise.runtime import scratch_folder, get_shuffle_partitions
from lotwise.warehouse.folder import Folder
from lotwise.warehouse.spec import PartitionValue, TableSpec, to_ddl

Partitions = Collection[PartitionValue]

_PENDING = "pending"
# Up to this many existence checks are cheaper than listing every partition of a long history.
_MAX_PARTITION_LOOKUPS = 4


@dataclass(frozen=True)
class Warehouse:
    """A storage location for tables, models and streaming checkpoints."""

    spark: SparkSession
    location: str

    def __post_init__(self) -> None:
        if not self.location:
            raise ValueError("a warehouse needs a location")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse location."""
        return "/".join([self.location.rstrip("/"), *parts])

    def table(self, spec: TableSpec) -> "Table":
        """Return the table for ``spec``. It reads as empty until it is first written."""
        return Table(self, spec)

    def replace_as(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with the data and schema of ``df``, and read it back."""
        table = self.table(TableSpec(name, dict(df.dtypes)))
        table.replace(df)
        return table.rows()


class Table:
    """A file-based table. For methods that take ``partitions``, ``None`` means the whole table."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.path = warehouse.path(spec.name)
        self._folder = Folder(self.spark, self.path)
        self._draft_path = warehouse.path("_drafts", spec.name, "rows")
        self._notes = Folder(self.spark, warehouse.path("_drafts", spec.name))

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._folder.exists()

    def partitions(self) -> list[PartitionValue]:
        """List the table's partition values, parsed from its directory names."""
        prefix = f"{self.spec.partition.name}="
        entry_names = {*self._folder.names(), *(self._pending() or ())}
        return [
            self.spec.partition.value(name)
            for name in sorted(entry_names)
            if name.startswith(prefix)
        ]

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values of ``df``."""
        partitions_df = df.selectExpr(self.spec.partition.expression).distinct()
        return [value for (value,) in partitions_df.collect()]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read ``partitions``, including the lineage and partition columns.

        Files in other partitions are not listed. After an interrupted rewrite, the affected
        partitions are read from the pending draft.
        """
        pending_dirs = self._pending()
        if pending_dirs is None:
            return self._scan(partitions)
        draft_df = self._draft()
        if self.spec.partition is None:
            return draft_df
        requested = self.partitions() if partitions is None else partitions
        partition_column = F.col(self.spec.partition.name)
        pending_df = draft_df.filter(
            partition_column.isin(*requested)
            | (partition_column.isNull() & F.lit(None in requested))
        )
        unaffected_partitions = [
            value
            for value in requested
            if self.spec.partition.folder(value) not in pending_dirs
        ]
        return self._scan(unaffected_partitions).unionByName(pending_df)

    def read_at(self, time_column: str, timestamps: Collection[datetime]) -> DataFrame:
        """Read the rows at ``timestamps``. The table must be date-partitioned on ``time_column``."""
        return self.read({ts.date() for ts in timestamps}).filter(
            clock.is_any_of(time_column, timestamps)
        )

    def rows(self) -> DataFrame:
        """Read the whole table, selecting only the user-facing columns."""
        return self.read().select(*self.spec.columns)

    def append(self, df: DataFrame, ranges: int | None = None) -> None:
        """Append without deduplicating. ``ranges`` is the number of range partitions to sort."""
        self.recover()
        self._write(df, "append", ranges=ranges)

    def append_columns(self, df: DataFrame, column_names: Sequence[str]) -> None:
        """Append ``df`` to ``column_names`` by position, leaving the other columns null."""
        self.require_columns(column_names)
        null_columns = {
            name: F.lit(None) for name in self.spec.columns if name not in column_names
        }
        self.append(df.toDF(*column_names).withColumns(null_columns))

    def insert_values(self, column_names: Sequence[str], *values: Sequence) -> None:
        """Append a few literal rows, like SQL's ``INSERT INTO table (column_names) VALUES ...``."""
        self.require_columns(column_names)

        def to_typed_literal(name: str, value: object) -> Column:
            column = (
                clock.timestamp_lit(value)
                if isinstance(value, datetime)
                else F.lit(value)
            )
            return column.cast(self.spec.columns[name]).alias(name)

        row_structs = [
            F.struct(
                *(
                    to_typed_literal(*field)
                    for field in zip(column_names, row, strict=True)
                )
            )
            for row in values
        ]
        self.append_columns(
            self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*row_structs))),
            column_names,
        )

    def require_columns(self, column_names: Sequence[str]) -> None:
        """Raise ``ValueError`` if ``column_names`` contains unknown or duplicate columns."""
        unknown_columns = [
            name for name in column_names if name not in self.spec.columns
        ]
        if unknown_columns:
            raise ValueError(
                f"{self.spec.name} has no column {', '.join(unknown_columns)}"
            )
        if len(set(column_names)) < len(column_names):
            raise ValueError(f"a column of {self.spec.name} is listed twice")

    def replace(self, df: DataFrame, ranges: int | None = None) -> None:
        """Overwrite the whole table with ``df``, which may be empty but must not read from it."""
        self.recover()
        self._write(df, "overwrite", ranges=ranges)

    def recreate(self) -> None:
        """Drop the table and its data, then recreate it empty with its schema persisted."""
        self.replace(self._empty())
        if self.spec.partition:
            self._empty_folder(self.spec.partition.folder(None))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions | None = None,
        *,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
        file_number: Column | None = None,
    ) -> None:
        """Atomically replace the rows in ``partitions`` with ``transform(stored_df)``.

        Output rows must belong to these partitions or to new ones. ``verify(stored_df, draft_df)``
        may raise to abort the rewrite. ``file_number`` assigns rows to files within a partition.
        """
        self.recover()
        partition = self.spec.partition
        if partition and partitions is None:
            partitions = self.partitions()
        if partition and not partitions:
            return
        stored_df = self._scan(partitions)
        existing_dirs = self._present(partitions) if partition else []
        if not (existing_dirs if partition else self.exists()):
            self._overwrite(transform(stored_df), file_number)
            return
        self._conformed(transform(stored_df)).write.mode("overwrite").parquet(
            self._draft_path
        )
        if verify:
            verify(stored_df, self._draft())
        nonempty_dirs = (
            map(partition.folder, self.partitions_of(self._draft()))
            if partition
            else []
        )
        has_rows_by_dir = dict.fromkeys(existing_dirs, False) | dict.fromkeys(
            nonempty_dirs, True
        )
        self._notes.write_note(_PENDING, json.dumps(has_rows_by_dir))
        self.recover(file_number)

    def delete(self, condition: Column, partitions: Partitions | None = None) -> None:
        """Delete the rows matching ``condition``, rewriting only the affected partitions."""
        self.recover()
        if partitions is None or self._present(partitions):
            affected_partitions = self.partitions_of(
                self._scan(partitions).filter(condition)
            )
            self.rewrite(
                lambda stored_df: stored_df.filter(~condition.eqNullSafe(True)),
                affected_partitions,
            )

    def replace_where(
        self, condition: Column, df: DataFrame, partitions: Partitions
    ) -> None:
        """Delete the rows in ``partitions`` that match ``condition``, then append ``df``.

        This is idempotent if the new rows also match the condition.
        """
        self.delete(condition, partitions)
        self.append(df)

    def recover(self, file_number: Column | None = None) -> None:
        """Commit the pending draft, if there is one. Called at the start of every write."""
        pending_dirs = self._pending()
        if pending_dirs is None:
            return
        self._overwrite(self._draft(), file_number)
        for partition_dir, has_rows in pending_dirs.items():
            if not has_rows:
                self._empty_folder(partition_dir)
        self._notes.write_note(_PENDING, "")

    def discard_draft(self) -> None:
        """Free the storage used by the last draft, which is otherwise kept until the next rewrite."""
        self.recover()
        self._empty().write.mode("overwrite").parquet(self._draft_path)

    def _pending(self) -> dict[str, bool] | None:
        """Return ``{partition_dir: has_rows}`` for the pending rewrite, if there is one."""
        try:
            return json.loads(self._notes.read_note(_PENDING))
        except json.JSONDecodeError:
            # The marker is empty after a swap, and can only be partially written before one starts.
            return None

    def _present(self, partitions: Partitions) -> list[str]:
        requested_dirs = set(map(self.spec.partition.folder, partitions))
        if len(requested_dirs) <= _MAX_PARTITION_LOOKUPS:
            return sorted(filter(self._folder.has, requested_dirs))
        return sorted(requested_dirs.intersection(self._folder.names()))

    def _scan(self, partitions: Partitions | None) -> DataFrame:
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{partition_dir}"
                for partition_dir in self._present(partitions)
            ]
        if not paths:
            return self._empty()
        column_types = self.spec.stored_columns
        reader = self.spark.read.options(**self.spec.options, basePath=self.path)
        return reader.load(paths, self.spec.file_format, to_ddl(column_types))

    def _draft(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.spec.stored_columns)).parquet(
            self._draft_path
        )

    def _empty(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.stored_columns.items()
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the storage schema exactly."""
        source_exprs = dict.fromkeys(self.spec.lineage.keys() - set(df.columns), "NULL")
        if self.spec.partition:
            source_exprs[self.spec.partition.name] = self.spec.partition.expression
        cast_exprs = [
            f"CAST({source_exprs.get(name, f'`{name}`')} AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.stored_columns.items()
        ]
        return df.selectExpr(*cast_exprs)

    def _overwrite(self, df: DataFrame, file_number: Column | None) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._write(
            df, "overwrite", "dynamic" if self.spec.partition else "static", file_number
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partition_overwrite_mode: str = "static",
        file_number: Column | None = None,
        ranges: int | None = None,
    ) -> None:
        df = self._conformed(df)
        partition_columns = [self.spec.partition.name] if self.spec.partition else []
        if file_number is not None:
            df = df.repartition(
                get_shuffle_partitions(self.spark), *partition_columns, file_number
            )
        elif ranges:
            df = df.repartitionByRange(ranges, *partition_columns, *self.spec.order)
        elif partition_columns and self.spec.rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", *partition_columns)
        if self.spec.order:
            df = df.sortWithinPartitions(*partition_columns, *self.spec.order)
        writer = df.write.options(
            **self.spec.options, partitionOverwriteMode=partition_overwrite_mode
        )
        writer.save(self.path, self.spec.file_format, mode, partition_columns or None)

    def _empty_folder(self, partition_dir: str) -> None:
        """Overwrite a partition with an empty file, as dynamic overwrite skips empty partitions."""
        writer = (
            self._empty()
            .drop(self.spec.partition.name)
            .write.options(**self.spec.options)
        )
        writer.save(f"{self.path}/{partition_dir}", self.spec.file_format, "overwrite")
