"""Apply NumPy transforms to a DataFrame in slices, so memory use is bounded by slice size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.llm.buffers import counts_to_bounds, find_run_bounds

SLICE_BYTES = 1 << 20
# Added to each row's payload size so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 32
_CONVERSION_BATCH_SIZE = 256

BatchTransform = Callable[[pa.RecordBatch], Sequence]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_slices(payload: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, ending each one as soon as it reaches ``size`` bytes."""
    byte_offsets = _cumulative_bytes(payload)
    start = 0
    while start < len(payload):
        end = min(
            int(np.searchsorted(byte_offsets, byte_offsets[start] + size)), len(payload)
        )
        yield slice(start, end)
        start = end


def map_slices(
    df: DataFrame,
    func: BatchTransform,
    schema: str,
    payload_col: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``size`` bytes. It must return the ``schema`` columns."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[payload_col], size):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=output_schema
                )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: BatchTransform,
    schema: str,
    payload_col: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_slices`, but rows with equal integer ``keys`` are adjacent and in one slice.

    Small groups share a slice. The caller is responsible for bounding the group size.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_group_aligned_batches(batches, keys, payload_col, size):
            yield pa.record_batch(list(func(batch)), schema=output_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for offset in range(0, len(batch), _CONVERSION_BATCH_SIZE):
            chunk = batch.slice(offset, _CONVERSION_BATCH_SIZE)
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into Arrow batches, flushing when the payload size reaches ``SLICE_BYTES``."""
    payload_index = schema.get_field_index(payload_col)
    rows = iter(rows)
    while True:
        buffer, size = [], 0
        for row in rows:
            buffer.append(row)
            size += len(row[payload_index]) + _ROW_OVERHEAD_BYTES
            if size >= SLICE_BYTES:
                break
        if not buffer:
            return
        yield pa.record_batch(
            [list(column) for column in zip(*buffer, strict=True)], schema=schema
        )


def _iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], payload_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = find_run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
        offsets = _cumulative_bytes(batch[payload_col])[group_starts]
        start = 0
        # Always carry over the last group, since it may continue in the next batch.
        while (end := np.searchsorted(offsets, offsets[start] + size)) < len(
            group_starts
        ):
            yield batch[group_starts[start] : group_starts[end]]
            start = end
        remainder = batch[group_starts[start] :]
    if remainder is not None:
        yield remainder


def _cumulative_bytes(payload: pa.Array) -> np.ndarray:
    return counts_to_bounds(
        pc.binary_length(payload).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
