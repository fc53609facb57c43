"""Vectorized word splitting and hashing for texts stored in one contiguous byte buffer.

*Bounds* are the ``n + 1`` ascending offsets, from 0, that divide a flat array into ``n`` groups.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def make_byte_mask(included: bytes) -> bytes:
    """Build a lookup table for :meth:`Texts.mask` that selects the given bytes."""
    return bytes(value in included for value in range(256))


def make_inverted_byte_mask(excluded: bytes) -> bytes:
    """Build a lookup table for :meth:`Texts.mask` that selects all but the given bytes."""
    return bytes(value not in excluded for value in range(256))


NOT_WHITE_SPACE = make_inverted_byte_mask(WHITE_SPACE)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch of texts; ``bounds`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        return hash_spans(self.data, self.starts, self.ends)


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def translated(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), np.uint8)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes selected by ``lookup_table``."""
        return self.translated(lookup_table).view(bool)

    def words(self, lookup_table: bytes = NOT_WHITE_SPACE) -> WordSpans:
        """Split into words: maximal runs of selected bytes that never cross a text boundary."""
        in_word = self.mask(lookup_table)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_group_ids(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the group ids of the elements at ``positions``."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per group. Empty groups sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=np.int64)
    return sums


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign zero-based, collision-free ids to distinct pairs of 31-bit integers."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each ``values[start:end]``."""
    powers = np.cumprod(np.full(len(values) + 1, ODD_MULTIPLIER, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[:-1], out=prefix_sums[1:])
    # Scale each span as if it started at the end of the array, then shift it back to offset 0
    # with a single modular inverse.
    inverse_power = np.uint64(pow(ODD_MULTIPLIER, -len(values), 2**64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * inverse_power
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with the raw bytes of each group of ``values``."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
