"""Two-stage, depth-limited suffix array construction for a single shard.

Only S-type suffixes (those smaller than their successor) are sorted by comparison. The order of the
rest is induced from them in one scan over the first-byte buckets (Itoh and Tanaka, SPIRE
1999; Ko and Aluru, CPM 2003).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lotwise.llm.buffers import concat_ranges, find_run_bounds

_COMPARISON_BATCH_SIZE = 1 << 12


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a non-empty text, sorted by their first ``depth`` bytes.

    The text is treated as zero-padded. The order of ties at that depth is unspecified.
    """
    run_bounds = find_run_bounds(text)
    run_bytes = text[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    s_suffixes = np.flatnonzero(is_s_type)

    prefixes = pa.py_buffer(_prefix_windows(text, depth)[s_suffixes].ravel())
    keys = pa.Array.from_buffers(pa.binary(depth), len(s_suffixes), [None, prefixes])
    return _induced_sort(
        text,
        s_suffixes[pc.sort_indices(keys).to_numpy()],
        concat_ranges(0, run_lengths),
    )


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, up to ``depth``."""
    prefixes = _prefix_windows(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        is_mismatch = batch[1:] != batch[:-1]
        is_mismatch[:, depth] = True
        lcp[start : start + _COMPARISON_BATCH_SIZE] = is_mismatch.argmax(axis=1)
    return lcp


def _prefix_windows(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, offset_in_run: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at their bucket tails and induce the full suffix array."""
    bucket_sizes = np.bincount(text, minlength=256)
    tails = np.cumsum(bucket_sizes)
    heads = tails - bucket_sizes
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[concat_ranges(tails - s_counts, s_counts)] = s_suffixes

    next_slot = heads.copy()
    suffix_array[next_slot[text[-1]]] = len(text) - 1
    next_slot[text[-1]] += 1
    for byte in np.flatnonzero(bucket_sizes):
        # The ends of this byte's runs were already induced from lower buckets. Suffixes inside the
        # runs follow by distance from the run end, so even a very long run is placed in one step.
        run_ends = suffix_array[heads[byte] : next_slot[byte]]
        distances = concat_ranges(1, offset_in_run[run_ends])
        run_suffixes = np.repeat(run_ends, offset_in_run[run_ends]) - distances
        suffix_array[next_slot[byte] : next_slot[byte] + len(run_suffixes)] = (
            run_suffixes[np.argsort(distances, kind="stable")]
        )

        predecessors = suffix_array[heads[byte] : tails[byte]] - 1
        predecessors = predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        induced_counts = np.bincount(text[predecessors], minlength=256)
        suffix_array[concat_ranges(next_slot, induced_counts)] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        next_slot += induced_counts
    return suffix_array
