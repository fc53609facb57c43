"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

Each text is modelled as a probability distribution over its shingles. The probability Jaccard
similarity of two such distributions (Moulton and Jiang, ICDM 2018) equals the standard Jaccard index
when no shingle repeats. With ProbMinHash (Ertl, TKDE 2020), the per-register collision probability
of two signatures is exactly that similarity.
"""

from typing import NamedTuple

import numpy as np

from lotwise.llm import buffers
from lotwise.llm.buffers import ODD_MULTIPLIER, Texts, mix64

# Prevents floating-point error from rejecting a similarity that equals the threshold.
TOLERANCE = 1e-9


class Bags(NamedTuple):
    """One bag per text, holding its sorted distinct shingles with weights that sum to 1."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> "Bags":
        """Build bags of ``shingle_size``-word shingles. Shorter or empty texts yield one shingle."""
        words = texts.lowered().words()
        counts = np.maximum(np.diff(words.bounds) - shingle_size + 1, 1)
        bounds = buffers.counts_to_bounds(counts)
        text_ids = buffers.bounds_to_group_ids(bounds)
        starts = buffers.concat_ranges(words.bounds[:-1], counts)
        ends = np.minimum(starts + shingle_size, words.bounds[1:][text_ids])
        shingles = buffers.hash_spans(words.hashes(), starts, ends)
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        run_bounds = buffers.find_run_bounds(text_ids, shingles)
        run_starts = run_bounds[:-1]
        weights = np.diff(run_bounds) / counts[text_ids[run_starts]]
        return cls(shingles[run_starts], weights, np.searchsorted(run_starts, bounds))

    def part(self, start: int, end: int) -> "Bags":
        """Return the bags from index ``start`` (inclusive) to ``end`` (exclusive)."""
        entries = slice(self.bounds[start], self.bounds[end])
        return Bags(
            self.shingles[entries],
            self.weights[entries],
            self.bounds[start : end + 1] - entries.start,
        )

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag."""
        entry_hashes = mix64(
            mix64(self.shingles + np.uint64(seed)) ^ self.weights.view(np.uint64)
        )
        return np.add.reduceat(entry_hashes, self.bounds[:-1]).view(np.int64)


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute each bag's ProbMinHash signature: the earliest-arriving shingle in each register.

    Each shingle seeds a Poisson process with its weight as the rate; each arrival picks a register.
    The process stops once its time exceeds every register minimum, usually after one arrival.
    """
    num_bags = len(bags.bounds) - 1
    min_arrivals = np.full(num_bags * num_registers, np.inf)
    signatures = np.zeros(num_bags * num_registers, np.uint64)
    shingles = bags.shingles
    rates = bags.weights
    bag_ids = buffers.bounds_to_group_ids(bags.bounds)
    last_arrivals = np.zeros(len(shingles))
    num_drawn = 0
    while len(shingles):
        # Short texts have few shingles and need many arrivals, so increase the draws per pass.
        draws = np.arange(
            num_drawn + 1, num_drawn + num_drawn // 2 + 2, dtype=np.uint64
        )[:, None]
        bits = mix64(shingles + draws * np.uint64(ODD_MULTIPLIER))
        uniform = ((bits >> 24).view(np.int64) + 0.5) / 2**40
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / rates
        register_idx = bag_ids * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_arrivals, register_idx.ravel(), arrivals.ravel())
        is_min = arrivals == min_arrivals[register_idx]
        signatures[register_idx[is_min]] = np.broadcast_to(shingles, is_min.shape)[
            is_min
        ]

        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(num_bags, -1).max(axis=1)[bag_ids]
        )
        shingles = shingles[active]
        rates = rates[active]
        bag_ids = bag_ids[active]
        last_arrivals = arrivals[-1, active]
        num_drawn += len(draws)
    return signatures.reshape(num_bags, num_registers)


def compute_band_keys(bags: Bags, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute each bag's LSH keys by hashing every band of ``rows_per_band`` registers."""
    salts = mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
    registers = mix64(compute_signatures(bags, num_bands * rows_per_band) ^ salts)
    return registers.reshape(-1, num_bands, rows_per_band).sum(axis=2).view(np.int64)


def similarity(left: Bags, right: Bags) -> float:
    """Return the exact probability Jaccard similarity of two single bags."""
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx][order]
    y = right.weights[right_idx][order]
    # Shingle i contributes 1 / sum over j of max(x_j / x_i, y_j / y_i). When sorted by x / y, the
    # first term is the maximum for shingles after i, and the second for those up to i.
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (np.cumsum(y) + 1 - y.sum()) / y))
    )


def merge_similar(
    bags: Bags,
    cluster_ids: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Merge the clusters of every similar probe-target pair, keeping the smallest cluster ID.

    ``is_probe`` and ``is_target`` are masks over the bags. Bags already in the same cluster are not
    compared. If two bags have total weights ``s`` and ``t`` on shared shingles, their similarity is
    at most ``1 / (1/s + 1/t - 1)``, which prunes most other pairs before the exact computation.
    """
    _, shingle_ids, doc_freqs = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    starts = bags.bounds[:-1]
    sizes = np.diff(bags.bounds)
    shared_weights = np.add.reduceat(
        bags.weights * (doc_freqs[shingle_ids] > 1), starts
    )
    min_similarity = threshold - TOLERANCE

    def may_reach_threshold(s: np.ndarray, t: np.ndarray) -> np.ndarray:
        return s * t > min_similarity * (s + t - s * t)

    cluster_ids = cluster_ids.copy()
    is_pending = is_target.copy()
    weight_lookup = np.zeros(len(doc_freqs))
    for probe in np.flatnonzero(is_probe & (shared_weights >= min_similarity)):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (cluster_ids != cluster_ids[probe]))
        candidates = candidates[
            may_reach_threshold(shared_weights[probe], shared_weights[candidates])
        ]
        if not len(candidates):
            continue
        probe_entries = slice(starts[probe], starts[probe] + sizes[probe])
        candidate_entries = buffers.concat_ranges(starts[candidates], sizes[candidates])
        offsets = buffers.counts_to_bounds(sizes[candidates])[:-1]
        weight_lookup[shingle_ids[probe_entries]] = bags.weights[probe_entries]
        probe_weights = weight_lookup[shingle_ids[candidate_entries]]
        weight_lookup[shingle_ids[probe_entries]] = 0
        candidate_overlap = np.add.reduceat(
            bags.weights[candidate_entries] * (probe_weights > 0), offsets
        )
        for candidate in candidates[
            may_reach_threshold(
                np.add.reduceat(probe_weights, offsets), candidate_overlap
            )
        ]:
            low_id, high_id = sorted((cluster_ids[probe], cluster_ids[candidate]))
            pair = bags.part(probe, probe + 1), bags.part(candidate, candidate + 1)
            if low_id != high_id and similarity(*pair) >= min_similarity:
                cluster_ids[cluster_ids == high_id] = low_id
    return cluster_ids
