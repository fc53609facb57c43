"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

A *window* is a substring of ``length`` bytes. Identical windows must end up in the same suffix
array, but the corpus does not fit in one task, so windows are partitioned by content:

1. A window's *anchor* (its minimizer) is the minimum hash of its shorter substrings. Identical
   windows have the same anchor, and adjacent windows usually do too, which keeps the shuffle small.
2. A window with a unique anchor cannot be a duplicate. The rest are partitioned by the anchor's
   *home*, a shard key derived from one of the text chunks that contain it. All anchors of a copied
   passage have the same home, so the passage is shuffled as one contiguous region.
3. Each shard is suffix-sorted. Adjacent suffixes with a common prefix of ``length`` bytes are
   identical windows, and all but the earliest are duplicates. Hashes are only used for
   partitioning; matches are determined by comparing bytes.
4. An oversized shard is split into parts that are sorted separately. The remaining windows are
   reprocessed with longer anchors, which separates windows that only share a frequent line.
"""

from functools import partial, reduce
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm import buffers
from lotwise.llm.batches import map_groups, map_slices
from lotwise.llm.buffers import Texts
from lotwise.llm.suffix_array import build_lcp_array, build_suffix_array
from lotwise.llm.tables import (
    Store,
    select_id_and_text,
    deduplicate_by_id,
    stored,
    with_text,
    workspace,
)

# A chunk (piece) holds bytes of document ``doc_id`` from offset ``start``. ``first`` and ``last``
# are zero-based window indices within the chunk. Each window belongs to only one chunk.
_PIECE_KEY = ["doc_id", "start"]
_ANCHORS_SCHEMA = (
    "anchor long, doc_id long, start int, first int, last int, recurs boolean"
)
_CLASSIFIED_RANGES_SCHEMA = (
    "doc_id long, start int, end int, repeated boolean, bytes binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
# Small enough that arrays using eight bytes per byte of text fit in the CPU cache.
_SLICE_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then start offset. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. The result is exact.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the ``kept`` UTF-8
    bytes, which may contain partial characters. Each suffix array covers at most about
    ``shard_bytes``. Null text is treated as empty, and other columns are ignored. Null and
    duplicate ids are handled by :func:`lotwise.llm.tables.deduplicate_by_id`. Empty input produces
    empty output.
    """
    if shard_bytes < 8 * length:
        raise ValueError("a shard must hold at least eight strings")
    texts = deduplicate_by_id(select_id_and_text(docs))
    texts = texts.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    anchor_lengths = chain([(length + 2) // 3, (3 * length + 3) // 4], repeat(length))

    with workspace(docs.sparkSession) as store:
        pieces, repeats_by_pass = _pieces(texts, length, shard_bytes // 8), []
        for seed, anchor_length in enumerate(anchor_lengths):
            regions = _find_candidate_regions(pieces, length, anchor_length, store)
            classified_ranges = store(
                _classify_ranges(
                    pieces,
                    _split_oversized_shards(regions, shard_bytes, seed, store),
                    length,
                )
            )
            repeats_by_pass.append(classified_ranges.filter("repeated"))
            pieces = classified_ranges.filter(~F.col("repeated")).select(
                *_PIECE_KEY, "bytes"
            )
            if pieces.count() == 0:
                break
        repeats = reduce(DataFrame.union, repeats_by_pass).groupBy("doc_id")
        repeats = stored(
            repeats.agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
        )
    return map_slices(
        texts.join(repeats, "doc_id", "left"),
        _cut,
        _RESULT_SCHEMA,
        "bytes",
        _SLICE_BYTES,
    )


def deduplicate_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """Apply :func:`remove_repeated_substrings` to ``text``, keeping all other columns.

    Partially removed characters are dropped entirely. Null text becomes an empty string.
    """
    docs = deduplicate_by_id(docs)
    changed_docs = remove_repeated_substrings(docs, length).filter(
        F.size("removed") > 0
    )
    changed_docs = stored(
        map_slices(
            changed_docs, _decode_retained_text, "doc_id long, kept string", "kept"
        )
    )
    text = F.coalesce(changed_docs["kept"], docs["text"], F.lit(""))
    return with_text(docs.join(changed_docs, "doc_id", "left"), text).drop(
        changed_docs["kept"]
    )


def _decode_retained_text(docs: pa.RecordBatch) -> list:
    """Decode retained segments separately so partial characters cannot combine into a new one."""
    texts = []
    for kept_bytes, removed_spans in zip(
        docs["kept"].to_pylist(), docs["removed"].to_pylist(), strict=True
    ):
        cumulative_removed = accumulate(
            span["end"] - span["start"] for span in removed_spans
        )
        split_offsets = [
            span["end"] - n_removed
            for span, n_removed in zip(removed_spans, cumulative_removed, strict=True)
        ]
        segments = (
            kept_bytes[start:end]
            for start, end in pairwise([0, *split_offsets, len(kept_bytes)])
        )
        texts.append("".join(segment.decode(errors="ignore") for segment in segments))
    return [docs["doc_id"], texts]


def _pieces(texts: DataFrame, length: int, max_windows: int) -> DataFrame:
    """Split texts into overlapping chunks of at most ``max_windows`` windows."""
    last_start = F.length("bytes") - length
    start = F.explode(F.sequence(F.lit(0), last_start, F.lit(max_windows)))
    exploded = texts.filter(last_start >= 0).withColumn("start", start)
    return exploded.withColumn(
        "bytes", F.substring("bytes", F.col("start") + 1, max_windows + length - 1)
    )


def _find_candidate_regions(
    pieces: DataFrame, length: int, anchor_length: int, store: Store
) -> DataFrame:
    """Find maximal runs of candidate duplicate windows sharing a ``home``, with their ``size``."""
    compute_anchors = partial(
        _compute_anchors, length=length, anchor_length=anchor_length
    )
    anchors = store(
        map_slices(pieces, compute_anchors, _ANCHORS_SCHEMA, "bytes", _SLICE_BYTES)
    )
    anchor_shards = anchors.groupBy("anchor").agg(
        F.min(
            F.col("doc_id").bitwiseXOR(F.shiftleft(F.col("start").cast("long"), 32))
        ).alias("home"),
        F.sum(1 + F.col("recurs").cast("int")).alias("uses"),
    )
    # Both sides are materialised so Spark's skew join handling can split up frequent anchors.
    runs = anchors.join(store(anchor_shards.filter("uses > 1").drop("uses")), "anchor")

    window_spec = Window.partitionBy(*_PIECE_KEY).orderBy("first")

    def can_merge(
        shard_key: Column, last: Column, next_shard_key: Column, next_first: Column
    ) -> Column:
        return F.coalesce(
            (shard_key == next_shard_key) & (last + 1 == next_first), F.lit(False)
        )

    shard_key = F.col("home")
    first = F.col("first")
    last = F.col("last")
    is_start = ~can_merge(
        F.lag(shard_key).over(window_spec),
        F.lag(last).over(window_spec),
        shard_key,
        first,
    )
    is_end = ~can_merge(
        shard_key,
        last,
        F.lead(shard_key).over(window_spec),
        F.lead(first).over(window_spec),
    )
    boundary_runs = runs.withColumns({"opens": is_start, "closes": is_end}).filter(
        "opens OR closes"
    )
    size = (
        F.when(F.col("closes"), last).otherwise(F.lead(last).over(window_spec))
        - first
        + length
    )
    return store(
        boundary_runs.withColumn("size", size)
        .filter("opens")
        .select(*_PIECE_KEY, shard_key, first, "size")
    )


def _compute_anchors(pieces: pa.RecordBatch, length: int, anchor_length: int) -> list:
    """Return one row per run of consecutive windows with the same anchor."""
    data, bounds = Texts.of(pieces["bytes"])
    min_hashes = buffers.hash_spans(
        data, slice(None, -anchor_length), slice(anchor_length, None)
    )
    hashes = min_hashes
    width = length - anchor_length + 1
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_limits = bounds[1:] - length + 1
    first_idx = np.union1d(buffers.find_run_bounds(min_hashes)[:-1], bounds[:-1])
    piece_idx = buffers.find_group_ids(bounds, first_idx)
    last_idx = (
        np.minimum(np.append(first_idx[1:], len(min_hashes)), window_limits[piece_idx])
        - 1
    )
    is_valid = first_idx <= last_idx
    piece_idx, first_idx, last_idx = (
        piece_idx[is_valid],
        first_idx[is_valid],
        last_idx[is_valid],
    )

    # Two windows in the same run can only be identical if the anchor substring recurs in the run.
    anchor_hits = np.flatnonzero(hashes[width - 1 :] == min_hashes)
    anchor_recurs = np.searchsorted(anchor_hits, last_idx, "right") > np.searchsorted(
        anchor_hits, first_idx, "right"
    )
    key_cols = [pieces[name].take(piece_idx) for name in _PIECE_KEY]
    offsets = bounds[piece_idx]
    return [
        min_hashes[first_idx].view(np.int64),
        *key_cols,
        first_idx - offsets,
        last_idx - offsets,
        anchor_recurs,
    ]


def _split_oversized_shards(
    regions: DataFrame, shard_bytes: int, seed: int, store: Store
) -> DataFrame:
    """Add a ``part`` salt: 0 if the shard fits in one suffix array, else a 1-based hash bucket."""
    part_counts = regions.groupBy("home").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("parts")
    )
    regions_with_counts = regions.join(
        store(part_counts.filter("parts > 1")), "home", "left"
    )
    salt = F.pmod(F.xxhash64(F.lit(seed), *_PIECE_KEY, "first"), "parts") + 1
    return regions_with_counts.withColumn("part", F.coalesce(salt, F.lit(0)))


def _classify_ranges(pieces: DataFrame, regions: DataFrame, length: int) -> DataFrame:
    """Return the ``repeated`` byte ranges, plus chunks from split shards that need another pass."""
    region = F.struct("home", "part", "first", "size")
    regions_by_piece = regions.groupBy(*_PIECE_KEY).agg(
        F.collect_list(region).alias("regions")
    )
    shards = pieces.join(regions_by_piece, _PIECE_KEY).select(
        *_PIECE_KEY, "bytes", F.inline("regions")
    )
    shards = shards.select(
        "home",
        "part",
        "doc_id",
        (F.col("start") + F.col("first")).alias("start"),
        F.substring("bytes", F.col("first") + 1, F.col("size")).alias("bytes"),
    )
    classify_shard = partial(_classify_shard_ranges, length=length)
    return map_groups(
        shards,
        ["home", "part"],
        classify_shard,
        _CLASSIFIED_RANGES_SCHEMA,
        "bytes",
        _SLICE_BYTES,
    )


def _classify_shard_ranges(shard: pa.RecordBatch, length: int) -> list:
    # Sort so that a window's first occurrence has the smallest offset in the shard.
    shard = shard.sort_by([(name, "ascending") for name in _PIECE_KEY])
    data, bounds = Texts.of(shard["bytes"])
    is_window = buffers.coverage_mask(bounds[:-1], bounds[1:] - length + 1, len(data))

    suffix_array = build_suffix_array(data, length)
    prefix_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    is_valid = is_window[suffix_array]
    suffix_array = suffix_array[is_valid]
    group_bounds = buffers.find_run_bounds(prefix_ids[is_valid])
    is_repeat = is_window.copy()
    is_repeat[np.minimum.reduceat(suffix_array, group_bounds[:-1])] = False

    run_bounds = np.union1d(buffers.find_run_bounds(is_window, is_repeat), bounds)
    run_starts = run_bounds[:-1]
    sizes = np.diff(run_bounds) + length - 1
    piece_idx = buffers.find_group_ids(bounds, run_starts)
    should_emit = is_repeat[run_starts] | is_window[run_starts] & (
        shard["part"].to_numpy()[piece_idx] > 0
    )
    run_starts = run_starts[should_emit]
    sizes = sizes[should_emit]
    piece_idx = piece_idx[should_emit]

    starts = shard["start"].to_numpy()[piece_idx] + run_starts - bounds[piece_idx]
    pending_sizes = np.where(is_repeat[run_starts], 0, sizes)
    pending_bytes = buffers.to_binary_array(
        data[buffers.concat_ranges(run_starts, pending_sizes)],
        buffers.counts_to_bounds(pending_sizes),
    )
    return [
        shard["doc_id"].take(piece_idx),
        starts,
        starts + sizes,
        is_repeat[run_starts],
        pending_bytes,
    ]


def _cut(docs: pa.RecordBatch) -> list:
    """Merge each document's overlapping ``repeats`` ranges and remove them from its bytes."""
    data, bounds = Texts.of(docs["bytes"])
    doc_idx = np.repeat(
        np.arange(len(docs)), docs["repeats"].value_lengths().fill_null(0)
    )
    starts, ends = (
        bounds[doc_idx] + offsets.to_numpy()
        for offsets in docs["repeats"].flatten().flatten()
    )
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(doc_idx) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx, starts, ends = (
        doc_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    span_bounds = np.searchsorted(doc_idx, np.arange(len(bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - bounds[doc_idx], ends - bounds[doc_idx]], ["start", "end"]
    )
    kept_bytes = np.delete(data, buffers.concat_ranges(starts, ends - starts))
    return [
        docs["doc_id"],
        np.diff(bounds),
        pa.ListArray.from_arrays(span_bounds, spans),
        buffers.to_binary_array(
            kept_bytes, bounds - buffers.counts_to_bounds(ends - starts)[span_bounds]
        ),
    ]
