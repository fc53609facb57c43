"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

No step materialises all pairs in a bucket:

1. Documents with identical weighted shingles are exact duplicates, represented by the lowest id.
2. Documents that match in a band share a bucket. Buckets around the same document are merged into
   a candidate *group*, so each text is shuffled roughly once instead of once per band.
3. A task verifies a group and emits one edge for each document that it links to another.
4. Oversized groups are verified in overlapping blocks, which connects their large classes. Members
   outside the largest class are then compared with all members, block by block, unless they have
   too much unique text to reach the similarity threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm import buffers, probminhash
from lotwise.llm.batches import map_groups, map_slices
from lotwise.llm.buffers import Texts
from lotwise.llm.classes import find_connected_components, with_class_id
from lotwise.llm.probminhash import Bags
from lotwise.llm.tables import (
    Store,
    select_id_and_text,
    deduplicate_by_id,
    stored,
    exclude_ids,
    workspace,
)

_FINGERPRINT_COLUMNS = ["high", "low"]
# Grouping key for a tile: the members of a group that are verified together in one task.
_TILE_KEY = ["group", "row", "column"]
# One in this many members is also assigned to a second block of its group.
_OVERLAP = 8


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose shingles have a probability Jaccard of at least ``threshold``.

    A shingle is ``shingle_words`` words, split on ASCII whitespace with A-Z lowercased, and is
    weighted by frequency. A shorter text forms a single shingle, so all null and blank texts are
    duplicates of each other. Every link is verified against the full texts. Banding misses a pair
    of similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``: three in a million at
    the default threshold. A task holds about two blocks of ``block_bytes`` of text at a time.

    Ids are deduplicated with :func:`lotwise.llm.tables.deduplicate_by_id`. Other columns do not
    affect matching, and empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 2 << 20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``class_id``, the lowest id in its connected component."""
        return self._classes(deduplicate_by_id(select_id_and_text(docs)))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping each class's lowest-id document with all its columns."""
        docs = deduplicate_by_id(docs)
        return exclude_ids(
            docs, self._classes(select_id_and_text(docs)).filter("doc_id != class_id")
        )

    def _classes(self, texts: DataFrame) -> DataFrame:
        with workspace(texts.sparkSession) as store:
            schema = "doc_id long, high long, low long, size long, buckets array<long>"
            sketches = store(map_slices(texts, self._sketch, schema, size=1 << 18))
            canonical_docs = sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.max("size").alias("size"),
                F.first("buckets").alias("buckets"),
            )
            canonical_docs = store(canonical_docs)

            members = _build_candidate_groups(canonical_docs, store)
            # Candidates grow with the corpus, so never broadcast them. Materialise their texts
            # once so that later steps do not rescan the corpus.
            candidates = members.select("doc_id").hint("merge")
            texts = store(texts.join(candidates, "doc_id", "left_semi"))

            members = self._with_blocks(members, store)
            classes = find_connected_components(
                self._links(_build_block_tiles(members), texts), store
            )
            oversized_groups = members.filter("blocks > 1")
            if oversized_groups.count():
                tiles = self._tiles(
                    store(with_class_id(oversized_groups, classes)), texts, store
                )
                merges = find_connected_components(self._links(tiles, texts), store)
                merged = with_class_id(
                    classes.toDF("doc_id", "former"), merges, "former"
                )
                classes = store(merged.drop("former").unionByName(merges))

            duplicate_lookup = canonical_docs.filter("copies > 1").select(
                *_FINGERPRINT_COLUMNS, "doc_id"
            )
            duplicate_lookup = store(
                duplicate_lookup.withColumnRenamed("doc_id", "original")
            )
            all_docs = sketches.join(duplicate_lookup, _FINGERPRINT_COLUMNS, "left")
            all_docs = all_docs.select(
                "doc_id", F.coalesce("original", "doc_id").alias("original")
            )
            return stored(
                with_class_id(all_docs, classes, "original").select(
                    "doc_id", "class_id"
                )
            )

    def _bags(self, docs: pa.RecordBatch) -> Bags:
        return Bags.of(Texts.of(docs["text"]), self.shingle_words)

    def _sketch(self, docs: pa.RecordBatch) -> list:
        bags = self._bags(docs)
        keys = probminhash.compute_band_keys(bags, self.bands, self.band_rows)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(docs) + 1) * self.bands, keys.ravel()
        )
        sizes = np.diff(Texts.of(docs["text"]).bounds) + 1
        return [
            docs["doc_id"],
            bags.fingerprints(0),
            bags.fingerprints(1),
            sizes,
            buckets,
        ]

    def _block_count(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("size")).otherwise(0)) / self.block_bytes
        )

    def _with_blocks(self, members: DataFrame, store: Store) -> DataFrame:
        counts = members.groupBy("group").agg(
            self._block_count(F.lit(True)).alias("blocks")
        )
        return members.join(store(counts.filter("blocks > 1")), "group", "left").fillna(
            1, "blocks"
        )

    def _tiles(self, members: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
        """Build tiles that compare each outlier with every member of its group.

        An outlier is a member outside the group's largest class, flagged by the ``stray`` column.
        """
        class_sizes = members.groupBy("group", "class_id").count().groupBy("group")
        largest = class_sizes.agg(
            F.max_by("class_id", F.struct("count", "class_id")).alias("largest")
        )
        unmatchable_ids = self._loners(texts.join(members, "doc_id", "left_semi"))
        members = members.join(store(unmatchable_ids), "doc_id", "left_anti").join(
            store(largest), "group"
        )
        members = store(
            members.withColumn("stray", F.col("class_id") != F.col("largest"))
        )

        is_outlier = F.col("stray")
        block = F.col("block")
        other_block = F.col("other")
        outlier_blocks = F.col("strays")
        main_blocks = F.col("settled")
        counts = members.groupBy("group").agg(
            self._block_count(is_outlier).alias("strays"),
            self._block_count(~is_outlier).alias("settled"),
        )
        # Outlier blocks are numbered first.
        doc_hash = F.xxhash64("doc_id")
        block_id = F.when(is_outlier, F.pmod(doc_hash, outlier_blocks)).otherwise(
            outlier_blocks + F.pmod(doc_hash, main_blocks)
        )
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks)
            - 1,
        )
        assignments = members.join(
            store(counts.filter(outlier_blocks > 0)), "group"
        ).withColumn("block", block_id)
        return assignments.withColumn("other", F.explode(paired_blocks)).withColumns(
            {
                "row": F.least(block, other_block),
                "column": F.greatest(block, other_block),
                "probe": block <= other_block,
                "target": block >= other_block,
            }
        )

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Return ids of documents with too much weight on unique shingles to match any other."""

        def explode_shingles(docs: pa.RecordBatch) -> list:
            bags = self._bags(docs)
            ids = docs["doc_id"].take(buffers.bounds_to_group_ids(bags.bounds))
            return [bags.shingles.view(np.int64), ids, bags.weights]

        shingles = map_slices(
            texts, explode_shingles, "shingle long, doc_id long, weight double"
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("weight").alias("weight"),
        )
        unique_weights = (
            shingle_stats.filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.sum("weight").alias("own"))
        )
        return unique_weights.filter(
            F.col("own") > 1 - self.threshold + probminhash.TOLERANCE
        ).select("doc_id")

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify each tile and return edges that merge class ``doc_id`` into class ``class_id``."""
        tile_texts = tiles.select(
            *_TILE_KEY, "doc_id", "class_id", "probe", "target"
        ).join(texts, "doc_id")
        return map_groups(
            tile_texts,
            _TILE_KEY,
            self._verify,
            "doc_id long, class_id long",
            size=1 << 18,
        )

    def _verify(self, members: pa.RecordBatch) -> list:
        bags = self._bags(members)
        old_classes, probes, targets = (
            members[name].to_numpy(zero_copy_only=False)
            for name in ("class_id", "probe", "target")
        )
        new_classes = old_classes.copy()
        bounds = buffers.find_run_bounds(
            *(members[key].to_numpy() for key in _TILE_KEY)
        )
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            tile = slice(start, end)
            new_classes[tile] = probminhash.merge_similar(
                bags.part(start, end),
                old_classes[tile],
                probes[tile],
                targets[tile],
                self.threshold,
            )
        return [
            old_classes[new_classes != old_classes],
            new_classes[new_classes != old_classes],
        ]


def _build_candidate_groups(canonical_docs: DataFrame, store: Store) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``size`` such that all members of a bucket share a group."""
    entries = canonical_docs.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("members")
    )
    # Both sides of each join are plain tables, so Spark can split a skewed bucket.
    shared_buckets = store(buckets.filter("members > 1").drop("members"))
    candidate_edges = store(
        entries.join(shared_buckets, "bucket").drop("bucket").distinct()
    )
    group_lookup = (
        candidate_edges.groupBy("doc_id").agg(F.min("head")).toDF("head", "group")
    )
    return store(
        candidate_edges.join(store(group_lookup), "head").drop("head").distinct()
    )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of each group, with every member starting in its own class."""
    primary_hash, secondary_hash, overlap_hash = (
        F.xxhash64(F.lit(seed), "group", "doc_id") for seed in range(3)
    )
    secondary_hash = F.when(
        F.pmod(overlap_hash, F.lit(_OVERLAP)) == 0, secondary_hash
    ).otherwise(primary_hash)
    blocks = F.array_distinct(
        F.array(F.pmod(primary_hash, "blocks"), F.pmod(secondary_hash, "blocks"))
    )
    return members.withColumn("row", F.explode(blocks)).withColumns(
        {
            "column": F.col("row"),
            "class_id": F.col("doc_id"),
            "probe": F.lit(True),
            "target": F.lit(True),
        }
    )
