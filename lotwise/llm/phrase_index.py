"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a table with one row per *segment* and term. A segment holds a few megabytes of
documents with consecutively numbered words, and each row lists a term's positions in that segment.
Postings of even the most frequent term are therefore distributed across segments, and a search
never compares postings from different segments. The empty term is a sentinel: its row stores the
IDs and lengths of the segment's documents.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import buffers
from lotwise.llm.batches import arrow_schema, iter_slices
from lotwise.llm.buffers import Texts, WordSpans
from lotwise.llm.tables import Store, select_id_and_text, stored

_POSTINGS_SCHEMA = (
    "segment long, term string, positions binary, "
    "documents array<struct<doc_id: long, n_words: long>>"
)
_MATCHES_SCHEMA = (
    "segment long, ordinal int, doc_id long, item_id {}, start long, end long"
)
_WORD_BYTES = buffers.make_byte_mask(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)
_CANDIDATE_BATCH_SIZE = 1 << 20


class PhraseIndex:
    """A positional index holding the postings of every word in a corpus.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Every input row is a document, identified by ``segment`` and ``ordinal`` even if its ``doc_id``
    is null or duplicated. A null text has no words, and other columns are ignored.
    """

    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(
        cls, docs: DataFrame, store: Store = stored, segment_bytes: int = 4 << 20
    ) -> "PhraseIndex":
        """Index ``docs`` in one pass without a shuffle, and persist the postings with ``store``."""
        output_schema = arrow_schema(_POSTINGS_SCHEMA)

        def build_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows]
                for batch in batches
                for rows in iter_slices(batch["text"], segment_bytes)
            )
            for segment_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                yield pa.record_batch(
                    _build_segment(chunk, segment_id), schema=output_schema
                )

        return cls(
            store(select_id_and_text(docs).mapInArrow(build_segments, _POSTINGS_SCHEMA))
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an index from the Parquet postings at ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id`` and ``n_words`` for each indexed document."""
        entries = F.posexplode("documents").alias("ordinal", "document")
        documents_df = self.postings.filter(F.col("term") == "").select(
            "segment", entries
        )
        return documents_df.select("segment", "ordinal", "document.*")

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Find all occurrences of each item's ``text``, or of its n-grams of ``window`` words.

        An item shorter than the window is a single phrase, and one with no words matches nothing.
        The words of a phrase must occur in order, with at most ``slop`` intervening words in total.
        Returns the document, the ``item_id``, and the shortest match from each ``start``, as word
        offsets with ``end`` exclusive. Items are broadcast in blocks of about ``block_bytes``.
        """
        items = (
            items.select("item_id", F.col("text").cast("string"))
            .filter("text != ''")
            .distinct()
        )
        total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
        num_blocks = max(ceil(total_bytes / block_bytes), 1)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        match_dfs = (
            self._search_block(items.filter(block_id == i), window, slop)
            for i in range(num_blocks)
        )
        return reduce(DataFrame.union, match_dfs)

    def _search_block(
        self, items: DataFrame, window: int | None, slop: int
    ) -> DataFrame:
        spark = items.sparkSession
        item_ids, texts = (
            column.combine_chunks() for column in items.toArrow().columns
        )
        words = _words(texts)
        term_ids, vocabulary = words.numbered()
        vocabulary = vocabulary.cast(pa.large_string(), safe=False).cast(pa.string())
        broadcast_queries = spark.sparkContext.broadcast(
            (item_ids, vocabulary, term_ids, words.bounds)
        )

        schema_ddl = _MATCHES_SCHEMA.format(
            items.schema["item_id"].dataType.simpleString()
        )
        output_schema = arrow_schema(schema_ddl)

        def search_segment(postings: pa.Table) -> pa.Table:
            query_ids, query_vocabulary, query_term_ids, bounds = (
                broadcast_queries.value
            )
            segment = _Segment.of(postings, query_vocabulary)
            matches = [np.empty((3, 0), np.int64)]
            for item_idx, phrases in _iter_phrases(query_term_ids, bounds, window):
                for phrase_idx, start, end in segment.matches(phrases, slop):
                    matches.append(np.stack([item_idx[phrase_idx], start, end]))
            item_idx, start, end = np.concatenate(matches, axis=1)
            ordinal = buffers.find_group_ids(segment.bounds, start)
            offset = segment.bounds[ordinal]
            segment_ids = np.full(len(item_idx), postings["segment"][0].as_py())
            id_columns = [
                segment_ids,
                ordinal,
                segment.doc_ids.take(ordinal),
                query_ids.take(item_idx),
            ]
            return pa.table(
                [*id_columns, start - offset, end - offset], schema=output_schema
            )

        query_terms = pa.table({"term": pa.concat_arrays([pa.array([""]), vocabulary])})
        postings_df = self.postings.join(
            F.broadcast(spark.createDataFrame(query_terms)), "term", "left_semi"
        )
        return postings_df.groupBy("segment").applyInArrow(search_segment, schema_ddl)


def _words(texts: pa.Array) -> WordSpans:
    return Texts.of(texts).lowered().words(_WORD_BYTES)


def _build_segment(docs: pa.RecordBatch, segment_id: int) -> list:
    """Build one segment's postings columns. Positions are ascending little-endian uint32 values."""
    words = _words(docs["text"])
    term_ids, vocabulary = words.numbered()
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    bounds = buffers.counts_to_bounds(np.append(0, np.bincount(term_ids)))
    num_rows = len(vocabulary) + 1
    documents = pa.StructArray.from_arrays(
        [docs["doc_id"], pa.array(np.diff(words.bounds))], ["doc_id", "n_words"]
    )
    terms = pa.concat_arrays([pa.array([b""], vocabulary.type), vocabulary])
    return [
        np.full(num_rows, segment_id),
        terms.cast(pa.large_string(), safe=False),
        buffers.to_binary_array(positions, bounds),
        pa.ListArray.from_arrays(np.append(0, np.full(num_rows, len(docs))), documents),
    ]


def _iter_phrases(
    term_ids: np.ndarray, bounds: np.ndarray, window: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, yield item indices and a term ID matrix with one row per phrase."""
    word_counts = np.diff(bounds)
    lengths = word_counts if window is None else np.minimum(word_counts, window)
    for length in np.unique(lengths[lengths > 0]):
        item_idx = np.flatnonzero(lengths == length)
        phrase_counts = word_counts[item_idx] - length + 1
        starts = buffers.concat_ranges(bounds[item_idx], phrase_counts)
        yield np.repeat(item_idx, phrase_counts), term_ids[
            starts[:, None] + np.arange(length)
        ]


class _Segment(NamedTuple):
    """One segment's postings for the query terms, as sorted ``term_id << 32 | position`` keys."""

    keys: np.ndarray
    lists: np.ndarray
    doc_ids: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table, vocabulary: pa.Array) -> "_Segment":
        doc_ids, word_counts = (
            postings["documents"].combine_chunks().flatten().flatten()
        )
        term_ids = (
            pc.index_in(postings["term"], vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        order = np.argsort(term_ids)
        data, bounds = Texts.of(postings["positions"].take(order).combine_chunks())
        keys = np.repeat(term_ids[order] << 32, np.diff(bounds) // 4) | data.view("<u4")
        posting_bounds = np.searchsorted(keys, np.arange(len(vocabulary) + 1) << 32)
        sentinel = (len(vocabulary) + 1) << 32
        return cls(
            np.append(keys, sentinel),
            posting_bounds,
            doc_ids,
            buffers.counts_to_bounds(word_counts.to_numpy()),
        )

    def next_position(self, term_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``position``, or a past-the-end value if none."""
        key = term_ids << 32 | np.clip(position, 0, self.bounds[-1])
        return self.keys[np.searchsorted(self.keys, key)] - (term_ids << 32)

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all matches in batches of (row index in ``phrases``, start, end) arrays."""
        frequencies = np.diff(self.lists)[phrases]
        rarest_first = np.argsort(frequencies, axis=1)
        candidate_counts = frequencies.min(axis=1)
        batch_bounds = buffers.find_run_bounds(
            np.cumsum(candidate_counts) // _CANDIDATE_BATCH_SIZE
        )
        for batch in np.split(np.arange(len(phrases)), batch_bounds[1:-1]):
            # Each position of the rarest term, minus its phrase offset, is the latest possible start.
            posting_idx = buffers.concat_ranges(
                self.lists[phrases[batch, rarest_first[batch, 0]]],
                candidate_counts[batch],
            )
            phrase_idx = np.repeat(batch, candidate_counts[batch])
            start = (self.keys[posting_idx] & 0xFFFFFFFF) - rarest_first[phrase_idx, 0]
            for rank in range(1, phrases.shape[1]):
                offset = rarest_first[phrase_idx, rank]
                position = self.next_position(
                    phrases[phrase_idx, offset], start + offset - slop
                )
                within_slop = position <= start + offset + slop
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            yield self._in_order(phrases, phrase_idx, start, slop)

    def _in_order(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        latest_start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the candidates whose terms occur in order, within ``slop``, in one document."""
        starts = np.maximum(latest_start[:, None] - np.arange(slop + 1), 0)
        candidate_keys = np.unique(phrase_idx[:, None] << 32 | starts)
        phrase_idx = candidate_keys >> 32
        start = candidate_keys & 0xFFFFFFFF
        end = start
        for offset in range(phrases.shape[1]):
            end = self.next_position(phrases[phrase_idx, offset], end) + 1
        document_end = self.bounds[buffers.find_group_ids(self.bounds, start) + 1]
        matched = end <= np.minimum(start + phrases.shape[1] + slop, document_end)
        matched &= self.next_position(phrases[phrase_idx, 0], start) == start
        return phrase_idx[matched], start[matched], end[matched]
