"""Pack tokenized documents into training sequences of nearly equal length.

Documents longer than a sequence are split, and each full-length piece becomes its own sequence.
The remainders are hash-partitioned into groups of a few thousand, and a task packs each group by
multiway differencing. Packing uses only lengths; token ids are written once and left in place.

Some length distributions cannot be packed tightly, such as many pieces just over half a sequence
long. The emptiest sequences in such a group are split to fill the others until the padding limit
is met.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm import buffers
from lotwise.llm.batches import arrow_schema, iter_slices
from lotwise.llm.buffers import Texts
from lotwise.llm.differencing import compact_windows, pack_windows
from lotwise.llm.tables import select_id_and_text, deduplicate_by_id, stored
from lotwise.llm.tokens import Encoder, Vocabulary
from lotwise.runtime import checkpoint

_PIECE_KEY = ["doc_id", "start"]
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENTS_SCHEMA = "doc_id long, start long, cut boolean, skip long, size long, sequence_id long, offset long"
# Larger slices reduce repeated lookups of the same word.
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``end_id``. Null or empty text encodes to ``end_id`` alone. Increasing ``group_pieces`` slightly
    reduces padding at the cost of runtime. For any length distribution, a group's padding is at
    most the fraction ``max_padding`` of its total capacity, or less than one sequence.

    Ids are deduplicated with :func:`lotwise.llm.tables.deduplicate_by_id`, other columns are
    ignored, and empty input produces empty output. The result is independent of input partitioning.
    """

    capacity: int = 2048
    end_id: int = 1
    tokenizer_path: str | None = None
    group_pieces: int = 4096
    max_padding: float = 0.02

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per document piece, with its assigned sequence and offset.

        ``start`` is the piece's token offset in the document, and ``doc_tokens`` is the document's
        token count. ``ids`` holds ``length`` token ids as little-endian 32-bit integers, with
        checksum ``ids_crc32``. The pieces of a ``sequence_id`` are contiguous from ``offset`` 0.
        Sequence ids are not consecutive.
        """
        pieces = self._pieces(deduplicate_by_id(select_id_and_text(docs)))
        pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")))
        num_groups = max(ceil(pieces.count() / self.group_pieces), 1)
        group = F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(num_groups)).alias("group")
        placements = pieces.select(group, *_PIECE_KEY, "length").groupBy("group")
        placements = checkpoint(
            placements.applyInArrow(
                lambda members: self._place(members), _PLACEMENTS_SCHEMA
            )
        )

        # Only split pieces need a new checksum, so queries that omit ids skip reading the others'.
        intact_pieces = pieces.join(placements.filter("NOT cut"), _PIECE_KEY)
        sliced_ids = F.substring("ids", 4 * F.col("skip") + 1, 4 * F.col("size"))
        split_pieces = pieces.join(
            stored(placements.filter("cut")), _PIECE_KEY
        ).withColumns(
            {
                "start": F.col("start") + F.col("skip"),
                "length": F.col("size"),
                "ids": sliced_ids,
            }
        )
        return intact_pieces.unionByName(
            split_pieces.withColumn("ids_crc32", F.crc32("ids"))
        ).select(
            *_PIECE_KEY,
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids"
        )

    def _pieces(self, texts: DataFrame) -> DataFrame:
        broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
            tuple(Vocabulary.load(self.tokenizer_path))
        )
        schema = arrow_schema(_PIECES_SCHEMA)

        def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(Vocabulary(*broadcast_vocab.value))
            for batch in batches:
                for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                    token_ids, bounds = encoder.encode(
                        Texts.of(batch["text"][row_slice])
                    )
                    columns = self._cut(batch["doc_id"][row_slice], token_ids, bounds)
                    yield pa.record_batch(columns, schema=schema)

        return texts.mapInArrow(tokenize, _PIECES_SCHEMA)

    def _cut(
        self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
    ) -> list:
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // self.capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = buffers.concat_ranges(0, piece_counts) * self.capacity
        lengths = np.minimum(doc_lengths[doc_idx] - starts, self.capacity)
        ids_with_eos = np.insert(token_ids, bounds[1:], self.end_id)
        piece_tokens = buffers.to_binary_array(
            ids_with_eos, buffers.counts_to_bounds(lengths)
        )
        return [
            doc_ids.take(doc_idx),
            starts,
            lengths,
            doc_lengths[doc_idx],
            piece_tokens,
        ]

    def _place(self, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(name, "ascending") for name in _PIECE_KEY])
        lengths = pieces["length"].to_numpy()
        short_idx = np.flatnonzero(lengths < self.capacity)
        packed = pack_windows(lengths[short_idx].tolist(), self.capacity)
        windows = [(load, short_idx[items].tolist()) for load, items in packed]
        windows += [
            (self.capacity, [idx]) for idx in np.flatnonzero(lengths == self.capacity)
        ]

        min_windows = lengths.sum() / self.capacity
        max_windows = max(ceil(min_windows), int(min_windows / (1 - self.max_padding)))
        contents = compact_windows(
            windows, lengths.tolist(), self.capacity, max_windows
        )
        piece_idx, skip, size = np.concatenate(contents).T
        bounds = buffers.counts_to_bounds(np.fromiter(map(len, contents), np.int64))
        first_idx = bounds[buffers.bounds_to_group_ids(bounds)]
        offsets = np.cumsum(size) - size
        # Derive each sequence id from the group id and the index of the sequence's first piece.
        sequence_ids = piece_idx[first_idx] | pieces["group"][0].as_py() << 24
        key_columns = [pieces[name].take(piece_idx) for name in _PIECE_KEY]
        placement_columns = [
            size < lengths[piece_idx],
            skip,
            size,
            sequence_ids,
            offsets - offsets[first_idx],
        ]
        names = [*_PIECE_KEY, "cut", "skip", "size", "sequence_id", "offset"]
        return pa.table([*key_columns, *placement_columns], names=names)


def assemble_sequences(
    pieces: DataFrame, pad_to: int = 0, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``length``, ``ids`` and ``offsets``.

    The offsets mark piece boundaries so that a trainer can mask attention across documents.
    Shorter ``ids`` are padded to ``pad_to`` tokens with ``pad_id``; ``length`` excludes padding.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    byte_length = 4 * F.greatest("length", F.lit(pad_to)).cast("int")
    padded_ids = F.rpad(
        concatenated_ids, byte_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.withColumns(
        {"ids": padded_ids, "offsets": F.col("parts.offset")}
    ).drop("parts")
