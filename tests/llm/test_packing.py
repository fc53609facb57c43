"""Tests for cached tokenization, multiway differencing and sequence packing round trips."""

import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.differencing import compact_windows, pack_windows, partition
from lotwise.llm.packing import SequencePacker, assemble_sequences
from lotwise.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
    make_texts,
)

FRAGMENTS = [*"ab.,!#'s1 \n\t\r\x1cé  \u0085🙂", "  ", " the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/{request.param}")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    ids, bounds = Encoder(vocabulary).encode(make_texts(*texts))
    expected = [
        vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


def test_differencing_matches_textbook_partitions():
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_item_is_packed_once_within_window_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        load == sum(sizes[item] for item in items) <= 20 for load, items in windows
    )


def test_typical_lengths_pack_with_little_padding():
    rng = Random(1)
    sizes = [int(rng.lognormvariate(6.4, 0.9)) % 2048 + 1 for _ in range(2000)]
    assert sum(sizes) / (2048 * len(pack_windows(sizes, 2048))) > 0.96


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(0, 3))
def test_compaction_keeps_every_token_exactly_once(sizes, extra_windows):
    max_windows = -(-sum(sizes) // 20) + extra_windows
    windows = compact_windows(pack_windows(sizes, 20), sizes, 20, max_windows)
    assert len(windows) <= max_windows
    assert all(sum(size for _, _, size in pieces) <= 20 for pieces in windows)
    pieces = [piece for window in windows for piece in window]
    positions = sorted(
        (item, offset + n) for item, offset, size in pieces for n in range(size)
    )
    assert positions == [
        (item, n) for item, size in enumerate(sizes) for n in range(size)
    ]
    assert all(size for _, _, size in pieces)


def assert_round_trip(pieces_df, texts):
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert all(len(row.ids) == 4 * row.length <= 4 * 2048 for row in sequences.values())

    rebuilt = defaultdict(bytes)
    tokenizer = Vocabulary.load().tokenizer
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    for piece in pieces_df.orderBy("doc_id", "start").collect():
        ids = sequences[piece.sequence_id].ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert piece.offset in sequences[piece.sequence_id].offsets
        assert (4 * piece.start, piece.ids_crc32) == (
            len(rebuilt[piece.doc_id]),
            zlib.crc32(ids),
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        rebuilt[piece.doc_id] += ids
    assert [np.frombuffer(ids, "<u4").tolist() for ids in rebuilt.values()] == expected
    assert sum(row.length for row in sequences.values()) == sum(map(len, expected))


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [row["text"] for row in read_sample_rows("documents")] + EDGE_CASE_TEXTS
    texts += [" a" * 2047, " a" * 2048, " a" * 2048, generate_prose(1, 50_000)]
    pieces_df = SequencePacker(group_pieces=150).pack(
        documents(spark, texts, (None, "x"), (0, texts[0]))
    )
    assert_round_trip(pieces_df, texts)


def test_documents_just_over_half_capacity_are_split_instead_of_padded(spark):
    rng = Random(2)
    texts = ["".join(rng.choices([" a", " the", " of"], k=1100)) for _ in range(200)]
    pieces_df = SequencePacker().pack(documents(spark, texts))
    assert_round_trip(pieces_df, texts)
    assert 200 * 1101 / (2048 * assemble_sequences(pieces_df).count()) >= 0.98
    assert SequencePacker(max_padding=0.5).pack(documents(spark, texts)).count() == 200


@pytest.mark.parametrize(("pad_to", "padding"), [(8, 4), (4, 0), (2, 0)])
def test_pads_sequence_without_truncating(spark, pad_to, padding):
    pieces_df = SequencePacker(capacity=8).pack(documents(spark, [" a a a"]))
    (row,) = assemble_sequences(pieces_df, pad_to, pad_id=50256).collect()
    assert (
        np.frombuffer(row.ids, "<u4").tolist() == [257, 257, 257, 1] + [50256] * padding
    )
    assert row.length == 4


def test_empty_input_returns_no_rows(spark):
    assert SequencePacker().pack(documents(spark, [])).collect() == []
