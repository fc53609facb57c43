"""Token ids from a ``tokenizers`` vocabulary, with each distinct word encoded once per task."""

import os
import re
from codecs import charmap_decode
from itertools import chain, compress
from pathlib import Path
from string import ascii_letters, punctuation
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from lotwise.llm import buffers
from lotwise.llm.buffers import Texts, WordSpans

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_VISIBLE = buffers.make_byte_mask(bytes(range(0x21, 0x7F)))
# All but the first bytes of the characters that are white space anywhere in Unicode.
_STARTS_VISIBLE = buffers.make_inverted_byte_mask(
    bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
)
_LETTERS = buffers.make_byte_mask(ascii_letters.encode())
# An apostrophe may start a contraction, and the others left out here are common in added tokens.
_SPLIT_PUNCTUATION = "".join(sorted(set(punctuation) - set("'<>|[]_")))
_PUNCTUATION = buffers.make_byte_mask(_SPLIT_PUNCTUATION.encode())
_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 130
_MERGE_BATCH_SIZE = 64
# Letters of Latin-1 after at most one space, which the byte-level pattern leaves in one piece.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# A byte-level vocabulary spells the bytes that Latin-1 cannot print by the characters from 256 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class Vocabulary(NamedTuple):
    """A tokenizer, and the bytes that each id stands for if it never merges across words."""

    tokenizer: Tokenizer
    token_bytes: np.ndarray | None

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a local file, by default the byte-level vocabulary in ``$TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _can_split_at_words(tokenizer):
            return cls(tokenizer, None)
        ids = tokenizer.get_vocab()
        token_bytes = np.zeros(max(ids.values()) + 1, np.int64)
        token_bytes[list(ids.values())] = list(map(len, ids))
        return cls(tokenizer, token_bytes)


class Encoder:
    """Gives the ids of ``tokenizer.encode(text, add_special_tokens=False)`` for many texts."""

    def __init__(self, vocabulary: Vocabulary):
        # A task owns one core, so further threads would only spin and crowd out other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._token_bytes = vocabulary
        self._by_word = self._token_bytes is not None
        self._merger = Tokenizer(self._tokenizer.model)
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and their bounds."""
        opens = (
            _word_start_offsets(texts)
            if self._by_word
            else np.zeros(len(texts.data) + 1, bool)
        )
        opens[texts.bounds] = True
        cuts = np.flatnonzero(opens)
        words = WordSpans(
            texts.data, cuts[:-1], cuts[1:], np.searchsorted(cuts, texts.bounds)
        )
        numbers, distinct = words.numbered()

        encoded = self._encoded(distinct.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), "<u4")
        ids = ids[
            buffers.concat_ranges(
                buffers.counts_to_bounds(sizes)[numbers], sizes[numbers]
            )
        ]
        return ids, buffers.counts_to_bounds(sizes[numbers])[words.bounds]

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        encoded = list(map(self._cache.get, words))
        unseen = [place for place, ids in enumerate(encoded) if ids is None]
        new = self._encode_new([words[place] for place in unseen])
        for place in unseen:
            encoded[place] = new[words[place]]
        self._cache |= new
        self._cached_bytes += sum(
            map(len, chain(new, new.values()))
        ) + _ENTRY_BYTES * len(new)
        return encoded

    def _encode_new(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        new = (
            self._merged(list(filter(_PLAIN_WORD.fullmatch, words)))
            if self._by_word
            else {}
        )
        others = [word for word in words if word not in new]
        spelled = [word.decode(errors="replace") for word in others]
        results = self._tokenizer.encode_batch_fast(spelled, add_special_tokens=False)
        packed = (np.array(result.ids, "<u4").tobytes() for result in results)
        return new | dict(zip(others, packed, strict=True))

    def _merged(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Plain words need no splitting, so they go to the model directly and many at a time.

        That takes a third of the time. A word is left out if a token should cross its edge.
        """
        spelled = [
            charmap_decode(
                b"".join(words[first : first + _MERGE_BATCH_SIZE]), None, _ALPHABET
            )[0]
            for first in range(0, len(words), _MERGE_BATCH_SIZE)
        ]
        results = self._merger.encode_batch_fast(spelled, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(result.ids for result in results), "<u4")
        token_edges = buffers.counts_to_bounds(self._token_bytes[ids])
        word_edges = buffers.counts_to_bounds(np.fromiter(map(len, words), np.int64))
        tokens_before = np.searchsorted(token_edges, word_edges)
        aligned = token_edges[tokens_before] == word_edges
        own = buffers.to_binary_array(ids, tokens_before).to_numpy(zero_copy_only=False)
        return dict(
            compress(
                zip(words, own, strict=True), (aligned[:-1] & aligned[1:]).tolist()
            )
        )


def _can_split_at_words(tokenizer: Tokenizer) -> bool:
    """Whether cutting a text at :func:`_word_openings` leaves its ids as they are."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and not any(
            re.search(f"[^!-~]|[{re.escape(_SPLIT_PUNCTUATION)}]", t.content)
            for t in added
        )
    )


def _word_start_offsets(texts: Texts) -> np.ndarray:
    """Offsets at which the byte-level pattern always starts anew, whatever surrounds them."""
    data = texts.data
    visible = texts.mask(_VISIBLE)
    starts_visible = texts.mask(_STARTS_VISIBLE)
    opens = np.zeros(len(data) + 1, bool)
    opens[:-2] = (data[:-1] == ord(" ")) & starts_visible[1:]
    opens[1:-1] |= (data[1:] == ord("\n")) & visible[:-1]
    opens[2:-1] |= (data[1:-1] == ord("\n")) & visible[:-2] & starts_visible[2:]
    opens[1:-1] |= texts.mask(_PUNCTUATION)[1:] & texts.mask(_LETTERS)[:-1]
    return opens
