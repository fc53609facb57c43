"""Split texts into passages and extract a feature vector for each passage."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from lotwise.llm import buffers
from lotwise.llm.buffers import Texts

# ASCII character classes. Two extra classes cover the remaining ASCII bytes and non-ASCII bytes.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "\"'`",
    "()[]{}",
    "#*$%&",
    "|<>\\/",
    "-_=+~^@",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_LENGTH_BIN_EDGES = (2, 3, 4, 6, 8, 11, 16)
_WORD_BUCKETS = 128

# Feature vector layout: surface features first, then hashed word frequencies.
NUM_SURFACE_FEATURES = _NUM_CHAR_CLASSES + len(_LENGTH_BIN_EDGES) + 1 + 3
NUM_FEATURES = NUM_SURFACE_FEATURES + _WORD_BUCKETS


def extract_passage_features(
    texts: Texts, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the bounds that group the rows by text.

    Each text is split into passages of roughly equal length, with at most ``passage_words`` words
    each, that cover the whole text. A text with no words yields one passage.
    """
    words = texts.lowered().words()
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    bounds = buffers.counts_to_bounds(passage_counts)
    text_ids = buffers.bounds_to_group_ids(bounds)
    passage_idx = buffers.concat_ranges(0, passage_counts)
    first_words = (
        words.bounds[text_ids]
        + passage_idx * word_counts[text_ids] // passage_counts[text_ids]
    )
    first_bytes = np.where(
        passage_idx == 0,
        texts.bounds[text_ids],
        np.append(words.starts, 0)[first_words],
    )
    word_bounds = np.append(first_words, len(words.starts))
    byte_bounds = np.append(first_bytes, len(texts.data))

    hashes = words.hashes()
    length_bins = np.searchsorted(
        _LENGTH_BIN_EDGES, words.ends - words.starts, side="right"
    )
    passage_word_keys = hashes + buffers.bounds_to_group_ids(word_bounds).astype(
        np.uint64
    )
    word_text_ids = buffers.bounds_to_group_ids(words.bounds)
    trigram_starts = np.arange(len(hashes))
    trigram_ends = np.minimum(trigram_starts + 3, words.bounds[1:][word_text_ids])
    trigram_hashes = buffers.hash_spans(hashes, trigram_starts, trigram_ends)
    features = [
        _sqrt_frequencies(
            texts.translated(_BYTE_TO_CHAR_CLASS), _NUM_CHAR_CLASSES, byte_bounds
        ),
        _sqrt_frequencies(length_bins, len(_LENGTH_BIN_EDGES) + 1, word_bounds),
        _sqrt_frequencies(_is_repeated(passage_word_keys), 2, word_bounds)[:, 1],
        _sqrt_frequencies(
            _is_repeated(trigram_hashes + word_text_ids.astype(np.uint64)),
            2,
            word_bounds,
        )[:, 1],
        np.sqrt(np.diff(word_bounds) / passage_words),
        _sqrt_frequencies(
            (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS, word_bounds
        ),
    ]
    return np.column_stack(features).astype(np.float16), bounds


def _sqrt_frequencies(
    classes: np.ndarray, num_classes: int, bounds: np.ndarray
) -> np.ndarray:
    """Return relative class frequencies per group, square-rooted to stabilise the variance."""
    sizes = np.diff(bounds)
    bin_ids = np.repeat(np.arange(len(sizes)) * num_classes, sizes) + classes
    counts = np.bincount(bin_ids, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
