"""Exact per-text counts of words, lines, character classes and repetitions.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and are only counted if
they contain a word. Words and lines are compared by their bytes, never by hashes.
"""

from string import ascii_letters, ascii_uppercase, punctuation

import numpy as np

from lotwise.llm import buffers
from lotwise.llm.buffers import Texts, factorize_pairs, sum_by_group

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in a window of five words that occurs twice or more",
    "n_lines": "lines",
    "n_letters": "ASCII letters and characters beyond ASCII",
    "n_capitals": "characters from A to Z",
    "n_doubled_marks": "punctuation marks, other than full stops, that repeat the one before",
    "n_spelled_words": "words with a letter",
    "n_short_words": "words of one to three bytes, all of them letters",
    "n_top_word": "occurrences of the most frequent word",
}

_LEADING_BYTES = bytes(range(0xC0, 0x100))
_WORD_CHARS = buffers.make_inverted_byte_mask(
    buffers.WHITE_SPACE + bytes(range(0x80, 0xC0))
)
_SYMBOLS = buffers.make_byte_mask(b"#*$%&|<>")
_LETTERS = buffers.make_byte_mask(ascii_letters.encode() + _LEADING_BYTES)
_CAPITALS = buffers.make_byte_mask(ascii_uppercase.encode())
_PUNCTUATION = buffers.make_byte_mask(punctuation.replace(".", "").encode())
_NON_NEWLINE = buffers.make_inverted_byte_mask(b"\n")


def count(texts: Texts) -> dict[str, np.ndarray]:
    """Compute all :data:`COUNTS` for each text."""
    words = texts.words()
    text_idx = buffers.bounds_to_group_ids(words.bounds)
    # Word ids are scoped to their text, so repetitions are never counted across texts.
    word_ids = factorize_pairs(text_idx, words.numbered()[0])
    top_word_counts = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(top_word_counts, text_idx, np.bincount(word_ids)[word_ids])

    is_letter = texts.mask(_LETTERS)
    letter_counts = sum_by_group(is_letter, np.append(words.starts, len(is_letter)))
    is_short = (letter_counts == words.ends - words.starts) & (letter_counts <= 3)
    is_repeated_punct = np.zeros(len(is_letter) + 1, bool)
    is_repeated_punct[1:-1] = texts.mask(_PUNCTUATION)[1:] & (
        texts.data[1:] == texts.data[:-1]
    )
    is_repeated_punct[texts.bounds] = False

    n_lines, n_distinct_lines = _count_lines(texts, words.starts)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_by_group(texts.mask(_WORD_CHARS), texts.bounds),
        "n_symbols": sum_by_group(texts.mask(_SYMBOLS), texts.bounds),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_by_group(_repeated_ngram_mask(word_ids), words.bounds),
        "n_lines": n_lines,
        "n_letters": sum_by_group(letter_counts, words.bounds),
        "n_capitals": sum_by_group(texts.mask(_CAPITALS), texts.bounds),
        "n_doubled_marks": sum_by_group(is_repeated_punct[:-1], texts.bounds),
        "n_spelled_words": sum_by_group(letter_counts > 0, words.bounds),
        "n_short_words": sum_by_group(is_short, words.bounds),
        "n_top_word": top_word_counts,
    }


def _count_lines(
    texts: Texts, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.words(_NON_NEWLINE)
    has_word = np.searchsorted(word_starts, lines.starts) < np.searchsorted(
        word_starts, lines.ends
    )
    line_keys = (buffers.bounds_to_group_ids(lines.bounds) << 32 | lines.numbered()[0])[
        has_word
    ]
    n_distinct_lines = np.bincount(
        np.unique(line_keys) >> 32, minlength=len(texts.bounds) - 1
    )
    return sum_by_group(has_word, lines.bounds), n_distinct_lines


def _repeated_ngram_mask(word_ids: np.ndarray) -> np.ndarray:
    bigram_ids = factorize_pairs(word_ids[:-1], word_ids[1:])
    fivegram_ids = factorize_pairs(
        factorize_pairs(bigram_ids[:-3], bigram_ids[2:-1]), word_ids[4:]
    )
    repeat_starts = np.flatnonzero(np.bincount(fivegram_ids)[fivegram_ids] > 1)
    return buffers.coverage_mask(repeat_starts, repeat_starts + 5, len(word_ids))
