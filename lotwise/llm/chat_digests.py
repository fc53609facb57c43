"""Compute digests of parsed chat samples to verify that formatting is lossless.

Samples are parsed map-side. A sample that covers an entire conversation is also hashed there, so
only the parts of long conversations are shuffled with their text. Hashing is sequential, so those
parts are streamed in order through a single task that only hashes them.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import arrow_schema, rows_to_batches, iter_rows
from lotwise.llm.chat import ChatMarkup

_SORT_KEYS = ["conv_id", "part", "sample"]
# ``said`` holds the text of all turns and ``learned`` the text included in the loss.
# When ``whole`` is true, both are already digests.
_PARSED_SAMPLES_SCHEMA = (
    "conv_id long, part long, sample long, whole boolean, n_turns long, said string, "
    "loss_chars long, learned string, formatted_chars long"
)
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def digest_samples(samples_df: DataFrame, markup: ChatMarkup) -> DataFrame:
    """Return counts and SHA-256 digests of each conversation's turns and loss text.

    ``samples_df`` is the output of :func:`lotwise.llm.chat.format_conversations`, in any order.
    """
    parsed_schema = arrow_schema(_PARSED_SAMPLES_SCHEMA)
    digest_schema = arrow_schema(_DIGESTS_SCHEMA)
    loss_turns = F.filter("turns", lambda turn: turn["loss"])
    span_cols = [
        loss_turns[name].alias(name) for name in ("content_start", "content_end")
    ]
    parsed_df = samples_df.select(*_SORT_KEYS, "whole", "text", *span_cols).mapInArrow(
        lambda batches: rows_to_batches(
            _parse_samples(batches, markup), parsed_schema, "said"
        ),
        _PARSED_SAMPLES_SCHEMA,
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(*_SORT_KEYS)
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(
            _compute_digests(batches), digest_schema, "loss_sha256"
        ),
        _DIGESTS_SCHEMA,
    )


def _parse_samples(
    batches: Iterable[pa.RecordBatch], markup: ChatMarkup
) -> Iterator[tuple]:
    for *sample_key, is_complete, text, starts, ends in iter_rows(batches):
        turns = markup.parse(text)
        turn_text = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        contents = (text[start:end] for start, end in zip(starts, ends, strict=True))
        loss_text = "".join(map(markup.unescape, contents))
        loss_chars = len(loss_text)
        if is_complete:
            turn_text, loss_text = (
                sha256(x.encode()).hexdigest() for x in (turn_text, loss_text)
            )
        yield *sample_key, is_complete, len(
            turns
        ), turn_text, loss_chars, loss_text, len(text)


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for (conv_id, is_complete), rows in groupby(iter_rows(batches), itemgetter(0, 3)):
        samples = (row[4:] for row in rows)
        yield conv_id, *(
            next(samples) if is_complete else _digest_parsed_samples(samples)
        )


def _digest_parsed_samples(samples: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for sample_turns, turn_text, sample_loss_chars, loss_text, sample_chars in samples:
        turns_hash.update(turn_text.encode())
        loss_hash.update(loss_text.encode())
        n_turns += sample_turns
        loss_chars += sample_loss_chars
        formatted_chars += sample_chars
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
