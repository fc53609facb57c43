"""Format conversations as training samples using any chat template.

A template is an opaque function from a list of turns to a string, with no assumptions about its
special tokens. A turn's span is found by diffing the output before and after adding the turn, and
its content span by replacing the turn's text with a placeholder. If adding a turn changes
previously rendered text, the template rewrites history and the earlier spans are invalid in the
new output. The earlier output is then emitted as a separate sample.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import arrow_schema, rows_to_batches, iter_rows
from lotwise.llm.tables import stored
from lotwise.operators.joins import join_on

_SAMPLES_SCHEMA = (
    "conv_id long, part long, sample long, whole boolean, text string, rewritten boolean, "
    "turns array<struct<role: string, start: long, end: long, content_start: long, "
    "content_end: long, loss: boolean>>"
)


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]


class ChatMarkup:
    """The ChatML template (``<|im_start|>role ... <|im_end|>``), safe against turn injection.

    In roles and texts, ``<|`` is escaped by inserting a backslash between its two characters, even
    if there are already backslashes there. This keeps escaping reversible and leaves other text
    unchanged. Line feeds and percent signs in a role are percent-encoded.
    """

    START, END = "<|im_start|>", "<|im_end|>\n"

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            f"{self.START}{self._one_line(role)}\n{self.escape(text)}{self.END}"
            for role, text in turns
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation back into turns."""
        blocks = (
            block.removeprefix(self.START) for block in formatted.split(self.END)[:-1]
        )
        parts = (self.unescape(block).partition("\n") for block in blocks)
        return [Turn(unquote(role), text) for role, _, text in parts]

    @staticmethod
    def escape(text: str) -> str:
        """Escape any sequence that could be read as a special token."""
        return re.sub(r"<(\\*\|)", r"<\\\1", text) if "<" in text else text

    @staticmethod
    def unescape(text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"<\\(\\*\|)", r"<\1", text) if "<" in text else text

    def _one_line(self, role: str) -> str:
        return self.escape(role.replace("%", "%25").replace("\n", "%0A"))


class TurnSpan(NamedTuple):
    """Offsets of a turn and its content within a sample, in code points with exclusive ends."""

    role: str
    start: int
    end: int
    content_start: int
    content_end: int


def render_samples(
    turns: Sequence[Turn], template: Template
) -> Iterator[tuple[str, bool, list[TurnSpan]]]:
    """Yield each sample's text, whether the next turn rewrote it, and its new turns' spans."""
    previous, spans = "", []
    for index, turn in enumerate(turns):
        rendered = template(turns[: index + 1])
        start = len(previous)
        if not rendered.startswith(previous):
            yield previous, True, spans
            start = len(commonprefix([previous, rendered]))
            spans = []
        content_span = _find_content_span(turns[:index], turn.role, rendered, template)
        spans.append(
            TurnSpan(
                turn.role, min(start, content_span[0]), len(rendered), *content_span
            )
        )
        previous = rendered
    if spans:
        yield previous, False, spans


def _find_content_span(
    history: Sequence[Turn], role: str, rendered: str, template: Template
) -> tuple[int, int]:
    """Return the last turn's content span, which is empty if the template omits the turn."""
    placeholder = "probe"
    while placeholder in rendered:
        placeholder += "x" * len(placeholder)
    prefix, found, suffix = template([*history, Turn(role, placeholder)]).rpartition(
        placeholder
    )
    if not found:
        return len(rendered), len(rendered)
    start = (
        len(prefix)
        if rendered.startswith(prefix)
        else len(commonprefix([prefix, rendered]))
    )
    return start, len(rendered) - len(
        commonprefix([suffix[::-1], rendered[start:][::-1]])
    )


def format_conversations(
    turns_df: DataFrame,
    template: Template = ChatMarkup(),
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training samples.

    Returns ``conv_id``; ``part`` and ``sample``, which order the samples within a conversation;
    ``whole``, true if the sample covers the entire conversation; ``text``; ``rewritten``, true if
    the template changed that text when the next turn was added; and ``turns`` with their spans.
    ``loss`` flags the content of ``loss_roles``. Every turn is listed in exactly one sample.

    Conversations longer than ``part_turns`` are split into parts of that many turn numbers, which
    distributes them across tasks and keeps the runtime linear. Null roles and texts become empty
    strings. Null turn numbers sort last, ties are broken by role and text, and duplicate rows are
    kept. Rows with a null id form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    message_cols = [F.coalesce(name, F.lit("")).alias(name) for name in Turn._fields]
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn")
    df = turns_df.select(
        F.col("conv_id").cast("long").alias("conv_id"), turn, *message_cols
    )
    long_convs_df = stored(
        df.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    part = F.expr(f"if(count IS NULL, 0, turn div {part_turns:d})").alias("part")
    df = join_on(df, long_convs_df, ["conv_id"], "left", nulls_match=True)
    df = df.select(
        "conv_id", part, F.isnull("count").alias("undivided"), "turn", *Turn._fields
    )
    schema = arrow_schema(_SAMPLES_SCHEMA)

    def iter_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (*part_key, is_unsplit), rows in groupby(
            iter_rows(batches), itemgetter(0, 1, 2)
        ):
            sample_index = 0
            while turns := [Turn(*row[4:]) for row in islice(rows, part_turns)]:
                for text, is_rewritten, spans in render_samples(turns, template):
                    spans_with_loss = [
                        (*span, span.role in loss_roles) for span in spans
                    ]
                    is_complete = is_unsplit and len(spans) == len(turns)
                    yield *part_key, sample_index, is_complete, text, is_rewritten, spans_with_loss
                    sample_index += 1

    sorted_df = df.repartition("conv_id", "part").sortWithinPartitions(*df.columns)
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(iter_samples(batches), schema, "text"),
        _SAMPLES_SCHEMA,
    )
