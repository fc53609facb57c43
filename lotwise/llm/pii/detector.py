"""Select PII spans from the candidates and redact them.

Detection and redaction are column expressions. They need no shuffle or Python worker, support
streaming, and process each row independently of IDs, duplicate rows and other columns. A null text
has no spans and stays null.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.pii.boosting import Forest
from lotwise.llm.pii.candidates import PII_TYPES, features, propose
from lotwise.llm.pii.examples import generate_synthetic_examples
from lotwise.llm.pii.expressions import let, prefix_scan


class Detector(NamedTuple):
    """A PII detector made of gradient-boosted trees and a probability threshold per PII type."""

    forest: Forest
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_candidates: int = 50_000) -> "Detector":
        """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        At most ``max_candidates`` are sampled by hash. Candidates from two thirds of the texts
        train the trees; the rest are held out to calibrate probabilities and thresholds. Raises
        ``ValueError`` if there are no candidates for the model to score.
        """
        candidate = F.explode(propose(F.coalesce("text", F.lit("")))).alias("found")
        candidates_df = labelled_df.select(
            F.xxhash64("text").alias("draw"), "spans", candidate
        )
        candidate = F.col("found")
        span = F.struct(
            *(candidate[name].alias(name) for name in ("kind", "start", "end"))
        )
        label = F.coalesce(F.array_contains("spans", span), F.lit(False))
        candidates_df = candidates_df.filter(~candidate["certain"]).select(
            "draw",
            candidate["kind"],
            label.alias("label"),
            features(candidate).alias("features"),
        )
        sample = (
            candidates_df.orderBy("draw", "features", "label")
            .limit(max_candidates)
            .collect()
        )
        if not sample:
            raise ValueError("the labelled texts hold no candidates")

        text_hashes, kinds, labels, feature_matrix = map(
            np.array, zip(*sample, strict=True)
        )
        is_holdout = text_hashes % 3 == 0
        forest = Forest.fit(feature_matrix[~is_holdout], labels[~is_holdout])
        forest = forest.calibrated(feature_matrix[is_holdout], labels[is_holdout])
        scores = forest.predict(feature_matrix)
        holdout_masks = {kind: is_holdout & (kinds == kind) for kind in PII_TYPES}
        return cls(
            forest,
            {
                kind: _select_threshold(scores[mask], labels[mask])
                for kind, mask in holdout_masks.items()
            },
        )

    @classmethod
    def standard(cls, spark: SparkSession) -> "Detector":
        """Train the default detector on the built-in synthetic examples."""
        return cls.fit(generate_synthetic_examples(spark))

    def spans(self, text: Column) -> Column:
        """Return a text's PII spans, with ``kind``, ``start``, ``end``, ``certain`` and ``score``.

        Spans are sorted by type, in :data:`PII_TYPES` order, then by start. Spans flagged
        ``certain`` are always kept. A model-selected span is dropped if another span contains it.
        """
        threshold_map = F.create_map(
            *(F.lit(part) for item in self.thresholds.items() for part in item)
        )

        def score_candidate(candidate: Column) -> Column:
            score = let(features(candidate), self.forest.probability)
            score = F.when(candidate["certain"], 1.0).otherwise(score).alias("score")
            return candidate.dropFields("value", "before", "after").withField(
                "score", score
            )

        def drop_contained_spans(spans: Column) -> Column:
            def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
                return (
                    span["certain"] | (i == 0) | (span["end"] > F.get(max_ends, i - 1))
                )

            return let(
                prefix_scan(spans["end"], F.greatest),
                lambda max_ends: F.filter(
                    spans, lambda span, i: should_keep(max_ends, span, i)
                ),
            )

        selected = F.filter(
            F.transform(let(F.coalesce(text, F.lit("")), propose), score_candidate),
            lambda span: span["score"] >= threshold_map[span["kind"]],
        )
        outer_first = _sort_spans(
            selected,
            lambda span: [
                span["start"],
                -span["end"],
                ~span["certain"],
                -span["score"],
            ],
        )
        return _sort_spans(
            let(outer_first, drop_contained_spans),
            lambda span: [
                F.array_position(F.lit(list(PII_TYPES)), span["kind"]),
                span["start"],
            ],
        )

    def redact(self, text: Column) -> Column:
        """Replace each PII span with a tag like ``<EMAIL>``. Overlapping spans become one tag."""
        return let(
            _sort_spans(self.spans(text), lambda span: [span["start"], -span["end"]]),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans(text, spans)
            ).otherwise(text),
        )


def _select_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the best F2, which favours recall. Ties go to that nearest 0.5."""
    thresholds = np.array(
        sorted(np.arange(0.05, 1, 0.05), key=lambda threshold: abs(threshold - 0.5))
    )
    selected = scores >= thresholds[:, None]
    scaled_f2 = (selected & labels).sum(axis=1) / np.maximum(
        4 * labels.sum() + selected.sum(axis=1), 1
    )
    return float(thresholds[scaled_f2.argmax()])


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        sort_keys = (key.alias(f"key_{rank}") for rank, key in enumerate(key_fn(span)))
        return F.struct(*sort_keys, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags in time linear in the text length. Spans must be sorted by start."""

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.split(text, ""),
        lambda chars: let(max_ends, lambda max_ends: rebuild_text(chars, max_ends)),
    )
