"""Quality filtering by weak supervision.

Each rule casts a positive or negative vote on a document, or abstains. No labels are needed: rule
accuracies are estimated from the agreement between rules across the corpus, using
expectation-maximisation (Dawid and Skene, 1979). Documents are filtered on their posterior
probability of being good, so a single unreliable rule cannot remove one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm import text_counts
from lotwise.llm.attention import sigmoid
from lotwise.llm.batches import map_slices
from lotwise.llm.buffers import Texts
from lotwise.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    stored,
    exclude_ids,
)

# Smoothing prior for every estimate: the pseudo-count and the fraction assumed correct.
_PRIOR_VOTES, _PRIOR_ACCURACY = 4.0, 0.75
_MOST_ITERATIONS, _SETTLED = 500, 1e-9


class Rule(NamedTuple):
    """A labelling rule that thresholds ``measure``, a SQL expression over the text counts.

    The vote is 1 at or beyond ``good``, -1 at or beyond ``bad``, and 0 in between or for null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return the rule's vote as a column expression."""
        normalised = (F.expr(self.measure) - self.good) / (self.bad - self.good)
        return F.when(normalised <= 0, 1).when(normalised >= 1, -1).otherwise(0)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.03, bad=0.1),
    Rule("letters", "try_divide(n_letters, word_chars)", good=0.9, bad=0.87),
    Rule("capitals", "try_divide(n_capitals, n_letters)", good=0.2, bad=0.4),
    Rule("doubled_marks", "try_divide(n_doubled_marks, n_words)", good=0.03, bad=0.15),
    Rule("spelled_words", "try_divide(n_spelled_words, n_words)", good=0.9, bad=0.8),
    Rule(
        "short_words",
        "if(n_words >= 25, n_short_words / n_words, NULL)",
        good=0.15,
        bad=0.1,
    ),
    Rule(
        "word_length", "abs(try_divide(word_chars, n_words) - 5.5)", good=2.0, bad=3.5
    ),
    Rule(
        "top_word", "if(n_words >= 25, n_top_word / n_words, NULL)", good=0.15, bad=0.3
    ),
    Rule("repeated_windows", "try_divide(n_repeat_words, n_words)", good=0.1, bad=0.2),
    Rule(
        "repeated_lines",
        "if(n_lines >= 3, n_dup_lines / n_lines, NULL)",
        good=0.1,
        bad=0.3,
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by EM on the rows of ``votes``, weighted by ``counts``."""

        def smoothed_rate(successes: np.ndarray, failures: np.ndarray) -> np.ndarray:
            return (successes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
                successes + failures + _PRIOR_VOTES
            )

        is_positive, is_negative = votes > 0, votes < 0
        # Bad documents usually fail only a few rules, so initialise two negative votes to p = 0.5.
        p_good = sigmoid(4.0 - 2.0 * is_negative.sum(axis=1))
        for _ in range(_MOST_ITERATIONS):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                float(smoothed_rate(good_counts.sum(), bad_counts.sum())),
                smoothed_rate(good_counts @ is_positive, good_counts @ is_negative),
                smoothed_rate(bad_counts @ is_negative, bad_counts @ is_positive),
            )
            prior_logit, pos_weights, neg_weights = model.log_odds()
            prev_p_good = p_good
            p_good = sigmoid(
                prior_logit + is_positive @ pos_weights + is_negative @ neg_weights
            )
            if np.allclose(prev_p_good, p_good, rtol=0, atol=_SETTLED):
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds and the log-likelihood ratios of positive and negative votes.

        Ratios are clipped at zero, so a rule no better than chance is ignored, never inverted.
        """
        pos_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        neg_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_logit = float(np.log(self.good_share / (1 - self.good_share)))
        return prior_logit, np.maximum(pos_weights, 0), np.minimum(neg_weights, 0)

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its ``votes`` array."""
        prior_logit, pos_weights, neg_weights = self.log_odds()
        logit = F.lit(prior_logit)
        for i, (pos_weight, neg_weight) in enumerate(
            zip(pos_weights.tolist(), neg_weights.tolist(), strict=True)
        ):
            logit += (
                F.when(votes[i] > 0, pos_weight)
                .when(votes[i] < 0, neg_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-logit))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the :data:`lotwise.llm.text_counts.COUNTS` and a ``votes`` array."""

    def compute_counts(batch: pa.RecordBatch) -> list:
        counts = text_counts.count(Texts.of(batch["text"]))
        return [batch["doc_id"], *(counts[name] for name in text_counts.COUNTS)]

    schema = ", ".join(f"{name} long" for name in ["doc_id", *text_counts.COUNTS])
    counts = stored(
        map_slices(select_id_and_text(docs), compute_counts, schema, size=1 << 18)
    )
    return counts.withColumn("votes", F.array(*(rule.vote() for rule in rules)))


def fit_label_model(doc_votes: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit on all documents, collecting at most ``3 ** len(rules)`` vote pattern counts."""
    pattern_counts = sorted(doc_votes.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules))
    return LabelModel.fit(
        votes, np.array([count for _, count in pattern_counts], float)
    )


def score_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each document's counts, votes, posterior ``quality`` and ``kept`` flag.

    ``base_failed`` flags texts that are rejected regardless of the votes: those with fewer than
    ten words (including null or blank texts), or with over 20% of their words in repeated 5-grams.
    Returns one row per input row, even for null or duplicate ids. Other columns are ignored, and
    empty input produces empty output.
    """
    doc_votes = apply_rules(docs, rules)
    quality = fit_label_model(doc_votes, rules).posterior(F.col("votes"))
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    scored_docs = doc_votes.withColumns(
        {"quality": quality, "base_failed": base_failed}
    )
    return scored_docs.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def keep(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Filter to documents that :func:`score_documents` marks as ``kept``, preserving all columns.

    Null and duplicate ids are handled by :func:`lotwise.llm.tables.deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, score_documents(docs, rules, threshold).filter("NOT kept"))
