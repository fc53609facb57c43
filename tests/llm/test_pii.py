"""Tests for PII detection: rule-based spans against reference regexes, and the model on unseen text.

All names, numbers and keys in this module are synthetic.
"""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm.pii.boosting import Forest
from lotwise.llm.pii.detector import Detector
from lotwise.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return Detector.standard(spark)


def evaluate_column(spark, column_fn, texts):
    rows = documents(spark, texts).select("doc_id", column_fn(F.col("text"))).collect()
    return [result for _, result in sorted(rows, key=lambda row: row.doc_id)]


def test_rule_based_spans_match_reference_patterns(spark, detector):
    rng = Random(1)
    fragments = [*"a.@_ -+(1\x01\n🙂", "a@b.c", "1.2.", "0255.", "256"]
    fragments += ["4111111111111111", "+1 555 0100"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts += [row["text"] for row in read_sample_rows("documents")] + EDGE_CASE_TEXTS
    for text, spans in zip(texts, evaluate_column(spark, detector.spans, texts)):
        assert [span[:3] for span in spans if span.certain] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]


def test_model_distinguishes_pii_from_hard_negatives(spark, detector):
    hex_string = "9f2c4e1ab07d83c65e19f0a2b4d6c8e013579bdf"
    redactions = {
        "🙂 write to ann@example.org, or 10.0.0.1": "🙂 write to <EMAIL>, or <IP>",
        "Please call (415) 555-0132 today": "Please call <PHONE> today",
        "her phone is 4155550132.": "her phone is <PHONE>.",
        "ann [at] example [dot] org wrote": "<EMAIL> wrote",
        "from 2001:db8::8a2e:370 again": "from <IP> again",
        "both 4111111111111111 5500005555555559 work": "both <CARD> <CARD> work",
        "my card 4111111111111112 failed": "my card <CARD> failed",
        "His SSN is 078-05-1120.": "His SSN is <SSN>.",
        "pay DE89 3704 0044 0532 0130 00 now": "pay <IBAN> now",
        f'token = "{hex_string}"': 'token = "<SECRET>"',
        "+4222222222222@example.org!": "<EMAIL>!",
    }
    non_pii_texts = [
        f"see commit {hex_string} for more",
        "order 4155550132 has shipped",
        "counted 4111111111111112 grains",
        "on 2021-03-14 at 12:30:45, from 1990-2005",
        "ISBN 978-3-161-48410-0, version 2.0.1, about 1 250 000 people",
        *EDGE_CASE_TEXTS,
    ]
    results = evaluate_column(spark, detector.redact, [*redactions, *non_pii_texts])
    assert results == [*redactions.values(), *non_pii_texts]


def test_high_recall_and_few_false_positives_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=1)
    rows = held_out_df.select(
        "spans", detector.spans(F.col("text")).alias("found")
    ).collect()
    assert np.mean([bool(row.found) for row in rows if row.spans]) > 0.97
    assert (
        np.mean(
            [any(not s.certain for s in row.found) for row in rows if not row.spans]
        )
        < 0.03
    )


def test_long_and_adversarial_texts_take_linear_time(spark, detector):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 150_000 + "c",
    ]
    results = evaluate_column(spark, detector.redact, [*texts, "é a@b.co " * 20_000])
    assert results[2:] == [texts[2], "<EMAIL>", "é <EMAIL> " * 20_000]
    assert results[0] == texts[0]


def test_column_expression_matches_forest_predictions(spark):
    features = np.random.default_rng(0).integers(6, size=(300, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 3)
    forest = Forest.fit(features[:200], labels[:200]).calibrated(
        features[200:], labels[200:]
    )
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "row array<int>"
    )
    probabilities = [
        p for (p,) in features_df.select(forest.probability(F.col("row"))).collect()
    ]
    assert probabilities == pytest.approx(forest.predict(features))
    assert ((np.array(probabilities) > 0.5) == labels).all()


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, detector):
    df = spark.range(2).selectExpr(
        "NULL AS doc_id", "repeat('a@b.co', sign(id + 1)) AS text"
    )
    redacted_df = df.select(detector.redact(F.col("text")))
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(redacted_df))
    assert [text for (text,) in redacted_df.collect()] == ["<EMAIL>"] * 2
    assert evaluate_column(spark, detector.redact, []) == []
