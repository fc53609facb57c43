"""Tests for the attention classifier and weighted rules against reference results and held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwise.llm import attention, queries, text_counts
from lotwise.llm.quality_classifier import QualityClassifier, is_held_out
from lotwise.llm.quality_rules import LabelModel, score_documents
from lotwise.llm.tables import read
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, make_texts
from tests.support import collect_multiset, get_data_folder, make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(text):
    # Synthetic spam-like text.
    return "!! ".join(text.upper().split())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = attention.Network.initial(5, 0.5, rng)
    network = network._replace(output=rng.normal(size=network.output.shape))
    features = rng.normal(size=(6, 5))
    bounds = np.array([0, 1, 4, 6])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = network.forward(features, bounds).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(network, network.gradients(features, bounds, labels)):
        base_loss = compute_loss()
        weights.flat[-1] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[-1], abs=1e-4
        )
        weights.flat[-1] -= 1e-6


def test_attention_identifies_single_low_quality_passage(spark):
    def generate_text(seed, bad_index=None):
        passages = [generate_prose(10 * seed + n, 64) for n in range(8)]
        return " ".join(
            make_low_quality_text(passage) if n == bad_index else passage
            for n, passage in enumerate(passages)
        )

    docs_df = documents(
        spark, [generate_text(n, n % 8 if n % 3 == 0 else None) for n in range(120)]
    )
    labels = [(n, int(n % 3 != 0)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    model = QualityClassifier.fit(docs_df, make_df(spark, LABEL_SCHEMA, labels))

    held_out_df = documents(
        spark, [generate_text(500), generate_text(501, bad_index=7)]
    )
    scored_df = held_out_df.orderBy("doc_id").select(
        model.score("text"), model.passage_weights("text")
    )
    good_row, bad_row = scored_df.collect()
    assert good_row[0] > 0.9 and bad_row[0] < 0.1
    assert np.argmax(bad_row[1]) == 7 and sum(bad_row[1]) == pytest.approx(1)
    assert (
        model.keep(held_out_df).collect() == held_out_df.filter("doc_id = 0").collect()
    )


def test_edge_case_rows_score_one_half_without_labels(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)], (None, "x"), (0, None)
    )
    model = QualityClassifier.fit(docs_df, make_df(spark, LABEL_SCHEMA, []))
    assert collect_multiset(docs_df.select(model.score("text"))) == {
        (0.5,): len(EDGE_CASE_TEXTS) + 3
    }
    assert model.keep(documents(spark, [])).collect() == []


@pytest.fixture
def trained_bags(monkeypatch):
    """Stub out training and record the passage count of each training text."""
    passage_counts = []
    monkeypatch.setattr(
        attention, "train", lambda _, bounds, __: passage_counts.extend(np.diff(bounds))
    )
    return passage_counts


def test_fit_deduplicates_labelled_documents_by_id(spark, trained_bags):
    docs_df = documents(
        spark,
        [generate_prose(0, 128), generate_prose(1, 64)],
        *[(1, generate_prose(n, 64)) for n in range(500)],
    )
    QualityClassifier.fit(
        docs_df,
        make_df(spark, LABEL_SCHEMA, [(0, 0)] * 50 + [(1, 1)] * 50),
        max_labels=2,
    )
    assert trained_bags == [2, 1]


def test_fit_uses_whole_texts_up_to_max_passages(spark, trained_bags):
    docs_df = documents(
        spark, [generate_prose(n, 64 * (30 if n % 2 else 3)) for n in range(20)]
    )
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(20)])
    QualityClassifier.fit(docs_df, labels_df, max_passages=20)
    assert trained_bags == [3] * 6


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    scores_df = queries.compute_quality_scores(spark, folder)
    labels_df = read(spark, folder, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.95
    )

    read(spark, folder, "documents").write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    refit_scores = dict(
        queries.compute_quality_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert refit_scores == pytest.approx(
        dict(scores_df.select("doc_id", "score").collect())
    )


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_top_word": max(Counter(words).values(), default=0),
    }


FRAGMENTS = [
    "a ",
    "a ",
    "a a a ",
    "é ",
    "A",
    "\n",
    "\r\n",
    "\x0b",
    "\x1c",
    "#|",
    " ",
    "🙂",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_counts_match_reference_implementation(texts):
    counts = text_counts.count(make_texts(*texts))
    for i, expected in enumerate(map(plain_counts, texts)):
        assert {name: counts[name][i] for name in expected} == expected


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_rules_agree_with_labels_and_outweigh_individual_negative_votes(spark):
    folder = get_data_folder("sf0.01")
    labels_df = read(spark, folder, "labels").withColumnRenamed("quality", "label")
    rows = (
        score_documents(read(spark, folder, "documents"))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept == row.label for row in rows if not row.base_failed]) > 0.95
    )
    assert any(row.kept and -1 in row.votes for row in rows)


def test_base_rules_handle_boundary_values_and_edge_cases(spark):
    def make_repetitive_text(num_filler_words):
        return " ".join(
            [
                "we saw it all again",
                generate_prose(1, num_filler_words),
                "we saw it all again",
            ]
        )

    texts = [
        generate_prose(1, 9),
        generate_prose(1, 10),
        make_repetitive_text(40),
        make_repetitive_text(39),
        generate_prose(2, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_documents(documents(spark, texts, (None, None), (1, texts[1])))
    passing_ids = collect_multiset(scored_df.filter(~F.col("base_failed")), "doc_id")
    assert passing_ids == {(1,): 2, (2,): 1, (4,): 1}
    assert collect_multiset(scored_df.filter("base_failed"), "kept") == {
        (False,): len(texts) - 2
    }
    assert score_documents(documents(spark, [])).collect() == []
