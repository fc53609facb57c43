"""Tests for ProbMinHash and near-duplicate clustering against exact all-pairs similarity."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from lotwise.llm.classes import find_connected_components
from lotwise.llm.near_duplicates import NearDuplicates
from lotwise.llm.probminhash import Bags, compute_signatures, similarity
from lotwise.llm.tables import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
    make_texts,
)
from tests.support import assert_rows, make_df


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def probability_jaccard(x, y):
    if not (common_keys := x.keys() & y.keys()):
        return 0.0
    xs, ys = np.array([(x[key], y[key]) for key in x | y]).T
    return sum(1 / np.maximum(xs / x[key], ys / y[key]).sum() for key in common_keys)


def brute_force_clusters(texts):
    bags, cluster_ids = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        if min_id != max_id and probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9:
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def apply_random_edits(text, num_edits, seed):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "pair",
    [
        ("a a a a b c", "a b b c c d"),
        (generate_prose(1, 300), apply_random_edits(generate_prose(1, 300), 90, 0)),
        ("a", "a b"),
    ],
)
def test_signature_match_rate_approximates_similarity(pair):
    bags = Bags.of(make_texts(*pair), 1)
    expected = probability_jaccard(*(shingles(text, 1) for text in pair))
    assert similarity(bags.part(0, 1), bags.part(1, 2)) == pytest.approx(expected)
    left_signature, right_signature = compute_signatures(bags, 4000)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single = compute_signatures(Bags.of(make_texts(generate_prose(1, 50)), 5), 64)
    batched = compute_signatures(
        Bags.of(make_texts("x", generate_prose(1, 50), generate_prose(2, 900)), 5), 64
    )
    assert (single[0] == batched[1]).all()


def test_clusters_match_brute_force_on_sample_documents_and_edge_cases(spark):
    words = [f"w{n}" for n in range(54)]
    long_text = generate_prose(3, 40_000)
    texts = [row["text"] for row in read_sample_rows("documents")] + EDGE_CASE_TEXTS
    # The second text is exactly at the threshold: it has 80% of the first text's shingles.
    texts += [" ".join(words), " ".join(words[:44]), " ".join(words[11:]), "ONE"]
    texts += [long_text, apply_random_edits(long_text, 100, 0)]
    docs_df = documents(spark, texts, (None, long_text), (0, texts[0]))
    assert_rows(NearDuplicates().classes(docs_df), brute_force_clusters(texts))


def test_clusters_match_brute_force_when_groups_exceed_block_size(spark):
    base_text = generate_prose(4, 150)
    passage = generate_prose(5, 90)
    texts = [apply_random_edits(base_text, 1 + n % 5, n) for n in range(130)] + [
        generate_prose(6, 60)
    ] * 40
    texts += [f"{passage} {generate_prose(n, 5 + n % 40)}" for n in range(100, 200)]
    Random(7).shuffle(texts)
    clusters_df = NearDuplicates(block_bytes=6000).classes(documents(spark, texts))
    assert_rows(clusters_df, brute_force_clusters(texts))


def test_drop_keeps_first_document_per_cluster_with_all_columns(spark):
    docs_df = documents(
        spark,
        [
            generate_prose(1, 200),
            generate_prose(2, 200),
            apply_random_edits(generate_prose(1, 200), 1, 0),
        ],
    )
    deduped_df = NearDuplicates().drop(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(0,), (1,)])


def test_shuffled_path_graph_forms_one_connected_component(spark):
    ids = Random(1).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])]
    components_df = find_connected_components(
        make_df(spark, "doc_id bigint, class_id bigint", edges), stored
    )
    assert_rows(components_df, [(n, 0) for n in range(1, 24)])


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates().classes(documents(spark, [])).collect() == []
