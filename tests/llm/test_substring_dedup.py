"""Tests for suffix arrays and substring deduplication against brute-force references."""

from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.substring_dedup import remove_repeated_substrings
from lotwise.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 97, 255]), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [bytes(values[i : i + depth]).ljust(depth, b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected


def brute_force_dedup(texts, length):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                duplicate_mask[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), duplicate_mask.__getitem__)
            if is_removed
        )
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = len(data), [(run[0], run[-1] + 1) for run in runs], deduped
    return results


def collect_by_id(result_df):
    rows = result_df.collect()
    results_by_id = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }
    assert len(results_by_id) == len(rows)
    return results_by_id


def test_dedup_matches_brute_force_on_sample_documents_and_edge_cases(spark):
    passage = generate_prose(1, 40)
    texts = [row["text"] for row in read_sample_rows("documents")] + EDGE_CASE_TEXTS
    texts += [
        passage[:100],
        passage[:99],
        f"x{passage[:100]}y",
        passage[50:],
        passage,
        "é" * 50,
    ]
    texts += [
        "z" * 101,
        "z" * 400_000,
        generate_prose(2, 60_000) + passage + generate_prose(2, 100),
    ]
    docs_df = documents(spark, texts, (None, passage), (0, texts[0]))
    assert collect_by_id(remove_repeated_substrings(docs_df)) == brute_force_dedup(
        texts, 100
    )


def test_splitting_skewed_shards_does_not_change_result(spark):
    rng = Random(3)
    shared_line = "a line that all share"
    texts = [generate_prose(4, 30)] * 60 + [
        f"{generate_prose(n, 4)} {shared_line} {generate_prose(-n, 4)}"
        for n in range(120)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(10)]
    rng.shuffle(texts)
    result_df = remove_repeated_substrings(
        documents(spark, texts), length=30, shard_bytes=2000
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts, 30)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_rejects_shard_size_too_small_for_substring_length(spark):
    with pytest.raises(ValueError, match="shard"):
        remove_repeated_substrings(documents(spark, []), shard_bytes=100)
