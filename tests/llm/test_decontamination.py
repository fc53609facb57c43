"""Tests for phrase search and benchmark overlap, using a brute-force scan as the reference."""

import re
from collections import Counter
from random import Random

import pytest

from lotwise.llm.decontamination import measure_contamination, drop_contaminated
from lotwise.llm.phrase_index import PhraseIndex
from lotwise.llm.tables import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_rows, collect_multiset, make_df

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_scan(doc_text, item_text, ngram_size, slop):
    doc_words = split_words(doc_text)
    item_words = split_words(item_text)
    width = min(ngram_size, len(item_words))
    for phrase in (
        item_words[i : i + width] for i in range(len(item_words) - width + 1) if width
    ):
        for start in (i for i, word in enumerate(doc_words) if word == phrase[0]):
            remaining = iter(
                enumerate(doc_words[start : start + width + slop], start + 1)
            )
            ends = [
                next((end for end, word in remaining if word == term), None)
                for term in phrase
            ]
            if ends[-1]:
                yield start, ends[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    rng = Random(slop)

    def generate_text(max_words):
        return " ".join(
            rng.choices("abcdE", [9, 5, 3, 1, 1], k=rng.randint(0, max_words))
        )

    texts = [generate_text(40) for _ in range(60)] + EDGE_CASE_TEXTS
    items = [
        *enumerate(generate_text(7) for _ in range(25)),
        (25, "a unknown"),
        (26, "日本語, 🙂"),
    ]
    path = str(tmp_path / "index")
    PhraseIndex.build(
        documents(spark, texts), lambda df: stored(df, path), segment_bytes=600
    )
    matches_df = PhraseIndex.open(spark, path).search(
        make_df(spark, ITEM_SCHEMA, items), 4, slop, 200
    )
    assert collect_multiset(matches_df, "doc_id", "item_id", "start", "end") == Counter(
        (doc_id, item_id, *span)
        for doc_id, doc_text in enumerate(texts)
        for item_id, item_text in items
        for span in brute_force_scan(doc_text, item_text, 4, slop)
    )


def test_matched_words_count_once_and_edge_cases_are_reported_per_row(spark):
    words = [f"w{n}" for n in range(14)]
    items = [(2, " ".join(words)), (10, " ".join(words[2:])), (10, " ".join(words[2:]))]
    items += [(3, "Short item"), (None, "nameless"), (4, None), (5, "?!")]
    texts = [
        "x " + ", ".join(words).upper() + " y",
        " ".join(words[:9]),
        " ".join(words[9:]),
        "filler " * 300_000 + "short-item short item",
        None,
    ]
    docs_df = documents(spark, texts, (None, "nameless"), (1, "short item"))
    report_df = measure_contamination(
        PhraseIndex.build(docs_df), make_df(spark, ITEM_SCHEMA, items)
    )
    assert sorted(map(tuple, report_df.collect()), key=str) == [
        (0, 16, 14, [2, 10], True),
        (1, 2, 2, [3], True),
        (1, 9, 0, [], False),
        (2, 5, 0, [], False),
        (3, 300_004, 4, [3], True),
        (4, 0, 0, [], False),
        (None, 1, 1, [], True),
    ]


def test_drop_contaminated_keeps_clean_documents_with_all_columns(spark):
    docs_df = documents(
        spark,
        [
            generate_prose(1, 50),
            f"{generate_prose(2, 20)} {generate_prose(3, 12)}",
            None,
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, ITEM_SCHEMA, [(0, generate_prose(3, 30))])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id"), [(0,), (2,)])


def test_handles_empty_tables(spark):
    items_df = make_df(spark, ITEM_SCHEMA, [(0, "word")])
    assert (
        measure_contamination(
            PhraseIndex.build(documents(spark, [])), items_df
        ).collect()
        == []
    )
    index = PhraseIndex.build(documents(spark, ["word", None]))
    assert_rows(
        measure_contamination(index, items_df.limit(0)).select("n_words", "n_hit"),
        [(1, 0), (0, 0)],
    )
