"""Tests for text buffers, batch slicing, deduplication by ID and workspace cleanup."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import buffers
from lotwise.llm.batches import map_groups, iter_slices
from lotwise.llm.tables import deduplicate_by_id, workspace
from tests.llm.corpus import documents, make_texts
from tests.support import assert_rows, setting


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t", max_size=12), min_size=1))
def test_words_match_whitespace_split(texts):
    words = make_texts(*texts).words()
    word_ids, distinct_words = words.numbered()
    actual = distinct_words.take(word_ids).to_pylist()
    expected = [(text or "").encode().split() for text in texts]
    assert actual == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(words.hashes()))
        == len(distinct_words)
    )


def test_text_buffer_respects_arrow_slice_bounds():
    texts = buffers.Texts.of(pa.array(["aa", "b", "ccc", "d"])[1:3])
    assert (texts.data.tobytes(), texts.bounds.tolist()) == (b"bccc", [0, 1, 4])


def test_slices_cover_all_rows_and_split_after_large_row():
    slices = iter_slices(pa.array(["x" * 500, None, "y" * 100, "z", "z"]), 150)
    assert [(s.start, s.stop) for s in slices] == [(0, 1), (1, 3), (3, 5)]


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    def count_by_key(batch):
        return np.unique(batch["key"], return_counts=True)

    df = spark.range(100).selectExpr("id % 10 AS key", "'text' AS text")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        counts_df = map_groups(
            df, ["key"], count_by_key, "key long, size long", size=50
        )
        assert_rows(counts_df, [(key, 10) for key in range(10)])


def test_deduplicate_by_id_keeps_one_full_row_per_id(spark):
    docs_df = documents(spark, ["a", None], (0, "b"), (1, None), (None, "c"))
    deduped_df = deduplicate_by_id(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), [(0, "b"), (1, None)])


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark) as store:
        stored_df = store(spark.range(3))
        files = [Path(uri.removeprefix("file://")) for uri in stored_df.inputFiles()]
        assert stored_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
