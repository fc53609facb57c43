"""Tests for deduplicating documents by ID."""

from itertools import permutations

from lotwise.llm.tables import deduplicate_by_id
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_deduplication_is_independent_of_row_order(spark):
    tied_rows = [("same", "web"), ("same", "books"), ("less", "news")]
    blank_rows = [(None, "web"), ("", "web"), (None, None)]
    for duplicates, allowed_texts in ((tied_rows, {"same"}), (blank_rows, {None, ""})):
        orderings = enumerate(permutations(duplicates))
        df = make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, *row) for doc_id, ordering in orderings for row in ordering],
        )
        deduplicated = deduplicate_by_id(df.coalesce(1)).drop("doc_id").collect()
        assert (
            len(deduplicated) == 6
            and len(set(deduplicated)) == 1
            and deduplicated[0].text in allowed_texts
        )
