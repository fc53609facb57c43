"""Tests for the reports on the sample tables and the full pipeline on a synthetic corpus."""

from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotwise.llm import queries
from lotwise.llm.tables import SCHEMAS, get_reference_sql
from lotwise.llm.tokens import Vocabulary
from tests.llm.corpus import generate_prose
from tests.support import make_arrow_table, assert_same_table, get_data_folder


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.archived_pages])
def test_report_matches_reference_sql(spark, query):
    folder = get_data_folder("sf0.01")
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(get_reference_sql(query)))
    assert_same_table(query(spark, folder).toArrow(), expected)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    # The low-quality texts and the email address are synthetic.
    clean_texts = [generate_prose(n, 150) for n in range(60)]
    low_quality_texts = [
        "$$$ ".join(generate_prose(n, 150).upper().split()) for n in range(60, 80)
    ]
    overlapping_texts = [
        clean_texts[0],
        clean_texts[1] + " more",
        f"{generate_prose(90, 80)} {generate_prose(91, 15)}",
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *overlapping_texts,
        f"{generate_prose(92, 150)} ann@example.org",
    ]
    documents = [(n, text, "en", None, len(text)) for n, text in enumerate(texts)]
    write_tables(
        tmp_path,
        documents=[*documents, documents[5], (None, None, None, None, None)],
        labels=[(n, int(n < 60), None) for n in range(10, 75)],
        benchmark=[(0, generate_prose(91, 40))],
    )

    tokens_by_doc = defaultdict(list)
    tokenizer = Vocabulary.load().tokenizer
    for piece in (
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).orderBy("start").collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    actual = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert actual == {
        **dict(enumerate(clean_texts)),
        83: f"{generate_prose(92, 150)} <EMAIL>",
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
