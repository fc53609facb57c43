"""End-to-end tests for the corpus CLI commands, using Parquet input and output."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwise.llm.cli import main
from tests.llm.corpus import documents, generate_prose, read_sample_rows
from tests.support import get_data_folder

pytestmark = pytest.mark.usefixtures("spark")


def sample(table):
    return f"{get_data_folder('sf0.001')}/{table}.parquet"


def run_command(command, input_path, output_path, *options):
    assert main([command, str(input_path), str(output_path), *options]) == 0
    return pq.read_table(output_path).to_pylist()


def test_chained_cleaning_commands_preserve_all_columns(spark, tmp_path):
    # The email address is synthetic.
    boilerplate = f"é{generate_prose(0, 60)}é"
    email = "someone@example.invalid"
    clean_texts = [generate_prose(seed, 80) for seed in range(1, 30)]
    texts = [
        boilerplate,
        f"{generate_prose(40, 60)} {email} ©{boilerplate[1:-1]}è",
        "too short",
        None,
        *clean_texts,
    ]
    docs_df = documents(spark, texts, (None, boilerplate), (0, boilerplate)).withColumn(
        "n_chars", F.lit(-1)
    )
    docs_df.write.parquet(str(tmp_path / "0"))

    for step, command in enumerate(["apply-rules", "cut-repeats", "redact"]):
        rows = run_command(command, tmp_path / str(step), tmp_path / str(step + 1))
    assert len(rows) == 31 and set(rows[0]) == set(docs_df.columns)
    assert all(
        row["n_chars"] == len(row["text"]) and row["bytes"] == "extra" for row in rows
    )
    # The duplicate span starts and ends mid-character, so the leftover UTF-8 bytes are removed too.
    expected = {
        0: boilerplate,
        1: f"{generate_prose(40, 60)} <EMAIL> ",
        **dict(enumerate(clean_texts, 4)),
    }
    assert {row["doc_id"]: row["text"] for row in rows} == expected

    packed_rows = run_command(
        "pack", tmp_path / "3", tmp_path / "4", "--capacity", "512"
    )
    assert {len(row["ids"]) for row in packed_rows} == {4 * 512}


@pytest.mark.parametrize(
    ("command", "table"),
    [("classify", "labels"), ("decontaminate", "benchmark"), ("deduplicate", None)],
)
def test_filters_return_unmodified_subset_of_documents(tmp_path, command, table):
    options = [f"--{table}", sample(table)] if table else []
    output_rows = run_command(command, sample("documents"), tmp_path / "kept", *options)
    input_rows = read_sample_rows("documents")
    assert len(input_rows) / 2 < len(output_rows) < len(input_rows) and all(
        row in input_rows for row in output_rows
    )


def test_archive_unarchive_and_extract_cover_all_pages(tmp_path):
    pages = read_sample_rows("pages")
    files = run_command(
        "archive",
        sample("pages"),
        tmp_path / "files",
        "--folder",
        str(tmp_path / "warc"),
    )
    chunks = run_command("unarchive", tmp_path / "warc", tmp_path / "chunks")
    assert sum(row["records"] for row in files) == len(pages)
    assert sum(row["is_last"] for row in chunks) == len(pages)
    articles = run_command("extract", sample("pages"), tmp_path / "articles")
    assert {row["doc_id"] for row in articles} == {row["page_id"] for row in pages}


def test_existing_output_is_not_overwritten(tmp_path, capsys):
    samples = run_command("format-chats", sample("conversations"), tmp_path / "chats")
    assert main(["format-chats", sample("conversations"), str(tmp_path / "chats")]) == 1
    assert "already exists" in capsys.readouterr().err
    assert samples and pq.read_table(tmp_path / "chats").to_pylist() == samples


def test_rejects_zero_capacity():
    with pytest.raises(SystemExit):
        main(["pack", "in", "out", "--capacity", "0"])
