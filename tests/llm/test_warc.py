"""Tests for chunked WARC I/O: round trips, file format, corrupt files and bounded memory use."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lotwise.llm import warc
from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.support import assert_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_edge_case_pages_round_trip_with_small_chunks_and_archives(spark, tmp_path):
    # The last payload is crafted to look like the start of another record.
    fake_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    htmls = [
        None,
        "",
        "a" * 99,
        "a" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        generate_prose(1, 40_000),
        fake_header,
    ]
    rows = [
        (n, None if n % 2 else "http://example.org/\r\nX: é", h)
        for n, h in enumerate(htmls)
    ]
    pages = add_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [*rows, rows[4], (None, "u", "x")])
    )
    records = warc.build_page_records(pages, chunk_bytes=33)
    archives = warc.write_archives(records, str(tmp_path), archive_bytes=600)
    assert archives.count() > 2 and archives.agg(F.sum("records")).first()[0] == len(
        htmls
    )

    chunks = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=1000
    )
    chunks = chunks.withColumn("page_id", warc.parse_page_id("record_id"))
    payloads = [b""] * len(htmls)
    for row in sorted(chunks.collect(), key=lambda row: row.chunk_no):
        prefix = payloads[row.page_id] = payloads[row.page_id] + row.chunk
        assert len(row.chunk) <= 1000 and row.bytes_so_far == len(prefix)
        assert row.sha256_so_far == hashlib.sha256(prefix).hexdigest()
    assert payloads == [
        b"" if n in (5, 6) else (h or "").encode() for n, h in enumerate(htmls)
    ]
    revisits = chunks.filter("record_type = 'revisit'")
    assert_rows(
        revisits.select(
            "page_id", warc.parse_page_id("refers_to"), warc.full_payload_bytes()
        ),
        [(5, 4, 100), (6, 4, 100)],
    )


def test_record_is_one_gzip_member_in_standard_warc_format(spark, tmp_path):
    pages = make_df(
        spark, PAGE_SCHEMA, [(7, "http://example.org/", "hello"), (8, "u", "x")]
    ).coalesce(1)
    warc.write_archives(warc.build_page_records(pages), str(tmp_path))
    (archive,) = tmp_path.iterdir()
    header, block = (
        zlib.decompressobj(31).decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    )
    assert header.startswith(b"WARC/1.1\r\n") and b"WARC-Type: response\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\nhello\r\n\r\n"
    )


def test_streams_large_payload_from_out_of_order_chunks(spark, tmp_path):
    num_chunks, chunk_bytes = 1500, 1 << 16
    chunks = spark.sql(
        f"""SELECT '<urn:big>' AS record_id, 'resource' AS record_type, string(NULL) AS target_uri,
            '2020-01-01T00:00:00Z' AS date, string(NULL) AS refers_to,
            string(NULL) AS payload_digest, binary(NULL) AS http_head,
            {num_chunks * chunk_bytes}L AS payload_bytes, id AS chunk_no,
            binary(rpad(string(id), {chunk_bytes}, '.')) AS chunk
        FROM range({num_chunks - 1}, -1, -1)"""
    )
    result_df = warc.read_archives(
        warc.write_archives(warc.sort_record_chunks(chunks), str(tmp_path))
    )
    digest = hashlib.sha256()
    for chunk_no in range(num_chunks):
        digest.update(str(chunk_no).ljust(chunk_bytes, ".").encode())
    last_chunk = result_df.filter("is_last").select("chunk_no", "sha256_so_far")
    assert_rows(last_chunk, [(num_chunks - 1, digest.hexdigest())])


@pytest.mark.parametrize(
    ("headers", "complaint"),
    [
        ("content-length: 3", None),
        ("Content-Length: 30", "cut off"),
        (f"Content-Length: 3\r\nWARC-Payload-Digest: sha256:{'0' * 64}", "contradicts"),
    ],
)
def test_reads_third_party_archives_unless_corrupt(spark, tmp_path, headers, complaint):
    content = (
        f"WARC/1.0\r\nWARC-Type: resource\r\n{headers}\r\n\r\nabc\r\n\r\n".encode()
    )
    (tmp_path / "plain one.warc").write_bytes(content)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(content))
    chunks = warc.read_archives(warc.list_archives(spark, str(tmp_path))).select(
        "chunk"
    )
    if complaint:
        with pytest.raises(PythonException, match=complaint):
            chunks.collect()
    else:
        assert_rows(chunks, [(b"abc",)] * 2)


def test_missing_chunk_raises_and_leaves_no_archive(spark, tmp_path):
    records = warc.build_page_records(
        make_df(spark, PAGE_SCHEMA, [(1, "u", "abcdef")]), chunk_bytes=2
    )
    with pytest.raises(PythonException, match="out of place"):
        warc.write_archives(records.filter("chunk_no != 1"), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_empty_input_produces_no_records(spark, tmp_path):
    archives = warc.write_archives(
        warc.build_page_records(make_df(spark, PAGE_SCHEMA, [])), str(tmp_path)
    )
    assert warc.read_archives(archives).collect() == []
