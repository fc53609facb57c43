"""Read and write WARC archives as DataFrames of payload chunks.

Each record spans one or more rows, each holding the ``record_id``, the headers, a zero-based
``chunk_no`` and a ``chunk`` of the payload. The reader and writer stream one chunk at a time, so a
payload can be much larger than a task's memory. Tasks access archives through ``pyarrow.fs``, which
supports shared local directories, HDFS and the common object stores.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.batches import arrow_schema, rows_to_batches, iter_rows
from lotwise.llm.tables import deduplicate_by_id, stored

CHUNK_BYTES = 1 << 16

_CHUNK_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, http_head binary, payload_bytes long, chunk_no long, chunk binary"
)
_READ_SCHEMA = (
    f"{_CHUNK_SCHEMA}, bytes_so_far long, sha256_so_far string, is_last boolean"
)
_ARCHIVE_SCHEMA = "path string, records long, bytes long"
_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 3
_MAX_HEADER_BYTES = 1 << 20
# Maps column names to WARC header field names.
_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}


class Chunk(NamedTuple):
    """One chunk row. ``payload_bytes`` is the size of the payload stored in the record itself."""

    record_id: str
    record_type: str
    target_uri: str | None
    date: str
    refers_to: str | None
    payload_digest: str | None
    http_head: bytes | None
    payload_bytes: int
    chunk_no: int
    chunk: bytes


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build a chunked WARC record for each page from its ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record, and the rest become revisit records that refer to it and store no
    payload. Null html gives an empty payload, and a null url omits the target URI. Ids are handled
    by :func:`lotwise.llm.tables.deduplicate_by_id`, and other columns are ignored.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select("page_id", "url", payload)
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256).alias("digest")

    # Group only the digests and join payloads on page id, so duplicate payloads cannot cause skew.
    digests = stored(pages.filter(size >= min_revisit_bytes).select("page_id", digest))
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = digests.join(stored(originals.filter("n > 1")), "digest").filter(
        "page_id != first"
    )
    is_revisit = F.col("first").isNotNull()
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records = pages.join(
        stored(duplicates.select("page_id", "first")), "page_id", "left"
    ).select(
        _record_id("page_id").alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        _record_id("first").alias("refers_to"),
        F.concat(F.lit("sha256:"), digest).alias("payload_digest"),
        F.format_string(header_template, size).cast("binary").alias("http_head"),
        F.when(is_revisit, 0).otherwise(size).alias("payload_bytes"),
        F.when(is_revisit, b"").otherwise(F.col("payload")).alias("payload"),
    )
    last_chunk_no = F.expr(f"greatest(payload_bytes - 1, 0) div {chunk_bytes:d}")
    chunk = F.substring(
        "payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    exploded = records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    return exploded.withColumn("chunk", chunk).drop("payload")


def _record_id(page_id_col: str) -> Column:
    return F.concat(
        F.lit(f"<{_PAGE_URN}"), F.col(page_id_col).cast("string"), F.lit(">")
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a :func:`build_page_records` record id, or null for other ids."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")


def full_payload_bytes() -> Column:
    """Return the full payload size, using the HTTP Content-Length header for revisit records."""
    content_length = F.regexp_extract(
        F.col("http_head").cast("string"), r"(?im)^content-length: *(\d+)", 1
    )
    is_revisit = F.col("record_type") == "revisit"
    return F.when(is_revisit, content_length.try_cast("long")).otherwise(
        F.col("payload_bytes")
    )


def sort_record_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition and sort shuffled chunks into the order required by :func:`write_archives`."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = 256 << 20
) -> DataFrame:
    """Write new ``.warc.gz`` files of about ``archive_bytes``, with one gzip member per record.

    Each record's chunks must be contiguous and in order, as produced by :func:`build_page_records`
    and :func:`read_archives`; otherwise the job fails. Files are written to a temporary path and
    renamed when complete, and a retried task reuses the same final names. Returns the ``path``,
    ``records`` and ``bytes`` of each file. Empty input produces no files.
    """
    run_id = uuid.uuid4().hex
    schema = arrow_schema(_ARCHIVE_SCHEMA)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        task = TaskContext.get()
        rows = map(Chunk._make, iter_rows(batches))
        fs, root = _resolve_path(output_dir)
        for file_no, first_row in enumerate(rows):
            filename = f"{run_id}-{task.partitionId():05}-{file_no:03}.warc.gz"
            temp_path = f"{root}/.{filename}.{task.taskAttemptId()}"
            fs.create_dir(root)
            with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as archive:
                record_count = 0
                for first_chunk in chain([first_row], rows):
                    _write_record(archive, first_chunk, rows)
                    record_count += 1
                    if archive.tell() >= archive_bytes:
                        break
                file_size = archive.tell()
            fs.move(temp_path, f"{root}/{filename}")
            yield f"{output_dir}/{filename}", record_count, file_size

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(write_files(batches), schema, "path")

    return stored(
        chunks.select(*Chunk._fields).mapInArrow(write_partition, _ARCHIVE_SCHEMA)
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped path, as Spark reports it, to a filesystem and a path within it."""
    return FileSystem.from_uri(path if path.startswith("/") else quote(path, "/:@"))


def _write_record(archive: BinaryIO, first_chunk: Chunk, rows: Iterator[Chunk]) -> None:
    """Write the record starting at ``first_chunk``, consuming its other chunks from ``rows``."""
    http_head = first_chunk.http_head or b""
    headers = {
        name: getattr(first_chunk, column) for column, name in _HEADER_FIELDS.items()
    } | {
        "WARC-Profile": (
            _REVISIT_PROFILE if first_chunk.record_type == "revisit" else None
        ),
        "Content-Type": "application/http" if http_head else "application/octet-stream",
        "Content-Length": str(len(http_head) + first_chunk.payload_bytes),
    }
    lines = [
        f"{name}: {_one_line(value)}"
        for name, value in headers.items()
        if value is not None
    ]
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=31)
    archive.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
        )
    )

    bytes_written = 0
    for chunk_no, row in enumerate(chain([first_chunk], rows)):
        if (row.record_id, row.chunk_no) != (first_chunk.record_id, chunk_no):
            raise ValueError(
                f"chunk {chunk_no} of record {first_chunk.record_id} is out of place"
            )
        archive.write(compressor.compress(row.chunk))
        bytes_written += len(row.chunk)
        if bytes_written >= first_chunk.payload_bytes:
            break
    if bytes_written != first_chunk.payload_bytes:
        raise ValueError(
            f"the chunks of record {first_chunk.record_id} do not add up to its size"
        )
    archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _one_line(value: str) -> str:
    return value.replace("\r", quote("\r")).replace("\n", quote("\n"))


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in ``input_dir``."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.format("binaryFile").load(input_dir).select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records from the files in the ``path`` column, returning one row per chunk.

    Each row also has the running payload size and hash (``bytes_so_far``, ``sha256_so_far``) and
    an ``is_last`` flag. An empty payload yields one empty chunk. The job fails if a file is
    truncated or a payload does not match its hex-encoded SHA-256 digest header.
    """
    schema = arrow_schema(_READ_SCHEMA)

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (path,) in iter_rows(batches):
            fs, fs_path = _resolve_path(path)
            with fs.open_input_stream(fs_path, None) as raw:
                stream = gzip.open(raw) if path.endswith(".gz") else BufferedReader(raw)
                while raw_header := _read_header(stream, _MAX_HEADER_BYTES):
                    if raw_header.strip():
                        yield from _read_record(stream, raw_header, chunk_bytes)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(iter_chunks(batches), schema, "chunk")

    # Repartition explicitly: Spark sees only the size of the paths, not of the files behind them.
    paths = archives.select("path")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, _READ_SCHEMA
    )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, limited to ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_record(
    stream: BinaryIO, raw_header: bytes, chunk_bytes: int
) -> Iterator[tuple]:
    entries = (
        line.partition(":") for line in raw_header.decode(errors="replace").split("\n")
    )
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in entries}
    if not raw_header.startswith(b"WARC/") or "content-length" not in headers:
        raise ValueError(f"not the start of a WARC record: {raw_header[:40]!r}")
    size = int(headers["content-length"])
    http_head = None
    if headers.get("content-type", "").startswith("application/http"):
        http_head = _read_header(stream, min(size, _MAX_HEADER_BYTES))
        size -= len(http_head)
    header_values = (headers.get(name.lower()) for name in _HEADER_FIELDS.values())
    record = Chunk(*header_values, http_head, size, chunk_no=0, chunk=b"")

    hasher, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        chunk = stream.read(read_size)
        if len(chunk) < read_size:
            raise ValueError(f"record {record.record_id} is cut off")
        hasher.update(chunk)
        bytes_read += read_size
        yield *record[
            :-2
        ], chunk_no, chunk, bytes_read, hasher.hexdigest(), bytes_read == size
        if bytes_read == size:
            break
    actual = f"sha256:{hasher.hexdigest()}"
    expected = (record.payload_digest or "").lower()
    if (
        record.record_type != "revisit"
        and len(expected) == len(actual)
        and expected != actual
    ):
        raise ValueError(
            f"the payload of record {record.record_id} contradicts its digest"
        )
