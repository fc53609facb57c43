"""Apply one corpus operator to a Parquet table. Each output can be the next command's input."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import chat, quality_rules, warc
from lotwise.llm.decontamination import WINDOW_WORDS, drop_contaminated
from lotwise.llm.extraction.extractor import Extractor
from lotwise.llm.near_duplicates import NearDuplicates
from lotwise.llm.packing import SequencePacker, assemble_sequences
from lotwise.llm.pii.detector import Detector
from lotwise.llm.quality_classifier import THRESHOLD, QualityClassifier
from lotwise.llm.substring_dedup import deduplicate_text
from lotwise.llm.tables import with_text
from lotwise.runtime import build_session


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text of HTML pages as documents."""
    text = Extractor.standard(spark).main_text("html").alias("text")
    return spark.read.parquet(args.input).select(
        F.col("page_id").alias("doc_id"), "url", text
    )


def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a quality classifier on labels and keep the documents it accepts."""
    docs = spark.read.parquet(args.input)
    return QualityClassifier.fit(docs, spark.read.parquet(args.labels)).keep(
        docs, args.least_score
    )


def _apply_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that pass the weighted quality rules."""
    return quality_rules.keep(spark.read.parquet(args.input))


def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return NearDuplicates().drop(spark.read.parquet(args.input))


def _remove_repeated_substrings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove long substrings that occur earlier in the corpus."""
    return deduplicate_text(spark.read.parquet(args.input), args.length)


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the documents that overlap with a benchmark."""
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    return drop_contaminated(docs, benchmark, args.window, args.slop)


def _redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace PII with placeholder tags."""
    return with_text(
        spark.read.parquet(args.input), Detector.standard(spark).redact(F.col("text"))
    )


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into padded sequences."""
    packer = SequencePacker(args.capacity, args.end_id, args.tokenizer)
    return assemble_sequences(
        packer.pack(spark.read.parquet(args.input)), args.capacity, args.pad_id
    )


def _format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render conversations as training samples with turn and loss spans."""
    return chat.format_conversations(spark.read.parquet(args.input), chat.ChatMarkup())


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write pages to WARC files, and list the files."""
    return warc.write_archives(
        warc.build_page_records(spark.read.parquet(args.input)), args.folder
    )


def _unarchive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the WARC files under the input folder as a table of chunks."""
    return warc.read_archives(warc.list_archives(spark, args.input))


_COMMANDS = {
    "extract": (_extract, ""),
    "classify": (_classify, "--labels --least-score"),
    "apply-rules": (_apply_rules, ""),
    "deduplicate": (_deduplicate, ""),
    "cut-repeats": (_remove_repeated_substrings, "--length"),
    "decontaminate": (_decontaminate, "--benchmark --window --slop"),
    "redact": (_redact, ""),
    "pack": (_pack, "--capacity --end-id --pad-id --tokenizer"),
    "format-chats": (_format_chats, ""),
    "archive": (_archive, "--folder"),
    "unarchive": (_unarchive, ""),
}


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def unsigned(text: str) -> int:
    """Parse an unsigned 32-bit integer argument."""
    if not 0 <= int(text) < 2**32:
        raise ValueError(text)
    return int(text)


_OPTIONS = {
    "--labels": {"required": True, "help": "Parquet table of doc_id and quality"},
    "--least-score": {
        "type": float,
        "default": THRESHOLD,
        "help": "score that a document needs",
    },
    "--length": {
        "type": positive,
        "default": 100,
        "help": "bytes from which a repeat is cut",
    },
    "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "--window": {
        "type": positive,
        "default": WINDOW_WORDS,
        "help": "words that make a quotation",
    },
    "--slop": {
        "type": unsigned,
        "default": 0,
        "help": "other words that a quotation may contain",
    },
    "--capacity": {
        "type": positive,
        "default": SequencePacker.capacity,
        "help": "tokens in a sequence",
    },
    "--end-id": {
        "type": unsigned,
        "default": SequencePacker.end_id,
        "help": "id that ends a document",
    },
    "--pad-id": {"type": unsigned, "default": 0, "help": "id that fills a sequence up"},
    "--tokenizer": {"help": "tokenizers file; by default the one in $TOKENIZER_DIR"},
    "--folder": {
        "required": True,
        "help": "absolute path or URI of the folder for WARC files",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(prog="lotwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("input", help="where to read")
        subparser.add_argument("output", help="new Parquet folder for the result")
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    try:
        args.action(build_session(), args).write.parquet(args.output)
    except (ValueError, AnalysisException) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0
