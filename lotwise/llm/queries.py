"""Queries that run the operators on the tables in a data directory and return compact reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import chat, quality_rules, warc
from lotwise.llm.chat_digests import digest_samples
from lotwise.llm.decontamination import measure_contamination
from lotwise.llm.extraction.extractor import Extractor
from lotwise.llm.near_duplicates import NearDuplicates
from lotwise.llm.packing import SequencePacker
from lotwise.llm.phrase_index import PhraseIndex
from lotwise.llm.pii.detector import Detector
from lotwise.llm.quality_classifier import THRESHOLD, QualityClassifier, is_held_out
from lotwise.llm.substring_dedup import remove_repeated_substrings
from lotwise.llm.tables import read
from lotwise.runtime import scratch_folder


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the high-confidence ones."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    detected_spans = Detector.standard(spark).spans(F.col("text")).alias("found")
    certain_spans = F.filter("found", lambda span: span["certain"])
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", detected_spans)
        .select(
            "doc_id",
            *(
                count_spans(kind).alias(f"n_{kind}")
                for kind in ("email", "ip", "card", "phone")
            ),
            F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
            format_spans(F.col("found")).alias("spans"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    index = PhraseIndex.build(read(spark, data_dir, "documents"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(index, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    model = QualityClassifier.fit(
        docs, read(spark, data_dir, "labels").filter(~is_held_out())
    )
    score = model.score("text").alias("score")
    scored_docs = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main text counts and whether it passes the weighted quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_docs = quality_rules.score_documents(read(spark, data_dir, "documents"))
    return scored_docs.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def summarise_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte repeats, reporting removal counts and a retained-text digest per document."""
    return remove_repeated_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near duplicates."""
    return NearDuplicates().classes(read(spark, data_dir, "documents"))


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate."""
    text = Extractor.standard(spark).main_text("html").alias("text")
    pages = read(spark, data_dir, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch folder and list the records read back."""
    records = warc.build_page_records(read(spark, data_dir, "pages"))
    chunks = warc.read_archives(warc.write_archives(records, scratch_folder(spark)))
    header_digest = F.substring_index("payload_digest", ":", -1)
    digest = F.when(F.col("record_type") == "revisit", header_digest).otherwise(
        F.col("sha256_so_far")
    )
    return chunks.filter("is_last").select(
        warc.parse_page_id("record_id").alias("page_id"),
        warc.full_payload_bytes().alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each chunk."""
    return SequencePacker().pack(read(spark, data_dir, "documents")).drop("ids")


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text recovered from the samples."""
    markup = chat.ChatMarkup()
    return digest_samples(chat.format_conversations(turns, markup), markup)
