"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Null text is treated as empty, and empty input produces empty output. From the second stage on,
document ids are unique and non-null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.decontamination import drop_contaminated
from lotwise.llm.near_duplicates import NearDuplicates
from lotwise.llm.packing import SequencePacker
from lotwise.llm.pii.detector import Detector
from lotwise.llm.quality_classifier import QualityClassifier, is_held_out
from lotwise.llm.tables import read, stored, with_text


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read(spark, sf_dir, "labels").filter(~is_held_out())
    return QualityClassifier.fit(docs, labels).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return NearDuplicates().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return with_text(docs, Detector.standard(spark).redact(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed sequence."""
    return SequencePacker().pack(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
