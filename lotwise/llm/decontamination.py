"""Detect and drop training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.phrase_index import PhraseIndex
from lotwise.llm.tables import exclude_ids, workspace

WINDOW_WORDS = 10


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's word n-gram overlap with the benchmark items.

    ``benchmark`` has ``item_id`` and ``text``; :meth:`PhraseIndex.search` defines a match. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a match), the sorted distinct
    ``item_ids`` that match, and ``contaminated``. Items with a null id produce hits but are not
    listed, and duplicate items count once. An empty benchmark flags no documents.
    """
    doc_keys = ["segment", "ordinal"]
    matches_by_doc = index.search(benchmark, ngram_size, slop).groupBy(*doc_keys)
    hits = matches_by_doc.agg(
        _count_covered_words(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        index.documents()
        .join(hits, doc_keys, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop every row whose ``doc_id`` has a benchmark match, preserving all columns."""
    with workspace(docs.sparkSession) as store:
        report = measure_contamination(
            PhraseIndex.build(docs, store), benchmark, ngram_size, slop
        )
        return exclude_ids(docs, report.filter("contaminated"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of half-open spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        new_words = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            max_end.alias("reach"), (acc["words"] + new_words).alias("words")
        )

    zero = F.lit(0).cast("long")
    initial_state = F.struct(zero.alias("reach"), zero.alias("words"))
    return F.aggregate(F.sort_array(spans), initial_state, merge_span)["words"]
