"""Document quality classifier that uses attention pooling over passage features."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm import attention, buffers, passages
from lotwise.llm.batches import map_slices, iter_slices
from lotwise.llm.buffers import Texts
from lotwise.llm.tables import select_id_and_text, workspace

THRESHOLD = 0.3
_SLICE_BYTES = 1 << 18
_PASSAGE_BYTES = np.dtype(np.float16).itemsize * passages.NUM_FEATURES
# Prevents standardisation from amplifying features with near-zero variance in the training set.
_MIN_STDDEV = 0.1


class QualityClassifier(NamedTuple):
    """A trained quality model whose scores depend only on the text.

    Null text is scored as an empty string, and long texts are not truncated. Rows are scored
    independently, so null or duplicate ids have no effect. A model fitted without labels
    returns 0.5.
    """

    network: attention.Network
    centre: np.ndarray
    spread: np.ndarray
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 6000,
        passage_words: int = 64,
        max_passages: int = 150_000,
    ) -> "QualityClassifier":
        """Train on ``labels``, which has ``doc_id`` and a binary ``quality`` column.

        Whole documents are sampled by id hash, up to ``max_labels`` documents and
        ``max_passages`` passages in total (about 300 bytes each). Each id contributes one example,
        using one of its texts and its mean label. Null labels and labels with no matching document
        are ignored.
        """
        mean_labels = (
            labels.groupBy("doc_id").agg(F.avg("quality").alias("quality")).dropna()
        )
        sampled_labels = _shuffle_by_hash(mean_labels).limit(max_labels)
        with workspace(docs.sparkSession) as store:
            bags = store(_build_labelled_bags(docs, sampled_labels, passage_words))
            bags = (
                _limit_to_byte_budget(bags, max_passages * _PASSAGE_BYTES)
                .toArrow()
                .sort_by("doc_id")
            )
        data, bounds = Texts.of(bags["bag"].combine_chunks())
        features = data.view(np.float16).reshape(-1, passages.NUM_FEATURES)
        bounds = bounds // _PASSAGE_BYTES

        mean = features.sum(axis=0, dtype=np.float64) / max(len(features), 1)
        features = features - mean.astype(np.float32)
        # Leave the small word frequencies unscaled, so they only matter when many labels agree.
        surface_cols = slice(passages.NUM_SURFACE_FEATURES)
        scale = np.full(passages.NUM_FEATURES, 1.0)
        stddev = np.sqrt(
            np.square(features[:, surface_cols]).sum(axis=0) / max(len(features), 1)
        )
        scale[surface_cols] = np.maximum(stddev, _MIN_STDDEV)
        features /= scale
        network = attention.train(features, bounds, bags["quality"].to_numpy())
        return cls(network, mean, scale, passage_words)

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that a text has quality label 1."""

        def predict_scores(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([output.scores for output, _ in self._read(texts)])
            )

        return F.arrow_udf(predict_scores, "double")(text)

    def passage_weights(self, text: Column | str) -> Column:
        """Return per-passage attention weights, which show the passages that drive the score."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            arrays = [
                pa.ListArray.from_arrays(bounds, output.attention)
                for output, bounds in self._read(texts)
            ]
            return pa.concat_arrays(arrays)

        return F.arrow_udf(compute_weights, "array<double>")(text)

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to documents that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score("text") >= threshold)

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[attention.Activations, np.ndarray]]:
        for batch_slice in iter_slices(texts, _SLICE_BYTES):
            features, bounds = passages.extract_passage_features(
                Texts.of(texts[batch_slice]), self.passage_words
            )
            yield self.network.forward(
                (features - self.centre) / self.spread, bounds
            ), bounds


def _shuffle_by_hash(df: DataFrame) -> DataFrame:
    return df.orderBy(F.xxhash64("doc_id"), "doc_id")


def _build_labelled_bags(
    docs: DataFrame, sampled_labels: DataFrame, passage_words: int
) -> DataFrame:
    """Return the ``quality`` and a ``bag`` of passage features for each sampled id.

    ``sampled_labels`` must be small enough to broadcast.
    """

    def extract_features(batch: pa.RecordBatch) -> list:
        features, bounds = passages.extract_passage_features(
            Texts.of(batch["text"]), passage_words
        )
        bags = buffers.to_binary_array(features.ravel(), bounds * passages.NUM_FEATURES)
        return [batch["doc_id"], batch["quality"], bags]

    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    schema = "doc_id long, quality double, bag binary"
    bags = map_slices(labelled_docs, extract_features, schema, size=_SLICE_BYTES)
    return bags.groupBy("doc_id", "quality").agg(F.max("bag").alias("bag"))


def _limit_to_byte_budget(bags: DataFrame, byte_budget: int) -> DataFrame:
    """Greedily select bags in hash order, skipping any that would exceed ``byte_budget``."""
    skipped_ids = []
    for doc_id, size in _shuffle_by_hash(
        bags.select("doc_id", F.length("bag"))
    ).collect():
        if size <= byte_budget:
            byte_budget -= size
        else:
            skipped_ids.append(doc_id)
    return bags.filter(~F.col("doc_id").isin(skipped_ids))


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 20% evaluation split."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % 5 == 0
