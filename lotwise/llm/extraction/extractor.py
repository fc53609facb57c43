"""Train the main-text extractor on labelled pages and apply it to an HTML column."""

import re
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.batches import map_slices
from lotwise.llm.extraction.blocks import Page, parse_page
from lotwise.llm.extraction.chain import ChainModel
from lotwise.llm.extraction.features import extract_block_features
from lotwise.llm.extraction.layouts import generate_synthetic_pages

_LABEL = re.compile(r"""data-label=["']?(main|other)""")


class Extractor(NamedTuple):
    """A trained model that classifies each block of a page as main text or boilerplate."""

    model: ChainModel

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_pages: int = 2000) -> "Extractor":
        """Train on up to ``max_pages`` rows of the ``html`` column, sampled by hash.

        Elements are annotated with ``data-label="main"`` or ``"other"``. A block inherits the label
        of its nearest labelled ancestor and defaults to boilerplate. Raises ``ValueError`` if the
        pages contain no text.
        """

        def build_examples(batch: pa.RecordBatch) -> list:
            pages = [parse_page(html) for html in batch["html"].to_pylist()]
            return [
                [extract_block_features(page) for page in pages],
                [extract_labels(page) for page in pages],
            ]

        sample_df = (
            labelled_df.select("html")
            .dropna()
            .orderBy(F.xxhash64("html"))
            .limit(max_pages)
        )
        schema = "chain array<array<string>>, labels array<boolean>"
        examples = map_slices(sample_df, build_examples, schema, "html").toArrow()
        return cls(ChainModel.fit(*(column.to_pylist() for column in examples.columns)))

    @classmethod
    def standard(cls, spark: SparkSession) -> "Extractor":
        """Train the default extractor on the built-in synthetic pages."""
        return cls.fit(generate_synthetic_pages(spark))

    def extract(self, html: str) -> str:
        """Return a page's main-text blocks in document order, joined by single spaces."""
        page = parse_page(html)
        main_blocks = compress(
            page.blocks, self.model.decode(extract_block_features(page))
        )
        return " ".join(block.text for block in main_blocks)

    def main_text(self, html: Column | str) -> Column:
        """Return each page's main text, or an empty string if the page is null or has none.

        Rows are processed independently without a shuffle, so ids, duplicates and other columns
        have no effect. Runtime is linear in page size, even for deeply nested or malformed markup.
        """

        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(
                (self.extract(page.as_py() or "") for page in pages), pa.string()
            )

        return F.arrow_udf(extract_batch, "string")(html)


def extract_labels(page: Page) -> list[bool]:
    """Return one label per block of a labelled page, with ``True`` for main text."""
    is_main = {None: False}
    for element in page.elements:
        label = _LABEL.search(element.attributes)
        is_main[element] = label[1] == "main" if label else is_main[element.parent]
    return [is_main[block.element] for block in page.blocks]
