"""Small synthetic corpora for testing the corpus operators."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.buffers import Texts
from tests.support import get_data_folder, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "start end bytes size class_id group part ids length score votes segment key row".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "\x00\x01 \x1f",
    "naïve 𝔘ni code 日本語 🙂",
    "a\r\nb\n\nc",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words mixed with common stop words."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "a", "is", "it"])
        punctuation = rng.choices(["", ",", ".", ".\n"], [80, 8, 9, 3])[0]
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) + punctuation

    return " ".join(generate_word() for _ in range(num_words))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that the operators must not confuse with internal columns of the same name."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(
    spark: SparkSession, texts: list[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a DataFrame of ``texts`` with IDs from 0, plus ``extra_rows`` with explicit IDs."""
    df = make_df(spark, "doc_id bigint, text string", [*enumerate(texts), *extra_rows])
    return add_conflicting_columns(df.repartition(3))


def make_texts(*texts: str | None) -> Texts:
    """Wrap strings in the ``Texts`` buffer that Spark tasks operate on."""
    return Texts.of(pa.array(texts, pa.string()))


def read_sample_rows(table: str, folder: str = "sf0.001") -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(f"{get_data_folder(folder)}/{table}.parquet").to_pylist()
