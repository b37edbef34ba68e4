"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "no\xa0break\u2003here \x1c \x85 ÄÖ İ ß \U0001f600 日本語 a\x00b",
    "\n\nline\r\nline\r\n\nline\n",
    "it's <|endoftext|> 1,024.5 #*$%&|<>",
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` random lowercase words. Duplicates are possible but unlikely."""
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame from tuples, with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str]
) -> DataFrame:
    """Build a documents DataFrame. IDs are the mapping's keys, or else sequential from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def benchmark(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of benchmark items with sequential IDs from 0."""
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a labels DataFrame from (doc_id, quality) tuples."""
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a pages DataFrame from (page_id, url, html) tuples."""
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def read_sample_column(folder: Path, name: str, column: str = "text") -> dict:
    """Read one column of a sample table into a dict keyed by the table's ID (its first column)."""
    arrow_table = pq.read_table(folder / f"{name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def write_documents(folder: Path, texts: Iterable[str | None]) -> str:
    """Write the texts as a `documents` table with IDs from 0, and return the folder path."""
    texts = pa.array(texts, pa.string())
    arrow_table = pa.table(
        {"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts}
    )
    pq.write_table(arrow_table, folder / "documents.parquet")
    return str(folder)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load a tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(tokenizer_path(name))
