"""Shared helpers for the corpus operators, including word splitting and deduplication by id."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmart.runtime import materialize_as_parquet

# ASCII whitespace, for use inside a regex character class. `bytes.split` splits on the same bytes.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{ASCII_WHITESPACE}]+"

# 32 MB of ids, which take about 250 MB as a hash table.
_MAX_BROADCAST_IDS = 4_000_000


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from the directory `location`."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Replace nulls in a text column with the empty string, keeping the column name."""
    return coalesce(col(name), lit("")).alias(name)


def text_as_bytes(name: str = "text") -> Column:
    """Apply `text_or_empty` and cast the result to binary."""
    return text_or_empty(name).cast("binary").alias(name)


def sanitize_utf8(name: str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(name)).alias(name)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per `key`, with the same columns as the input.

    Rows with a null key are dropped. Among rows that share a key, the one whose `content` sorts
    last is kept. Only the keys are shuffled to detect duplicates.
    """
    rows = rows.where(col(key).isNotNull())
    duplicate_keys = materialize_as_parquet(
        rows.groupBy(key).count().where("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return rows
    sort_key = struct(content, to_json(struct("*")))
    deduplicated_df = (
        rows.join(duplicate_keys, rows[key] == duplicate_keys[key], "left_semi")
        .groupBy(key)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
    return rows.join(
        duplicate_keys, rows[key] == duplicate_keys[key], "left_anti"
    ).union(deduplicated_df)


def prepare_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document, with a long `doc_id` and binary `text` (empty if null)."""
    deduplicated_df = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text")
    )
    return deduplicated_df.select("doc_id", text_as_bytes())


def exclude_ids(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, keeping all columns.

    The ids are counted to choose a join strategy. Up to `_MAX_BROADCAST_IDS` are broadcast, which
    avoids shuffling the texts. Larger sets use a shuffle hash join, which avoids sorting them.
    """
    ids = materialize_as_parquet(excluded_df.select("doc_id"))
    ids = ids.hint("broadcast" if ids.count() <= _MAX_BROADCAST_IDS else "shuffle_hash")
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[dict | list[tuple]]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns or lists of row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in function(batch for batch in batches if len(batch)):
            columns = (
                result
                if isinstance(result, dict)
                else dict(zip(arrow_schema.names, zip(*result)))
            )
            if columns:
                yield from pa.Table.from_pydict(
                    columns, schema=arrow_schema
                ).to_batches()

    return rows.mapInArrow(map_partition, schema)


def search_tiles(
    queries: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    search: Callable[[pa.Table, pa.Table], Iterable[Sequence[int]]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Cogroup both inputs into tiles by `keys` and return the matches of `search` as long columns.

    Tiles that are empty on either side are skipped.
    """

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        matches = (
            list(search(tile_queries, tile_rows))
            if len(tile_queries) and len(tile_rows)
            else []
        )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, len(output_cols)).T),
            output_cols,
        )

    # Re-alias the columns so that both sides can come from the same DataFrame.
    left, right = (side.toDF(*side.columns).groupBy(*keys) for side in (queries, rows))
    return left.cogroup(right).applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in output_cols)
    )
