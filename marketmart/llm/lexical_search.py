"""Ranked lexical search: exact integer BM25 top-k over an index of clustered posting blocks.

The index is a regular, query-independent table that can be written once and searched repeatedly.
It is split into segments of documents, each built within its input partition, so text is never
shuffled and posting lists stay short even for a term that occurs in every document. A search reads
the posting lists of its terms, evaluates every (segment, query block) pair, and merges the top hits.

Segments are searched in waves of increasing size. A query's k-th score from earlier waves is the
score threshold for the next one, so more posting blocks are pruned as the corpus grows.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    percentile_approx,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    xxhash64,
)

from marketmart.llm.arrays import iter_text_chunks
from marketmart.llm.corpus import (
    map_batches,
    deduplicate_by_id,
    search_tiles,
    sanitize_utf8,
)
from marketmart.llm.posting_blocks import (
    TERM_PATTERN,
    BlockSearcher,
    build_posting_blocks,
    build_postings,
    split_terms,
)
from marketmart.operators.frames import literal_frame
from marketmart.operators.joins import lookup_join, prefilter_by_keys
from marketmart.operators.ranking import top_per_group
from marketmart.runtime import Totals, materialize_as_parquet

_CHUNK_BYTES = 1 << 20

# Cumulative fractions of segments at which waves end. Those below one segment are skipped.
_WAVE_ENDS = [16**-power for power in (4, 3, 2, 1)]

_RANKING_SCHEMA = {"item_id": "long", "rank": "int", "doc_id": "long", "score": "long"}

# Each segment has one row per term, plus a header row (null term) that lists its documents.
_POSTING_LIST_SCHEMA = {
    "term": "binary",
    "rank": "int",
    "docs": "array<int>",
    "counts": "array<int>",
    "block_sizes": "array<int>",
    "peaks": "binary",
    "summaries": "binary",
}
_HEADER_SCHEMA = {"doc_ids": "array<long>", "damping": "array<long>"}
_INDEX_SCHEMA = {
    "segment": "long",
    "n_documents": "long",
    **_POSTING_LIST_SCHEMA,
    **_HEADER_SCHEMA,
}


@dataclass(frozen=True)
class IndexConfig:
    """Scoring and index layout settings. Only the first two affect search results.

    Attributes:
        k1_tenths: BM25 term frequency saturation (k1), in tenths.
        b_percent: BM25 document length normalization (b), in percent.
        segment_bytes: Bytes of text per segment. This and the longest text bound task memory.
        block_size: Average number of documents per posting block.
        summary_terms: Number of a segment's most frequent terms included in block summaries.
    """

    k1_tenths: int = 8
    b_percent: int = 90
    segment_bytes: int = 1 << 23
    block_size: int = 64
    summary_terms: int = 512

    def __post_init__(self):
        sizes = (self.segment_bytes, self.block_size, self.summary_terms)
        if min(sizes) < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"invalid settings: {self}")


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    indexing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Build a single-use index in the shared directory and run `search` on it."""
    return search(materialize_as_parquet(build_index(documents, indexing)), queries, k)


def build_index(
    documents: DataFrame, indexing: IndexConfig = IndexConfig()
) -> DataFrame:
    """Build an inverted index of all terms in `documents`, ready to be written as a table.

    Terms are delimited by ASCII control characters, whitespace and punctuation, with A-Z lowercased.
    Null or empty texts have no terms and are excluded from statistics; long texts are not truncated.
    Rows with a null id are dropped, the rest are deduplicated by id (see `deduplicate_by_id`), and
    other columns are ignored. Empty input produces an empty index.
    """
    deduplicated = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text")
    )
    texts = deduplicated.select("doc_id", sanitize_utf8().cast("binary").alias("text"))
    lengths = map_batches(texts, _compute_doc_lengths, "length long")
    n_documents, n_terms = lengths.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    build = partial(
        _build_segments, indexing=indexing, n_documents=n_documents, n_terms=n_terms
    )
    return map_batches(texts, build, ", ".join(map(" ".join, _INDEX_SCHEMA.items())))


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, *, block_terms: int = 1 << 16
) -> DataFrame:
    """Return the top `k` documents with a positive score for each of `queries` (`item_id`, `text`).

    The score is the sum, over the query's distinct terms, of the term's weight (in thousandths)
    times its impact (in millionths). Ties are broken by ascending `doc_id`. Queries that are null
    or have no indexed terms return no rows. Queries with a null id are dropped and the rest are
    deduplicated by id. Long queries are not truncated, and other columns are ignored.

    Args:
        block_terms: Average number of query terms a task holds in memory at once.

    Returns:
        `item_id`, `rank` (1-based), `doc_id` and `score`.
    """
    if min(k, block_terms) < 1:
        raise ValueError("k and block_terms must be positive")
    headers = index.filter("term IS NULL").select(
        "segment", "n_documents", *_HEADER_SCHEMA
    )
    lists = index.filter("term IS NOT NULL").select(
        "segment", "n_documents", *_POSTING_LIST_SCHEMA
    )
    totals = Totals()
    query_terms = materialize_as_parquet(
        _weight_query_terms(queries, headers, lists), totals
    )
    n_blocks = totals["count"] // block_terms + 1
    query_terms = query_terms.withColumn(
        "block", pmod(xxhash64("item_id"), lit(n_blocks))
    )

    block_ids = explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
    tiles = headers.withColumn("block", block_ids)
    term_blocks = materialize_as_parquet(
        query_terms.groupBy("term").agg(collect_set("block").alias("block"))
    )
    matched_lists = lookup_join(
        prefilter_by_keys(lists, term_blocks, ["term"]), term_blocks, ["term"]
    )
    ranking = literal_frame(index.sparkSession, _RANKING_SCHEMA)
    for wave_filter in _segment_range_filters(headers):
        hits = search_tiles(
            lookup_join(
                tiles.filter(wave_filter),
                _build_query_blocks(query_terms, ranking, k),
                ["block"],
            ),
            matched_lists.filter(wave_filter).withColumn("block", explode("block")),
            ["block", "segment"],
            partial(_hits, k=k),
            ["item_id", "doc_id", "score"],
        )
        candidates = hits.unionByName(ranking.drop("rank"))
        top_k = top_per_group(candidates, ["item_id"], [desc("score"), "doc_id"], k)
        ranking = materialize_as_parquet(
            top_k.withColumnRenamed("place", "rank").select(*_RANKING_SCHEMA)
        )
    return ranking


def _segment_range_filters(headers: DataFrame) -> list[Column]:
    """Return disjoint filters covering all segments. Range predicates let the index scan be pruned."""
    segment = col("segment")
    quantiles = percentile_approx(segment, _WAVE_ENDS, round(2 / _WAVE_ENDS[0]))
    n_segments, cutoffs = headers.agg(count("*"), quantiles).first()
    ends = sorted(
        {
            end
            for fraction, end in zip(_WAVE_ENDS, cutoffs or ())
            if fraction * n_segments >= 1
        }
    )
    cumulative_filters = [lit(False), *(segment <= end for end in ends), lit(True)]
    return [~previous & current for previous, current in pairwise(cumulative_filters)]


def _build_query_blocks(
    query_terms: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Collect each block's query terms into `entries`, with the minimum score for a new hit."""
    kth_scores = ranking.filter(col("rank") == k).select("item_id", "score")
    entry = struct(
        "item_id", coalesce("score", lit(1)).alias("floor"), "term", "weight"
    )
    with_thresholds = query_terms.join(kth_scores, "item_id", "left")
    return materialize_as_parquet(
        with_thresholds.groupBy("block").agg(collect_list(entry).alias("entries"))
    )


def _compute_doc_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        yield {"length": split_terms(chunk["text"].to_pylist())[1]}


def _build_segments(
    batches: Iterable[pa.RecordBatch],
    indexing: IndexConfig,
    n_documents: int,
    n_terms: int,
) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches, indexing.segment_bytes):
        postings = build_postings(chunk["text"].to_pylist())
        doc_ids = chunk["doc_id"].to_numpy()
        if not len(postings.terms):
            continue
        # Use Python integers so the product cannot overflow, regardless of corpus size.
        scaled_lengths = (
            indexing.b_percent
            * n_documents
            * postings.lengths.astype(object)
            // n_terms
        )
        damping = indexing.k1_tenths * (
            100 - indexing.b_percent + scaled_lengths.astype(np.int64)
        )
        header = {
            "n_documents": [np.count_nonzero(postings.lengths)],
            "doc_ids": [doc_ids],
            "damping": [damping],
        }
        lists = build_posting_blocks(
            postings, damping, indexing.block_size, indexing.summary_terms
        )
        for columns in (header, lists):
            n_rows = len(columns["n_documents"])
            segment_column = {"segment": np.full(n_rows, doc_ids.min())}
            yield dict.fromkeys(
                _INDEX_SCHEMA, pa.nulls(n_rows)
            ) | segment_column | columns


def _weight_query_terms(
    queries: DataFrame, headers: DataFrame, lists: DataFrame
) -> DataFrame:
    """Return each query's distinct indexed terms that have a positive IDF `weight`."""
    lowercased = translate(
        sanitize_utf8(), string.ascii_uppercase, string.ascii_lowercase
    )
    distinct_terms = array_distinct(
        regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)
    )
    unique_queries = deduplicate_by_id(
        queries.select(col("item_id").cast("long"), "text"), "item_id"
    )
    terms = unique_queries.select(
        "item_id", explode(distinct_terms.cast("array<binary>")).alias("term")
    )
    n_documents = headers.agg(F.sum("n_documents")).scalar()
    idf = floor(1000 * log((2 * n_documents + 2) / (2 * col("frequency") + 1)))
    weights = (
        prefilter_by_keys(lists, terms, ["term"])
        .groupBy("term")
        .agg(F.sum("n_documents").alias("frequency"))
        .select("term", idf.alias("weight"))
    )
    return lookup_join(terms, weights.filter("weight > 0"), ["term"])


def _hits(tile: pa.Table, lists: pa.Table, k: int) -> Iterator[tuple[int, int, int]]:
    searcher = BlockSearcher(
        lists, *(tile[name][0].values.to_numpy() for name in _HEADER_SCHEMA)
    )
    queries: dict[tuple[int, int], dict[bytes, int]] = {}
    entry_columns = (
        column.to_pylist() for column in tile["entries"][0].values.flatten()
    )
    for item_id, min_score, term, weight in zip(*entry_columns):
        queries.setdefault((item_id, min_score), {})[term] = weight
    for (item_id, min_score), query in queries.items():
        for doc_id, score in zip(*searcher.best(query, k, min_score)):
            yield item_id, doc_id, score
