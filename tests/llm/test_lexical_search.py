"""Tests for ranked search and posting block pruning, checked against brute-force scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marketmart.llm import queries
from marketmart.llm.lexical_search import (
    IndexConfig,
    build_index,
    rank_documents,
    search,
)
from marketmart.llm.posting_blocks import (
    BlockSearcher,
    build_posting_blocks,
    build_postings,
)
from marketmart.runtime import materialize_as_parquet
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, benchmark, documents, random_text

pytestmark = pytest.mark.side_by_side

SMALL_INDEX_CONFIG = IndexConfig(segment_bytes=2_000, block_size=4, summary_terms=8)


def terms_of(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_top_k(
    term_freqs: dict, length_norms: dict, weights: dict, k: int
) -> list[tuple[int, int]]:
    scores = {
        doc_id: sum(
            w * (10**9 * tf[t] // (1000 * tf[t] + length_norms[doc_id]))
            for t, w in weights.items()
        )
        for doc_id, tf in term_freqs.items()
    }
    return sorted(
        ((d, s) for d, s in scores.items() if s), key=lambda hit: (-hit[1], hit[0])
    )[:k]


def brute_force_search(texts, query_texts, k=10) -> list[tuple]:
    term_freqs = {doc_id: tf for doc_id, tf in enumerate(map(terms_of, texts)) if tf}
    n_docs = len(term_freqs)
    n_tokens = sum(tf.total() for tf in term_freqs.values())
    length_norms = {
        doc_id: 8 * (10 + 90 * tf.total() * n_docs // n_tokens)
        for doc_id, tf in term_freqs.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    hits = []
    for item_id, terms in enumerate(map(terms_of, query_texts)):
        weights = {
            t: int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[t] + 1)))
            for t in terms
        }
        top_hits = brute_force_top_k(term_freqs, length_norms, weights, k)
        hits += [(item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return hits


def build_single_segment_search(
    texts, block_size: int, summary_terms: int
) -> BlockSearcher:
    postings = build_postings([text.encode() for text in texts])
    length_norms = 80 + 50 * postings.lengths
    posting_lists = pa.table(
        build_posting_blocks(postings, length_norms, block_size, summary_terms)
    )
    return BlockSearcher(posting_lists, np.arange(len(texts)), length_norms)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from("aaabbcdefg"), min_size=1).map(" ".join), min_size=1
    ),
    st.dictionaries(st.sampled_from("abcdefgz").map(str.encode), st.integers(1, 3_000)),
    st.tuples(st.integers(1, 4), st.integers(1, 8), st.integers(1, 3)),
)
def test_block_pruning_never_drops_a_top_k_hit(texts, weights, params):
    *index_params, k = params
    term_freqs = dict(enumerate(map(terms_of, texts)))
    length_norms = {doc_id: 80 + 50 * tf.total() for doc_id, tf in term_freqs.items()}
    searcher = build_single_segment_search(texts, *index_params)
    expected = brute_force_top_k(term_freqs, length_norms, weights, k)
    assert list(zip(*searcher.best(weights, k))) == expected
    for min_score in {score + offset for _, score in expected for offset in (0, 1)}:
        qualifying_hits = [hit for hit in expected if hit[1] >= min_score]
        assert list(zip(*searcher.best(weights, k, min_score))) == qualifying_hits


def test_score_threshold_from_larger_corpus_prunes_more_blocks():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(2_000)]
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [" ".join(rng.choices(words, zipf_weights, k=40)) for _ in range(8_500)]
    large_searcher = build_single_segment_search(texts[500:], 16, 512)
    with_threshold, without_threshold = (
        build_single_segment_search(texts[:500], 16, 512) for _ in range(2)
    )
    for _ in range(20):
        ranks = rng.choices(range(len(words)), zipf_weights, k=8)
        query = {
            words[rank].encode(): round(1000 * math.log(rank / 5 + 1.1))
            for rank in ranks
        }
        with_threshold.best(query, 10, large_searcher.best(query, 10)[1][-1])
        without_threshold.best(query, 10)
    assert with_threshold.n_scored < 0.6 * without_threshold.n_scored


def test_block_summaries_prune_unrelated_topics():
    rng = random.Random(1)
    topics = [random_text(rng, 20).split() for _ in range(8)]
    texts = [" ".join(rng.choices(topics[i % 8], k=80)) for i in range(8_000)]
    # The rarest query term occurs in every topic; the other query terms occur in only one.
    texts = [f"{text} shared" if rng.random() < 0.1 else text for text in texts]
    query = {b"shared": 3_000} | {term.encode(): 200 for term in topics[0][:5]}
    with_summaries, without_summaries = (
        build_single_segment_search(texts, 16, n_terms) for n_terms in (512, 1)
    )
    assert np.array_equal(
        with_summaries.best(query, 10), without_summaries.best(query, 10)
    )
    assert with_summaries.n_scored < 0.5 * without_summaries.n_scored


def test_sample_results_match_reference_sql(spark, samples):
    result_df = queries.benchmark_search(spark, str(samples / "sf0.01"))
    assert_matches_sql(result_df, samples / "sf0.01", "benchmark_search")


def test_edge_cases_duplicates_and_long_queries_match_brute_force(spark):
    rng = random.Random(1)
    words = ["The", "the", "THE", "É", "é", "a1", "x_y", *random_text(rng, 30).split()]
    texts = [
        " ".join(rng.choices(words, range(37, 0, -1), k=n % 40)) for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[9]] * 150,
        random_text(rng, 30_000),
        "x" * 300_000,
    ]
    query_texts = [
        *EDGE_CASE_TEXTS,
        *texts[5:20],
        "unknown",
        texts[-2][-9_000:],
        texts[-1],
    ]
    docs_df, queries_df = documents(spark, texts), benchmark(spark, query_texts)
    conflicting_columns = dict.fromkeys(
        ("term", "segment", "block", "score", "rank"), lit("x")
    )
    docs_df, queries_df = (
        df.union(df.limit(20)).withColumns(conflicting_columns)
        for df in (docs_df, queries_df)
    )
    result_df = rank_documents(docs_df, queries_df, 10, SMALL_INDEX_CONFIG)
    assert_same_rows(to_tuples(result_df), brute_force_search(texts, query_texts))


def test_persisted_index_serves_batched_queries(spark, tmp_path):
    rng = random.Random(1)
    words = random_text(rng, 50).split()
    texts = [" ".join(rng.choices(words, k=12)) for _ in range(200)]
    build_index(documents(spark, texts), SMALL_INDEX_CONFIG).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    for query_texts, k in ((texts[:30], 3), (words[:2], 500)):
        result_df = search(index_df, benchmark(spark, query_texts), k, block_terms=40)
        assert_same_rows(
            to_tuples(result_df), brute_force_search(texts, query_texts, k)
        )


def test_ties_break_by_smallest_doc_id_across_search_rounds(spark):
    # Each segment holds IDs `n` and `599 - n`, so the first search round covers the largest IDs.
    texts = ["tie a", "tie b", "off c"] * 200
    doc_ids = [doc_id for n in range(300) for doc_id in (n, 599 - n)]
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": [texts[n] for n in doc_ids]})
    )
    index_df = materialize_as_parquet(
        build_index(docs_df, IndexConfig(segment_bytes=10))
    )
    assert index_df.filter("term IS NULL").count() >= 256
    query_texts = ["tie", "off", "a c"]
    result_df = search(index_df, benchmark(spark, query_texts), 2)
    assert_same_rows(to_tuples(result_df), brute_force_search(texts, query_texts, 2))


def test_term_in_every_document_has_zero_idf_in_large_corpus(spark):
    docs_df = documents(spark, ["common"] * 999 + ["common rare"])
    result_df = rank_documents(docs_df, benchmark(spark, ["common", "common rare"]))
    assert to_tuples(result_df, "item_id", "rank", "doc_id") == [(1, 1, 999)]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), ([None, "?"], ["a"])]
)
def test_empty_or_termless_input_returns_no_rows(spark, texts, items):
    assert (
        to_tuples(rank_documents(documents(spark, texts), benchmark(spark, items)))
        == []
    )
