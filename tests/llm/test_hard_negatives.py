"""Tests that hard negative mining matches brute force and that pruning is lossless and effective."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col, lit

from marketmart.llm.hard_negatives import MiningConfig, mine_hard_negatives
from marketmart.llm.length_buckets import EMPTY_BAND, BandSearch, Focus, bucket_by_norm
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import table

pytestmark = pytest.mark.side_by_side

SMALL_TILE_CONFIG = MiningConfig(shard_rows=60, block_anchors=9)


def embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def mine_triplets(embeddings_df, config=SMALL_TILE_CONFIG, every=5) -> list[tuple]:
    return to_tuples(
        mine_hard_negatives(embeddings_df, col("vec_id") % every == 0, config)
    )


def brute_force_triplets(rows, every=5) -> list[tuple]:
    quantised = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id, (anchor, anchor_label) in quantised.items():
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label == anchor_label)
            for vec_id, (vector, label) in quantised.items()
            if anchor_id % every == 0 and vec_id != anchor_id
        )
        for positive, positive_id, _ in [row for row in ranked if row[2]][:5]:
            hard_negatives = [
                r
                for r in ranked
                if not r[2] and 95 * positive <= 100 * r[0] <= 50 * positive
            ]
            for rank, (negative, negative_id, _) in enumerate(hard_negatives[:3], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, -positive, -negative)
                )
    return triplets


@settings(deadline=None, max_examples=300)
@given(
    arrays(np.int64, array_shapes(min_dims=2, max_dims=2), elements=st.integers(-6, 6))
)
def test_pruning_keeps_all_vectors_at_or_above_threshold(vectors):
    for anchor in (vectors[0], -vectors[-1]):
        for size in (1, len(vectors)):
            scores, (bucket,) = vectors[:size] @ anchor, bucket_by_norm(vectors[:size])
            thresholds = np.unique([*scores, 0])
            focus = Focus.of(np.tile(anchor, (len(thresholds), 1)))
            for threshold, is_candidate in zip(
                thresholds, bucket.candidates(focus, thresholds)
            ):
                assert set(np.flatnonzero(scores >= threshold)) <= set(
                    bucket.rows[is_candidate]
                )


@pytest.mark.parametrize("spread", [0, 1], ids=["by coordinates", "by lengths too"])
def test_most_vectors_are_pruned_before_scoring(spread):
    rng = np.random.default_rng(1)
    directions = rng.standard_normal((40_000, 6))
    norms = 999 * rng.lognormal(0, spread, (40_000, 1))
    vectors = (norms * directions / np.linalg.norm(directions, axis=1)[:, None]).astype(
        np.int64
    )
    search = BandSearch(np.arange(40_000), vectors, np.zeros(40_000))
    expected = [
        [anchor, 0, row, scores[row]]
        for anchor, scores in enumerate(vectors[:20] @ vectors.T)
        for row in np.argsort(-scores, kind="stable")[:3]
    ]
    bands = np.full((20, 1, 2), (0, 2**60))
    assert search.best(vectors[:20], np.ones(20), bands, 3).tolist() == expected
    assert search.n_verified < (0.02 if spread else 0.15) * 20 * 40_000


@pytest.mark.parametrize("kind", [np.float32, np.int64])
@pytest.mark.parametrize(("dimensions", "largest"), [(1, 3), (3, 2), (4, 60), (48, 9)])
def test_band_search_matches_full_sort_with_many_anchors_ties_and_uneven_bands(
    dimensions, largest, kind
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-largest, largest + 1, (6000, dimensions))
    ids = rng.permutation(6000) - 3000
    labels = rng.integers(0, 3, 6000)
    anchors = vectors[:300]
    scores = anchors @ vectors.T
    bands = np.sort(scores[:, :6].reshape(-1, 3, 2))
    bands[::2, 0, 1], bands[::3, 2], bands[::50] = 2**62, EMPTY_BAND, EMPTY_BAND
    expected = []
    for anchor, anchor_scores in enumerate(scores):
        order = np.lexsort((ids, -anchor_scores))
        for band, (low, high) in enumerate(bands[anchor]):
            is_eligible = (
                (labels != labels[anchor])
                & (anchor_scores >= low)
                & (anchor_scores <= high)
            )
            expected += [
                [anchor, band, ids[row], anchor_scores[row]]
                for row in order[is_eligible[order]][:3]
            ]
    search = BandSearch(ids, vectors.astype(kind), labels)
    assert (
        search.best(anchors.astype(kind), labels[:300], bands, 3).tolist() == expected
    )


@pytest.mark.parametrize(
    "size", [1 / 256, 1, 3e5], ids=["ties", "unit", "beyond doubles"]
)
def test_matches_brute_force_with_edge_cases_duplicates_and_label_skew(spark, size):
    rng = random.Random(1)

    def random_vector() -> list[float]:
        return [size * rng.uniform(-4, 4) for _ in range(rng.choice([3, 3, 3, 2]))]

    repeated_vector = random_vector()
    labels = [1, 1, 1, 2, 3, -4]
    rows = [
        (
            n,
            rng.choice([repeated_vector, random_vector(), random_vector()]),
            rng.choice(labels),
        )
        for n in range(-99, 300)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0, None],
        [math.nan],
        [-math.inf, 1.0],
        repeated_vector,
    ]
    rows += [(1000 + 5 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        (2000, repeated_vector, None),
        (None, repeated_vector, 1),
        (2005, repeated_vector, 99),
        *rows[:50],
    ]
    conflicting_columns = dict.fromkeys(
        ("id", "vector", "group", "bands", "block", "score"), lit("x")
    )
    expected = brute_force_triplets(rows)
    assert len(expected) > 500
    assert_same_rows(
        mine_triplets(embeddings(spark, rows).withColumns(conflicting_columns)),
        expected,
    )


def test_sample_data_matches_brute_force(spark, samples):
    path = samples / "sf0.1" / "embeddings.parquet"
    triplets = mine_triplets(spark.read.parquet(str(path)), MiningConfig(), every=50)
    assert_same_rows(
        triplets, brute_force_triplets(to_tuples(pq.read_table(path)), every=50)
    )


def test_band_is_inclusive_and_empty_for_positives_scoring_below_zero(spark):
    values = [(1, 0), (100, 0), (-100, 0), (96, 1), (95, 1), (50, 1), (49, 1), (-60, 1)]
    rows = [
        (vec_id, [value / 256], label) for vec_id, (value, label) in enumerate(values)
    ]
    triplets = mine_triplets(embeddings(spark, rows), every=99)
    assert sorted(triplets) == [(0, 1, 1, 4, 100, 95), (0, 1, 2, 5, 100, 50)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1), (5, [1.0], 1)]])
def test_returns_no_triplets_for_empty_input_no_anchors_or_single_label(spark, rows):
    assert mine_triplets(embeddings(spark, rows)) == []


def test_rejects_vector_that_would_overflow(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        mine_triplets(embeddings(spark, [(0, [1e30], 1)]))
