"""Tests for SimHash clustering, checked against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketmart.llm import queries
from marketmart.llm.covering import replicate_to_anchors, link_close_points
from marketmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from marketmart.runtime import materialize_as_parquet
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_column,
    table,
    write_documents,
)
from tests.measure import get_physical_plan

pytestmark = pytest.mark.side_by_side


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def connected_components(nodes, edges) -> dict:
    neighbours, roots = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def brute_force_clusters(texts: dict):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    return [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in fingerprints.items()
    ]


def points(spark, fingerprints: dict):
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64)
    return table(
        spark, zip(fingerprints, signed), node=pa.int64(), fingerprint=pa.int64()
    )


def test_sample_data_matches_brute_force(spark, samples):
    result = queries.simhash_groups(spark, str(samples / "sf0.01"))
    assert_same_rows(
        to_tuples(result),
        brute_force_clusters(read_sample_column(samples / "sf0.01", "documents")),
    )


def test_edge_case_texts_match_brute_force(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "two words", "ÄÖ", "äö", "a b c d"] * 2
    result = queries.simhash_groups(spark, write_documents(tmp_path, texts))
    assert_same_rows(to_tuples(result), brute_force_clusters(dict(enumerate(texts))))


def test_long_text_fingerprint_counts_all_shingles():
    text = random_text(random.Random(1), 70_000)
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(1, 1024), (3, 1024), (3, 2), (5, 1024)]
)
def test_anchor_edges_give_same_components_as_all_pairs(spark, distance, tile_size):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(distance - 1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(enumerate(set(values)))
    edges = to_tuples(
        link_close_points(points(spark, fingerprints), distance, tile_size)
    )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = {node: node << 40 for node in range(4096)}
    edges = to_tuples(link_close_points(points(spark, fingerprints), 3))
    assert set(connected_components(fingerprints, edges).values()) == {0}
    assert len(edges) < 25 * len(fingerprints)


def test_point_has_one_primary_anchor_per_half_and_bounded_replication(spark):
    rng = random.Random(1)
    replicas_df = replicate_to_anchors(
        points(spark, {node: rng.getrandbits(64) for node in range(300)}), 3
    )
    assert set(
        to_tuples(replicas_df.filter("at_home").groupBy("node").count(), "count")
    ) == {(2,)}
    assert max(to_tuples(replicas_df.groupBy("node").count(), "count")) == (32,)


def test_replicas_of_small_points_table_are_not_broadcast(spark):
    rng = random.Random(1)
    points_df = materialize_as_parquet(
        points(spark, {node: rng.getrandbits(64) for node in range(300)})
    )
    assert "Broadcast" not in get_physical_plan(link_close_points(points_df, 3))


def test_documents_join_to_groups_without_broadcast(spark):
    docs_df = documents(
        spark, {seed: random_text(random.Random(seed), 50) for seed in range(20)}
    )
    assert "Broadcast" not in get_physical_plan(near_duplicate_groups(docs_df))


def test_deduplication_keeps_smallest_id_per_group(spark):
    text, other_text = (random_text(random.Random(seed), 20_000) for seed in (1, 2))
    docs_df = documents(
        spark, {7: text, 3: text.replace(" a", "\nA"), 9: f"{text} more", 8: other_text}
    )
    assert sorted(to_tuples(drop_near_duplicates(docs_df), "doc_id")) == [(3,), (8,)]
