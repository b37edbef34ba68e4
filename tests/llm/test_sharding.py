"""Tests for sharding, checked against an item-by-item best-fit-decreasing implementation."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif

from marketmart.llm import queries
from marketmart.llm.best_fit import best_fit_decreasing, find_bin_capacity, level
from marketmart.llm.sharding import assign_shards, write_shards
from tests.compare import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_column,
)

pytestmark = pytest.mark.side_by_side

SIZES = st.lists(st.integers(1, 60), max_size=150)


def reference_bin_packing(sizes, capacity) -> list[int]:
    """Return the bin index of each item, in descending order of item size."""
    free_space, bins = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        bins.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [capacity] * (not candidates)
        free_space[bins[-1]] -= size
    return bins


def validate_and_get_shard_sizes(rows, texts: dict) -> list[int]:
    """Assert the manifest's invariants and return the size of each shard in bytes."""
    slots = defaultdict(list)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for doc_id, size, checksum, shard, slot in rows:
        text = (texts[doc_id] or "").encode()
        assert (size, checksum) == (len(text) + 1, zlib.crc32(text))
        slots[shard].append(slot)
        shard_sizes[shard] += size
        shards_by_text[text].add(shard)
    assert sorted(row[0] for row in rows) == sorted(texts)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return [shard_sizes[shard] for shard in sorted(shard_sizes)]


@settings(deadline=None)
@given(SIZES, st.integers(1, 120))
def test_bulk_placement_matches_reference(sizes, capacity):
    placements = best_fit_decreasing(Counter(sizes), capacity)
    bins = [
        placement.bin
        for placement in placements
        for _ in range(placement.first, placement.end)
    ]
    assert bins == reference_bin_packing(sizes, capacity)


@settings(deadline=None)
@given(SIZES, st.integers(1, 9))
def test_computed_capacity_respects_bin_count(sizes, n_bins):
    assert (
        max(
            reference_bin_packing(sizes, find_bin_capacity(Counter(sizes), n_bins)),
            default=0,
        )
        < n_bins
    )


@settings(deadline=None)
@given(SIZES, st.integers(1, 9))
def test_rebalancing_leaves_no_improving_move_to_smallest_bin(sizes, n_bins):
    counts = Counter(sizes)
    bins = [[] for _ in range(n_bins)]
    placements = level(
        best_fit_decreasing(counts, find_bin_capacity(counts, n_bins)), n_bins
    )
    for size, first, end, bin_id in placements:
        bins[bin_id] += [size] * (end - first)
    items = [(p.size, item) for p in placements for item in range(p.first, p.end)]
    assert sorted(items) == sorted(
        (size, n) for size in counts for n in range(counts[size])
    )
    assert all(
        sum(contents) - min(contents) <= min(map(sum, bins))
        for contents in bins
        if contents
    )


@pytest.mark.parametrize("n_groups", [17, 201])
def test_equal_size_groups_balance_shards_within_one_group(spark, n_groups):
    texts = {doc_id: f"{doc_id:03d}" for doc_id in range(n_groups)}
    shard_sizes = validate_and_get_shard_sizes(
        to_tuples(assign_shards(documents(spark, texts), shard_count=8)), texts
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) == 4


def test_tree_stays_shallow_under_ordered_insertions():
    counts = dict.fromkeys([*range(1, 5_001), *range(15_000, 20_000)], 1)
    assert (
        max(placement.bin for placement in best_fit_decreasing(counts, 20_000)) == 4_999
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_sample_data_produces_eight_balanced_shards(spark, samples, scale):
    manifest = queries.shard_manifest(spark, str(samples / scale)).toArrow()
    rows = to_tuples(manifest, "doc_id", "size", "text_crc32", "shard", "slot")
    shard_sizes = validate_and_get_shard_sizes(
        rows, read_sample_column(samples / scale, "documents")
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.01 * min(shard_sizes)
    assert set(to_tuples(manifest, "law", "grown_shard")) == {("bytes", None)}


def test_skewed_group_is_not_split_and_same_size_groups_are_balanced(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *["copy"] * 4_000, *(f"{n:04d}" for n in range(8_000))]
        )
    )
    manifest = assign_shards(documents(spark, texts), shard_count=8)
    skewed_size, *other_sizes = validate_and_get_shard_sizes(to_tuples(manifest), texts)
    assert (
        skewed_size == 20_000
        and len(other_sizes) == 7
        and max(other_sizes) < 1.01 * min(other_sizes)
    )


def test_fixed_capacity_packs_shards_tightly(spark):
    texts = dict(
        enumerate(letter * (size - 1) for letter, size in zip("abcdefg", range(2, 9)))
    )
    manifest = assign_shards(documents(spark, texts), capacity=10)
    assert validate_and_get_shard_sizes(to_tuples(manifest), texts) == [10, 10, 10, 5]


def test_groups_by_custom_column_and_writes_shards_in_slot_order(spark, tmp_path):
    rng = random.Random(1)
    docs_df = documents(spark, (random_text(rng, 9) for _ in range(90)))
    docs_df = docs_df.withColumns(
        {"site": nullif(docs_df.doc_id % 9, lit(0)), "slot": lit("old")}
    )
    manifest = assign_shards(docs_df, shard_count=3, group=col("site"))
    write_shards(docs_df, manifest, str(tmp_path / "out"))
    shards = [
        pq.read_table(shard_dir) for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sum(len(shard["site"].unique()) for shard in shards) == 9
    assert len(shards) == 3 and sum(map(len, shards)) == 90


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 0}, {"capacity": 1, "shard_count": 1}]
)
def test_requires_exactly_one_valid_limit(spark, limits):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), **limits)
