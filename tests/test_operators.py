"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from marketmart.operators import graph, joins, lookback, median, ranking, tiles
from marketmart.operators.frames import literal_frame
from tests.compare import assert_same_rows, to_tuples

pytestmark = pytest.mark.side_by_side


def table(spark, rows, **columns):
    return literal_frame(spark, columns, list(rows)).repartition(3)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, forward):
    rng = random.Random(1)
    rows = [(rng.randrange(4), rng.randrange(30)) for _ in range(80)]
    entries = {
        (rng.randrange(3), rng.randrange(30)): rng.choice([None, 1, 2, 3])
        for _ in range(25)
    }
    timeline_df = table(
        spark,
        [(*key_time, value) for key_time, value in entries.items()],
        k="int",
        t="int",
        v="int",
    )

    def lookup_asof(key, time):
        times = [
            t for k, t in entries if k == key and (t >= time if forward else t <= time)
        ]
        return entries[key, min(times) if forward else max(times)] if times else None

    joined_df = joins.asof_join(
        table(spark, rows, k="int", t="int"), timeline_df, "k", "t", forward=forward
    )
    assert_same_rows(to_tuples(joined_df), [(*row, lookup_asof(*row)) for row in rows])


@pytest.mark.parametrize("length", [1, 7])
def test_lookback_maxima(spark, length):
    rng = random.Random(6)
    rows = [
        (rng.randrange(3), rng.randint(-30, 30), rng.randint(-9, 9)) for _ in range(90)
    ]
    result_df = lookback.with_lookback_maxima(
        table(spark, rows, k="int", t="int", v="int"),
        "k",
        "t",
        length,
        {"top": "v"},
        "n",
    )
    windows = [
        [v for k, t, v in rows if k == key and 1 <= time - t <= length]
        for key, time, _ in rows
    ]
    expected = [
        (*row, max(values, default=None), len(values))
        for row, values in zip(rows, windows)
    ]
    assert_same_rows(to_tuples(result_df), expected)


def test_update_from_sets_nulls_and_preserves_unmatched_rows(spark):
    target_df = table(
        spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3)], id="int", x="string", y="int"
    )
    changes_df = table(spark, [(1, None), (2, "B"), (9, "Z")], id="int", x="string")
    updated_df = joins.update_from(target_df, changes_df, ["id"])
    assert_same_rows(to_tuples(updated_df), [(1, None, 1), (2, "B", 2), (3, "c", 3)])


def test_rank_descending_assigns_same_rank_to_ties(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.randrange(2),
            Decimal(rng.randint(-(10**exponent), 10**exponent)).scaleb(-4),
        )
        for exponent in rng.choices([0, 1, 2, 5, 17], k=600)
    ]
    ranked_df = ranking.rank_descending(
        table(spark, rows, g="int", v="decimal(18,4)"), ["g"], "v", "r"
    )
    expected = [
        (g, v, 1 + sum(other_g == g and other_v > v for other_g, other_v in rows))
        for g, v in rows
    ]
    assert_same_rows(to_tuples(ranked_df), expected)


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        df = spark.range(200_000).repartition(num_partitions)
        return dict(
            to_tuples(
                ranking.add_surrogate_key(df, "key", above=2**40, identity=["id"])
            )
        )

    keys = generate_keys(2)
    assert keys == generate_keys(7)
    assert len(set(keys.values())) == len(keys) and min(keys.values()) > 2**40


@pytest.mark.parametrize("bins", [16, 1 << 14])
def test_exact_median(spark, bins):
    rng = random.Random(3)
    groups = {
        "single": [4.5],
        "pair": [1.0, 2.0],
        "ties": [0.0] * 50 + [rng.gauss(0, 1) for _ in range(30)],
        "outliers": [-1e6, 1e6, *(rng.gauss(0, 1) for _ in range(500))],
        "odd": [rng.random() for _ in range(301)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    result_df = median.exact_median(
        table(spark, rows, g="string", v="double"), ["g"], "v", bins=bins
    )
    assert dict(to_tuples(result_df)) == {
        name: statistics.median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("block_size", [1, 4, 256])
def test_count_shared_groups_counts_each_pair_once_per_group(spark, block_size):
    rng = random.Random(4)
    groups = [rng.sample(range(30), size) for size in (1, 2, 4, 5, 17, 30)]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    members_df = tiles.with_group_size(table(spark, rows, g="int", m="int"), "g")
    expected = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    result_df = tiles.count_shared_groups(members_df, "g", "m", block_size)
    assert_same_rows(
        to_tuples(result_df), [(*pair, count) for pair, count in expected.items()]
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(5).sample(range(1000), 360)
    chain = nodes[:300]
    star = nodes[300:340]
    ring = nodes[340:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [*zip(ring, ring[1:] + ring[:1]), *zip(ring[1:], ring)]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node > min(component)
    ]
    result_df = graph.connected_components(table(spark, edges, a="int", b="int"))
    assert_same_rows(to_tuples(result_df), expected)


def test_pagerank_matches_linear_system_solution(spark):
    # Both shapes are hard to converge on: a star graph oscillates and a chain mixes slowly.
    groups = [[0, leaf] for leaf in range(1, 25)] + [
        [node, node + 1] for node in range(25, 45)
    ]
    groups += [list(range(40, 60)), [50, 51], [50, 51]]
    weights = np.zeros((60, 60))
    for group in groups:
        for a, b in combinations(group, 2):
            weights[[a, b], [b, a]] += 1
    expected_ranks = np.linalg.solve(
        np.eye(60) - 0.85 * weights / weights.sum(0), np.full(60, 0.15 / 60)
    )

    rows = [
        (node, group_id, len(group))
        for group_id, group in enumerate(groups)
        for node in group
    ]
    ranks_df = graph.membership_pagerank(
        table(spark, rows, node="int", group="int", group_size="int")
    )
    _, weighted_degrees, actual_ranks = zip(*sorted(to_tuples(ranks_df)))
    assert list(weighted_degrees) == list(weights.sum(0))
    assert np.allclose(actual_ranks, expected_ranks, rtol=5e-4, atol=0)
