"""Tests for analytics with no exact SQL equivalent and for code paths specific to large groups."""

import random
from collections import Counter, defaultdict
from itertools import chain, combinations

import numpy as np
import pytest

from marketmart.analytics import co_mentions, peers, queries
from tests.builders import make_articles_df, make_bars_df, make_securities_df
from tests.compare import assert_same_rows, to_tuples
from tests.measure import measured

pytestmark = pytest.mark.side_by_side

DATASETS = ("sample", "awkward", "empty")


def test_excludes_peer_with_constant_returns_on_overlapping_days(spark):
    rng = random.Random(1)
    random_prices = [rng.randint(50, 60) for _ in range(32)]
    doubling_prices = [f"{2**step / 100:.2f}" for step in range(32)]
    histories = {
        "walk": random_prices,
        "twin a": random_prices,
        "twin b": random_prices,
        "doubling": [*doubling_prices, 5, 9],
    }
    result = peers.peer_correlations(
        make_bars_df(spark, histories, industry="Oil"), k=1
    )
    expected = [("walk", "twin a"), ("twin a", "twin b"), ("twin b", "twin a")]
    assert_same_rows(to_tuples(result, "symbol", "peer_symbol"), expected)


def reference_edge_weights(stories) -> Counter:
    return Counter(pair for story in stories for pair in combinations(sorted(story), 2))


def reference_components(symbols, stories, least_weight) -> list[tuple]:
    edges = [
        pair
        for pair, weight in reference_edge_weights(stories).items()
        if weight >= least_weight
    ]
    components = {symbol: {symbol} for symbol in symbols}
    degrees = Counter(chain(*edges))
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (symbol, min(members), len(members), degrees[symbol])
        for symbol, members in components.items()
    ]


def reference_top_partners(stories):
    partners = defaultdict(list)
    mention_counts = Counter(chain(*stories))
    for (a, b), weight in reference_edge_weights(stories).items():
        partners[a].append((-weight, b))
        partners[b].append((-weight, a))
    for symbol, candidates in partners.items():
        for rank, (neg_weight, partner) in enumerate(sorted(candidates)[:10], 1):
            jaccard = -neg_weight / (
                mention_counts[symbol] + mention_counts[partner] + neg_weight
            )
            yield symbol, rank, partner, -neg_weight, jaccard, len(candidates)


@pytest.mark.parametrize(
    ("block_size", "least_weight"), [(1, 2), (4, 1), (4, 2), (4, 3)]
)
def test_tiled_components_match_all_pairs_reference(spark, block_size, least_weight):
    rng = random.Random(2)
    symbols = [f"S{i:02d}" for i in range(70)]
    stories = [
        symbols[:20],
        symbols[10:30],
        symbols[15:35],
        symbols[40:50],
        symbols[40:50],
    ]
    stories += [
        rng.sample(symbols[start : start + 8], 3)
        for start in rng.choices(range(62), k=40)
    ]
    articles = make_articles_df(spark, symbols, stories)
    securities = make_securities_df(spark, symbols)
    result = co_mentions.find_co_mention_components(
        articles, securities, least_weight, block_size
    )
    assert_same_rows(
        to_tuples(result), reference_components(symbols, stories, least_weight)
    )


def test_large_randomly_overlapping_stories_do_not_materialize_pairs(spark):
    rng = random.Random(3)
    symbols = [f"S{i:04d}" for i in range(1_400)]
    stories = [rng.sample(symbols, 700) for _ in range(16)]
    articles = make_articles_df(spark, symbols, stories)
    securities = make_securities_df(spark, symbols)
    with measured(spark) as metrics:
        result = to_tuples(
            co_mentions.find_co_mention_components(articles, securities, block_size=512)
        )
    assert_same_rows(result, reference_components(symbols, stories, 2))
    # There are 11,200 (story, symbol) rows but nearly a million symbol pairs.
    assert metrics.largest_stage_output <= 11_200


def test_market_wide_stories_do_not_materialize_pairs(spark):
    # Enumerating the symbol pairs in these stories would produce over two billion rows.
    symbols = [f"S{i:05d}" for i in range(60_000)]
    articles = make_articles_df(spark, symbols, [symbols, symbols[:40_000]])
    result = co_mentions.find_co_mention_components(
        articles, make_securities_df(spark, symbols)
    )
    assert Counter(to_tuples(result, "group_size", "link_count")) == {
        (40_000, 39_999): 40_000,
        (1, 0): 20_000,
    }
