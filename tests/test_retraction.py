"""Tests that retracting a batch leaves the warehouse as if its rows had never been loaded."""

import pytest

from marketmart.model.facts import with_member_codes
from marketmart.model.feeds import ECON, NEWS, PRICES
from marketmart.plans import maintenance, queries
from marketmart.plans.progress import get_last_batch_id
from marketmart.plans.retraction import retract_batch
from marketmart.plans.transform import transform_staging
from marketmart.quality.accounts import fact_totals
from marketmart.reports.queries import latest_prices
from marketmart.schema import API_RESPONSES, REJECTS, PENDING_NEWS
from tests.builders import (
    with_sequential_ids,
    append_rows,
    staged_article,
    staged_bar,
    staged_observation,
)
from tests.compare import to_tuples

pytestmark = pytest.mark.side_by_side


def collect_facts(warehouse, feed, *columns):
    facts_df = with_member_codes(
        warehouse.read(feed.fact), warehouse.read(feed.dimension), feed
    )
    return sorted(to_tuples(facts_df, feed.code, *columns))


def test_retracted_keys_are_reloaded_from_later_batches(spark, warehouse):
    runs = [
        ([("A", 13, "999"), ("A", 14, "999")], ["A"]),
        ([("A", 13, "11"), ("A", 13, "12"), ("B", 13, "5")], ["B", "UNKNOWN"]),
        ([("A", 13, "11")], ["A"]),
    ]
    for batch, (bars, symbols) in enumerate(runs):
        rows = (
            staged_bar(symbol, f"2025-03-{day}", close, batch)
            for symbol, day, close in bars
        )
        append_rows(
            warehouse, PRICES.staging, with_sequential_ids(rows, first=10 * batch)
        )
        rows = (staged_article(symbol, "u", "2025-03-13", batch) for symbol in symbols)
        append_rows(
            warehouse, NEWS.staging, with_sequential_ids(rows, first=10 * batch)
        )
        transform_staging(warehouse)

    expected_counts = {
        "fact_prices": (2, 1),
        "fact_news": (1, 1),
        "fact_economics": (0, 0),
    }
    assert retract_batch(warehouse, 0) == expected_counts
    assert collect_facts(warehouse, PRICES, "close_price", "source_batch") == [
        ("A", 11, 1),
        ("B", 5, 1),
    ]
    assert collect_facts(warehouse, NEWS, "source_batch") == [("B", 1)]
    assert to_tuples(warehouse.read(PENDING_NEWS), NEWS.code) == [("UNKNOWN",)]
    assert to_tuples(warehouse.read(REJECTS), "id", "reason") == [(11, "conflict")]
    closes = to_tuples(latest_prices(spark, warehouse.root), "symbol", "close_price")
    assert sorted(closes) == [("A", 11), ("B", 5)]


def test_conflicting_row_loaded_after_retraction_is_removed_from_rejects(warehouse):
    rows = (
        staged_observation("S", "2025-01-01", value, batch)
        for batch, value in enumerate("129")
    )
    append_rows(warehouse, ECON.staging, with_sequential_ids(rows))
    transform_staging(warehouse)
    retract_batch(warehouse, 0)
    assert collect_facts(warehouse, ECON, "value") == [("S", 2)]
    assert to_tuples(warehouse.read(REJECTS), "id") == [(3,)]


def test_compacted_bar_is_retained_if_later_batch_also_contained_it(warehouse):
    bars = [staged_bar("A", "2025-03-13", "7", batch) for batch in (1, 2)]
    append_rows(
        warehouse,
        PRICES.staging,
        with_sequential_ids([*bars, staged_bar("A", "2025-03-14", "8", 1)]),
    )
    transform_staging(warehouse)
    maintenance.compact_price_staging(warehouse)
    retract_batch(warehouse, 1)
    assert collect_facts(warehouse, PRICES, "close_price", "source_batch") == [
        ("A", 7, 2)
    ]


def test_retracted_batch_id_is_not_reused(warehouse):
    assert get_last_batch_id(warehouse.current()) == 0
    bars = with_sequential_ids(
        staged_bar("A", "2025-03-13", "1", batch) for batch in (1, 2)
    )
    append_rows(warehouse, PRICES.staging, bars)
    assert get_last_batch_id(warehouse.current()) == 2
    retract_batch(warehouse, 2)
    assert to_tuples(warehouse.read(PRICES.staging), "batch_id") == [(1,)]
    assert get_last_batch_id(warehouse.current()) == 2
