"""Tests for the overview reports and the published snapshot, using hand-computed cases."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from marketmart.plans.maintenance import find_unused_paths
from marketmart.plans.snapshot import (
    PRICE_HISTORY,
    SNAPSHOT_RECORDS,
    publish_snapshot,
    get_snapshot_warehouse,
)
from marketmart.reports import moves, queries
from marketmart.schema import DIM_SECURITY, FACT_PRICES
from tests.builders import make_df, make_price_rows, append_rows, make_securities_df
from tests.compare import to_tuples

pytestmark = pytest.mark.side_by_side

PRICE_HISTORIES = {
    "up 1%": [90, None, 100, 101],
    "up 1.25% across a gap": [None, 400, None, 405],
    "down 2%": [None, None, 150, 147],
    "flat": [None, 0, 200, 200],
    "stale": [50, 55],
    "new": [None, None, None, 10],
}


@pytest.mark.parametrize(
    ("histories", "own_previous_bar", "expected"),
    [
        (PRICE_HISTORIES, False, (5, 2, 1, 2, Decimal("1.12"), -2)),
        (PRICE_HISTORIES, True, (5, 3, 1, 1, Decimal("4.08"), -2)),
        ({"a": [300, 301], "b": [1200, 1223]}, False, (2, 2, 0, 0, Decimal("1.12"), 0)),
        (
            {"a": [300, 299], "b": [30000, 29419]},
            False,
            (2, 0, 2, 0, 0, Decimal("-1.14")),
        ),
        ({"stale": [5], "new": [None, 5]}, False, (1, 0, 0, 1, 0, 0)),
        ({"new": [5]}, False, (0, None, None, None, 0, 0)),
        ({}, False, (0, None, None, None, 0, 0)),
    ],
)
def test_market_breadth(spark, histories, own_previous_bar, expected):
    prices_df = make_df(spark, FACT_PRICES, make_price_rows(histories))
    moves_df = moves.latest_moves(prices_df, make_securities_df(spark, histories))
    assert to_tuples(
        moves.market_breadth(moves_df, own_previous_bar=own_previous_bar)
    ) == [expected]
    assert (
        moves.price_changes(moves_df, own_previous_bar=own_previous_bar).count()
        == expected[0]
    )


def test_publish_snapshot_writes_json_and_replaces_previous_snapshot(warehouse):
    append_rows(warehouse, DIM_SECURITY, [{"security_key": 1, "symbol": "A"}])
    append_rows(warehouse, FACT_PRICES, make_price_rows({"A": [10, 11]}))
    publish_snapshot(warehouse, date(2024, 1, 2))
    (snapshot_dir,) = (
        get_snapshot_warehouse(warehouse).current().folders_of(SNAPSHOT_RECORDS)
    )
    lines = [
        line
        for part_file in Path(urlsplit(snapshot_dir).path).glob("*.json")
        for line in part_file.open()
    ]
    records = {record["record_type"]: record for record in map(json.loads, lines)}
    assert records["series"]["prices"] == [10, 11] and records["series"]["volumes"] == [
        None,
        None,
    ]
    assert records["summary"]["avg_gain"] == 10

    assert to_tuples(publish_snapshot(warehouse, date(2025, 1, 1)), "record_type") == [
        ("summary",)
    ]
    assert get_snapshot_warehouse(warehouse).read(PRICE_HISTORY).isEmpty()
    assert snapshot_dir in find_unused_paths(warehouse)
