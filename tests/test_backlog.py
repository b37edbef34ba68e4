"""Tests that backlog loads log accurate row counts without recounting tables after every batch."""

import pytest

from marketmart.model.feeds import ECON, NEWS, PRICES
from marketmart.plans.backlog import load_backlog
from marketmart.quality.accounts import count_tables
from marketmart.schema import LOAD_LOG, STAR_TABLES
from tests.builders import (
    with_sequential_ids,
    make_price_rows,
    append_rows,
    staged_article,
    staged_bar,
    staged_observation,
)
from tests.compare import to_tuples
from tests.measure import measured

pytestmark = pytest.mark.side_by_side

DAY = "2025-03-13"


def get_logged_totals(warehouse, batch_id: int) -> dict[str, int]:
    log_df = warehouse.read(LOAD_LOG).filter(f"batch_id = {batch_id}")
    return dict(to_tuples(log_df, "table_name", "total_rows"))


def test_later_batch_does_not_recount_existing_facts(spark, warehouse):
    history = make_price_rows({f"M{i}": range(1, 251) for i in range(20)})
    append_rows(warehouse, PRICES.fact, history)
    append_rows(warehouse, PRICES.dimension, [{"security_key": 99, "symbol": "A"}])
    append_rows(warehouse, PRICES.staging, [staged_bar("A", DAY, "1", 1, id=1)])
    load_backlog(warehouse)
    append_rows(warehouse, PRICES.staging, [staged_bar("B", DAY, "1", 2, id=2)])
    with measured(spark) as metrics:
        assert load_backlog(warehouse) == [2]
    assert metrics.rows_read < len(history) / 5
    totals = get_logged_totals(warehouse, 2)
    assert (totals["dim_security"], totals["fact_prices"]) == (2, len(history) + 2)


def test_totals_are_correct_with_duplicate_ids_null_keys_and_external_writes(warehouse):
    base_row = {"indicator_key": 1, "change_percent": 7}
    duplicates = [base_row | {"id": 2, "date_key": 20250301, "value": 2}] * 2
    append_rows(warehouse, ECON.dimension, [{"indicator_key": 1, "series_id": "S"}])
    append_rows(
        warehouse,
        ECON.fact,
        [base_row | {"id": 1, "date_key": 20250101, "value": 1}, *duplicates],
    )
    append_rows(
        warehouse,
        NEWS.staging,
        with_sequential_ids(staged_article("A", "u", day) for day in (DAY, None)),
    )
    load_backlog(warehouse)
    assert get_logged_totals(warehouse, 1) == count_tables(
        warehouse.current(), STAR_TABLES
    )

    append_rows(warehouse, NEWS.fact, [{"date_key": 20250101}] * 2)
    append_rows(
        warehouse,
        PRICES.staging,
        with_sequential_ids(staged_bar("A", DAY, close, 2) for close in ("1", None)),
    )
    append_rows(
        warehouse, ECON.staging, [staged_observation("S", "2025-02-01", "4", 2, id=1)]
    )
    load_backlog(warehouse)
    assert get_logged_totals(warehouse, 2) == count_tables(
        warehouse.current(), STAR_TABLES
    )
    assert get_logged_totals(warehouse, 2)["fact_news"] == 3
