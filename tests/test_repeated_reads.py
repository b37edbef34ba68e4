"""Tests that the steps of a continuous load avoid redundant reads and recomputation."""

from datetime import date
from functools import partial

import pytest

from marketmart.model.feeds import ECON, NEWS, PRICES
from marketmart.operators.incremental import read_history_since_change
from marketmart.plans.snapshot import (
    SNAPSHOT_RECORDS,
    is_snapshot_current,
    get_snapshot_warehouse,
)
from marketmart.plans.waiting import get_ready_articles
from marketmart.schema import PENDING_NEWS
from marketmart.sources.layout import pruned
from marketmart.streaming.loading import stream_snapshot
from tests.builders import (
    make_df,
    with_sequential_ids,
    make_price_rows,
    append_rows,
    staged_article,
    staged_bar,
)
from tests.compare import assert_same_rows, to_tuples
from tests.measure import measured

pytestmark = pytest.mark.side_by_side

DAY = "2025-03-13"


def test_restart_publishes_only_if_snapshot_is_stale(warehouse, tmp_path):
    def run_and_get_snapshot_version() -> int:
        query = stream_snapshot(
            warehouse, str(tmp_path), clock=lambda: as_of, interval=None
        )
        query.awaitTermination()
        return get_snapshot_warehouse(warehouse).current().number

    as_of = date(2024, 1, 2)
    append_rows(warehouse, PRICES.dimension, [{"security_key": 1, "symbol": "A"}])
    assert run_and_get_snapshot_version() == run_and_get_snapshot_version() == 1
    assert not is_snapshot_current(warehouse, date(2024, 1, 3))
    append_rows(warehouse, PRICES.fact, make_price_rows({"A": [10, 11]}))
    assert run_and_get_snapshot_version() == 2
    assert ([10, 11],) in to_tuples(
        get_snapshot_warehouse(warehouse).read(SNAPSHOT_RECORDS), "prices"
    )


def test_get_ready_articles_does_not_scan_price_staging(warehouse):
    pending_articles = (
        staged_article(symbol, "u", DAY) for symbol in ("A", "A", "NEVER", None)
    )
    append_rows(warehouse, PENDING_NEWS, with_sequential_ids(pending_articles))
    append_rows(warehouse, NEWS.dimension, [{"security_key": 1, "symbol": "A"}] * 2)
    append_rows(warehouse, PRICES.staging, [staged_bar("A", DAY, "1", 2, id=1)])
    ready_df = get_ready_articles(warehouse.current(), [2])
    assert not any(PRICES.staging.name in path for path in ready_df.inputFiles())
    assert sorted(to_tuples(ready_df, "id")) == [(1,), (2,)]


def test_read_history_scans_rows_once_and_handles_duplicates_and_nulls(
    spark, warehouse
):
    days = {
        1: [20200101, 20200102, 20250105],
        2: [20250101, None, 20250109],
        None: [20250301],
    }
    facts = with_sequential_ids(
        {"indicator_key": k, "date_key": day} for k in days for day in days[k]
    )
    unrelated_facts = [
        {"indicator_key": 9, "date_key": day} for day in (20200101, 20250101)
    ] * 500
    append_rows(warehouse, ECON.fact, facts * 2 + unrelated_facts)
    read_facts = partial(pruned, warehouse.read(ECON.fact), ECON.fact)
    changed_df = make_df(spark, ECON.fact, facts).filter("date_key > 20250101")
    history_df = read_history_since_change(read_facts, changed_df, "indicator_key")
    with measured(spark) as metrics:
        rows = to_tuples(history_df, "id", "is_base")
    assert metrics.rows_read < 1.5 * len(unrelated_facts)
    assert_same_rows(rows, [(2, True), (4, True), *[(3, False), (6, False)] * 2])
    assert read_history_since_change(
        read_facts, changed_df.limit(0), "indicator_key"
    ).isEmpty()
