"""Tests for price revisions, staging compaction, breadth history and adjusted closes."""

from datetime import date
from decimal import Decimal

import pytest

from marketmart.analytics.breadth import breadth_history
from marketmart.model.feeds import PRICES
from marketmart.model.star import Star
from marketmart.plans import maintenance, queries
from marketmart.plans.transform import transform_staging
from marketmart.schema import API_RESPONSES, CORPORATE_ACTIONS
from tests.builders import (
    make_df,
    with_sequential_ids,
    make_price_rows,
    append_rows,
    staged_bar,
)
from tests.compare import assert_same_rows, run_sql, to_tuples

pytestmark = pytest.mark.side_by_side


def test_reverted_bar_remains_latest_revision_after_compaction(warehouse):
    bars = (
        staged_bar("A", "2025-03-13", close, batch) for batch, close in enumerate("121")
    )
    append_rows(warehouse, PRICES.staging, with_sequential_ids(bars))
    maintenance.compact_price_staging(warehouse)
    maintenance.upsert_price_revisions(warehouse)
    assert to_tuples(warehouse.read(PRICES.fact), "close_price") == [(1,)]


def test_breadth_history_reflects_late_bars_and_revisions(warehouse):
    runs = [
        (
            transform_staging,
            [("A", 10, "10"), ("A", 14, "12"), ("B", 13, "5"), ("B", 14, "4")],
        ),
        (
            transform_staging,
            [("A", 12, "13"), ("A", 11, "11"), ("B", 9, "6"), ("C", 15, "1")],
        ),
        (maintenance.upsert_price_revisions, [("A", 14, "20")]),
    ]
    for batch, (job, bars) in enumerate(runs):
        rows = (
            staged_bar(symbol, f"2025-03-{day}", close, batch)
            for symbol, day, close in bars
        )
        append_rows(
            warehouse, PRICES.staging, with_sequential_ids(rows, first=10 * batch)
        )
        job(warehouse)
        expected_df = breadth_history(Star(warehouse.current()).bars)
        actual_df = maintenance.refresh_breadth_history(warehouse)
        assert_same_rows(
            to_tuples(actual_df, *expected_df.columns), to_tuples(expected_df)
        )
    version = warehouse.current().number
    maintenance.refresh_breadth_history(warehouse)
    assert warehouse.current().number == version


def reports(*rows) -> list[dict]:
    return with_sequential_ids(
        dict(zip(list(CORPORATE_ACTIONS.columns)[1:], row)) for row in rows
    )


def get_adjusted_closes(warehouse) -> dict[int, list]:
    prices_df = warehouse.read(PRICES.fact)
    closes = {}
    for key, _, close in sorted(
        to_tuples(prices_df, *PRICES.fact.unique, "adjusted_close")
    ):
        closes.setdefault(key, []).append(close)
    return closes


def test_split_inference_ignores_crashes_spikes_and_tick_moves(warehouse):
    histories = {
        "two splits": [120, 120, 60, 60, 20, 20],
        "reverse split": [2, 2, 20, 21],
        "crash": [100, 100, 41, 40],
        "spike": [10, 10, 20, 10, 10],
        "ticks": ["0.02", "0.02", "0.01", "0.01"],
        "long gap": [100, *[None] * 40, 50],
    }
    append_rows(warehouse, PRICES.fact, make_price_rows(histories))
    maintenance.backfill_adjusted_close(warehouse)
    unchanged = [
        [Decimal(c) for c in closes if c] for closes in list(histories.values())[2:]
    ]
    assert list(get_adjusted_closes(warehouse).values()) == [
        [20] * 6,
        [20, 20, 20, 21],
        *unchanged,
    ]
    assert maintenance.backfill_adjusted_close(warehouse).where("differs").isEmpty()


def test_common_split_ratios_are_inferred_and_flagged_even_after_trading_gap(warehouse):
    histories = {
        "crash by 52%": [100, 100, 48, 45],
        "3 for 2": [90, 90, 60, 60],
        "1 for 30": [1, 1, 30, 30],
        "2 for 1 after a pause": [100, 100, *[None] * 12, 50, 50],
    }
    append_rows(warehouse, PRICES.fact, make_price_rows(histories))
    adjusted_df = maintenance.backfill_adjusted_close(warehouse)
    assert list(get_adjusted_closes(warehouse).values()) == [
        [100, 100, 48, 45],
        [60] * 4,
        [30] * 4,
        [50] * 4,
    ]
    expected_factors = [(False, 1.0), (True, 2 / 3), (True, 30.0), (True, 0.5)]
    assert_same_rows(
        set(to_tuples(adjusted_df, "inferred", "factor")), expected_factors
    )


def test_volume_distinguishes_crash_from_split(warehouse):
    rows = make_price_rows(
        {"panic": [100, 100, 50, 50], "calm": [100, 100, "48.5", "48.5"]}
    )
    volumes = [10, 10, 200, 20, 10, 10, 21, 20]
    append_rows(
        warehouse,
        PRICES.fact,
        [row | {"volume": volume} for row, volume in zip(rows, volumes)],
    )
    maintenance.backfill_adjusted_close(warehouse)
    assert get_adjusted_closes(warehouse) == {
        1: [100, 100, 50, 50],
        2: [50, 50, 48.5, 48.5],
    }


def test_adjustment_uses_latest_report_and_ignores_invalid_or_future_actions(warehouse):
    append_rows(warehouse, PRICES.fact, make_price_rows({"A": [80] * 6}))
    corrected = [(1, 20240102, 3, None), (1, 20240102, 2, 20)]
    cancelled = [(1, 20240103, 5, None), (1, 20240103, None, None)]
    ignored = [(1, 20240104, 0, -1), (1, 20240105, -2, 80), (1, 20240107, 2, None)]
    append_rows(warehouse, CORPORATE_ACTIONS, reports(*corrected, *cancelled, *ignored))
    adjusted_df = maintenance.backfill_adjusted_close(warehouse, as_of=date(2024, 1, 6))
    assert set(to_tuples(adjusted_df, "inferred")) == {(False,)}
    assert get_adjusted_closes(warehouse) == {1: [30, *[80] * 5]}
    # The last split takes effect a day later, even though no bar reflects it yet.
    maintenance.backfill_adjusted_close(warehouse, as_of=date(2024, 1, 7))
    assert get_adjusted_closes(warehouse) == {1: [15, *[40] * 5]}


def test_explicit_splits_and_dividends_adjust_earlier_closes(spark, warehouse):
    append_rows(
        warehouse,
        PRICES.fact,
        make_price_rows({"A": [100, 100, None, 90, 45], "B": [7, 7]}),
    )
    # The dividend falls on a day without a bar.
    actions = reports((1, 20240103, None, 10), (1, 20240105, 2, None))
    maintenance.backfill_adjusted_close(
        warehouse, make_df(spark, CORPORATE_ACTIONS, actions)
    )
    assert get_adjusted_closes(warehouse) == {1: [45] * 4, 2: [7, 7]}


def test_sample_backfill_adjusts_for_splits_and_preserves_latest_closes(spark, samples):
    result_df = queries.backfill_adjusted_close(
        spark, str(samples / "sf0.1"), infer=True
    )
    bars = result_df.toArrow().to_pandas()
    closes = bars.sort_values("full_date").set_index("symbol")[
        ["close_price", "adjusted_close"]
    ]
    by_symbol = closes.astype(float).groupby("symbol")
    large_drop_counts = (
        (by_symbol.pct_change() < -0.45) & (by_symbol.shift() > 1)
    ).sum()
    assert (
        large_drop_counts["close_price"] > 10
        and large_drop_counts["adjusted_close"] == 0
    )
    # The sample has two unreported splits and one whose report was cancelled.
    assert bars[bars.inferred].symbol.nunique() == 3
    actions_after_last_bar_sql = """
        SELECT symbol FROM dim_security JOIN corporate_actions a USING (security_key)
        WHERE date_key <= 20250314
          AND date_key > (SELECT max(date_key) FROM fact_prices WHERE security_key = a.security_key)
    """
    latest = by_symbol.last().drop(
        run_sql(samples / "sf0.1", actions_after_last_bar_sql)["symbol"].to_pylist()
    )
    assert (
        len(latest) > 400 and (latest["close_price"] == latest["adjusted_close"]).all()
    )
