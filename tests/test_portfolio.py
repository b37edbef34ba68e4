"""Tests for portfolio value at risk, using hand-computed cases and column invariants."""

import pytest

from marketmart.analytics.queries import portfolio_value_at_risk
from tests.builders import make_price_rows, write_export
from tests.compare import assert_same_rows, to_tuples

pytestmark = pytest.mark.side_by_side


def test_adjusts_for_splits_and_imputes_missing_returns_from_market(spark, tmp_path):
    # Returns on day 2: A -10%, UNHELD -30%. On day 3: A 0 after its split, B -10%, UNHELD +40%.
    closes = {
        "A": [100, 90, 45],
        "B": [10, None, 9],
        "UNHELD": [100, 70, 98],
        "NO BARS": [],
    }
    attributes = [("Tech", 1000), ("Tech", 100), ("Tech", 0), (None, 10)]
    export_dir = write_export(
        tmp_path,
        dim_security=[
            {
                "security_key": key,
                "symbol": symbol,
                "sector": sector,
                "market_cap": market_cap,
            }
            for key, (symbol, (sector, market_cap)) in enumerate(
                zip(closes, attributes), 1
            )
        ],
        fact_prices=make_price_rows(closes),
        corporate_actions=[
            {"id": 1, "security_key": 1, "date_key": 20240103, "split_ratio": 2}
        ],
    )
    assert_same_rows(
        to_tuples(portfolio_value_at_risk(spark, export_dir)),
        [
            ("security", "A", 1000, 100.0, 100.0, 100.0),
            ("security", "B", 100, 20.0, 20.0, 20.0),
            ("security", "NO BARS", 10, 2.0, 2.0, 2.0),
            ("sector", "Tech", 1100, 120.0, 120.0, 120.0),
            ("sector", "Unknown", 10, 2.0, 2.0, 2.0),
            ("portfolio", "", 1110, 122.0, 122.0, 122.0),
        ],
    )


def test_contributions_use_earliest_day_when_losses_tie(spark, tmp_path):
    closes = {"A": [10, 9, 9], "B": [10, 10, 9]}
    securities = [
        {"security_key": key, "symbol": symbol, "market_cap": 100}
        for key, symbol in enumerate(closes, 1)
    ]
    export_dir = write_export(
        tmp_path, dim_security=securities, fact_prices=make_price_rows(closes)
    )
    result_df = portfolio_value_at_risk(spark, export_dir).filter("level = 'security'")
    expected = [("A", 10.0, 10.0), ("B", 10.0, 0.0)]
    assert_same_rows(
        to_tuples(result_df, "name", "value_at_risk", "contribution"), expected
    )


def test_returns_no_rows_without_scenarios(spark, tmp_path):
    securities = [{"security_key": 1, "symbol": "A", "market_cap": 100}]
    export_dir = write_export(
        tmp_path, dim_security=securities, fact_prices=make_price_rows({"A": [10]})
    )
    assert to_tuples(portfolio_value_at_risk(spark, export_dir)) == []
