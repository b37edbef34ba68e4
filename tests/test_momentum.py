"""Tests for the momentum backtest: an exact-fraction Python reference and a hand-computed case."""

import math
from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest

from marketmart.analytics.queries import backtest_momentum
from marketmart.sql_text import build_sql
from tests.builders import with_sequential_ids, write_export
from tests.compare import assert_same_rows, run_sql, to_tuples

pytestmark = pytest.mark.side_by_side


def reference_monthly_closes(export_dir: str) -> dict[tuple[int, int], Fraction]:
    """Return the last adjusted close per (security key, month), counting months from year 0."""
    closes = defaultdict(dict)
    actions = defaultdict(dict)
    monthly_closes = {}
    bars = to_tuples(
        run_sql(export_dir, build_sql("bars")),
        "security_key",
        "date_key",
        "close_price",
    )
    for key, day, close in sorted(bars):
        closes[key][day] = Fraction(close)
    actions_sql = f"SELECT a.* FROM corporate_actions a JOIN ({build_sql('calendar')}) USING (date_key)"
    for _, key, day, ratio, dividend in sorted(
        to_tuples(run_sql(export_dir, actions_sql))
    ):
        actions[key][day] = Fraction(ratio or 0), Fraction(dividend or 0)
    for key, daily_closes in closes.items():
        action_factors = {}
        for day, (ratio, dividend) in actions[key].items():
            if min(daily_closes) < day <= 20250314:
                prev_close = daily_closes[
                    max(bar_day for bar_day in daily_closes if bar_day < day)
                ]
                dividend_factor = (
                    1 - dividend / prev_close
                    if 0 < dividend < prev_close
                    else Fraction(1)
                )
                action_factors[day] = (
                    dividend_factor / ratio if ratio > 0 else dividend_factor
                )
        for day, close in daily_closes.items():
            cumulative_factor = math.prod(
                factor for ex_day, factor in action_factors.items() if ex_day > day
            )
            monthly_closes[key, day // 10000 * 12 + day // 100 % 100 - 1] = (
                close * cumulative_factor
            )
    return monthly_closes


def reference_backtest(monthly_closes: dict):
    portfolio_values = defaultdict(lambda: 100.0)
    last_month = max((month for _, month in monthly_closes), default=0)
    for month in sorted(
        {month + 1 for _, month in monthly_closes if month < last_month}
    ):
        holdings = sorted(
            (round(close / monthly_closes[key, month - 4], 9), key, close)
            for (key, close_month), close in monthly_closes.items()
            if close_month == month - 1 and (key, month - 4) in monthly_closes
        )
        returns_by_portfolio = defaultdict(list)
        for rank, (_, key, close) in enumerate(holdings):
            return_pct = 100 * (monthly_closes.get((key, month), close) / close - 1)
            returns_by_portfolio[1 + 5 * rank // len(holdings)].append(return_pct)
        for portfolio, returns in returns_by_portfolio.items():
            mean_return = float(sum(returns) / len(returns))
            portfolio_values[portfolio] *= 1 + mean_return / 100
            yield date(month // 12, month % 12 + 1, 1), portfolio, len(
                returns
            ), mean_return, portfolio_values[portfolio]


def test_ranking_uses_split_adjusted_closes_and_breaks_ties_by_key(spark, tmp_path):
    # Closes for January, April and May. Security 1 splits 4-for-1 in February; 3 has no May bar.
    closes = {1: [100, 50, 55], 2: [10, 10, 9], 3: [20, 20]}
    export_dir = write_export(
        tmp_path,
        dim_security=[{"security_key": key, "symbol": str(key)} for key in closes],
        fact_prices=with_sequential_ids(
            {"security_key": key, "date_key": day, "close_price": close}
            for key, security_closes in closes.items()
            for day, close in zip((20240131, 20240430, 20240531), security_closes)
        ),
        corporate_actions=[
            {"id": 1, "security_key": 1, "date_key": 20240210, "split_ratio": 4}
        ],
    )
    may = date(2024, 5, 1)
    assert_same_rows(
        to_tuples(backtest_momentum(spark, export_dir)),
        [(may, 1, 1, -10.0, 90.0), (may, 2, 1, 0.0, 100.0), (may, 4, 1, 10.0, 110.0)],
    )
