"""Edge-case tests for each query, using small inputs and hand-calculated expected results."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marketmart.catalog import discover_queries
from marketmart.functions.dates import key_of
from tests.builders import (
    with_sequential_ids,
    staged_article,
    staged_bar,
    staged_observation,
    write_export,
)
from tests.compare import assert_same_rows, to_tuples

pytestmark = pytest.mark.side_by_side


def jan_2024_date(day: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(day - 1)


def market(
    attributes: Mapping[str, dict] | None = None, **histories: Iterable | Mapping
) -> dict:
    """Build `dim_security` and `fact_prices` rows, assigning security keys from 1.

    Each history holds close prices or row dicts, either keyed by date or listed
    daily from `jan_2024_date(1)`.
    """
    securities = []
    bars = []
    attributes = attributes or {}
    for key, (symbol, history) in enumerate(histories.items(), 1):
        securities.append(
            {"security_key": key, "symbol": symbol, **attributes.get(symbol, {})}
        )
        if not isinstance(history, Mapping):
            history = {
                jan_2024_date(day): bar
                for day, bar in enumerate(history, 1)
                if bar is not None
            }
        for day, bar in history.items():
            measures = bar if isinstance(bar, dict) else {"close_price": bar}
            bars.append({"security_key": key, "date_key": key_of(day), **measures})
    return {"dim_security": securities, "fact_prices": with_sequential_ids(bars)}


def build_indicator_data(**series: Iterable[tuple]) -> dict:
    """Build indicator dimension and fact rows from (date, value[, load time]) observations."""
    indicators = ({"series_id": series_id} for series_id in series)
    columns = ("indicator_key", "date_key", "value", "created_at")
    return {
        "dim_economic_indicator": with_sequential_ids(indicators, "indicator_key"),
        "fact_economics": with_sequential_ids(
            dict(zip(columns, (key, key_of(day), *rest)))
            for key, observations in enumerate(series.values(), 1)
            for day, *rest in observations
        ),
    }


def news(
    day: date, urls: Iterable[str], security_key: int = 1, source: str | None = None
) -> list[dict]:
    article = {
        "security_key": security_key,
        "date_key": key_of(day),
        "source_name": source,
    }
    return [article | {"url": url} for url in urls]


def result(spark, folder, name: str, **tables):
    return discover_queries()[name](spark, write_export(folder, **tables))


def test_search_news(spark, tmp_path):
    window_start = datetime(2025, 3, 7)
    window_end = datetime(2025, 3, 14, 23, 59, 59)
    articles = [
        ("Shares of $abc.", window_start, "en"),
        ("ABC's rival (ABC)", window_end, "en"),
        ("ABC.B and XABC", window_end, "en"),
        ("ABC", window_end, "en"),
        ("ABC", window_end, "EN"),
        ("ABC", window_start - timedelta(seconds=1), "en"),
        ("ABC", window_end + timedelta(seconds=1), "en"),
        *[("HOT", window_start, "en")] * 51,
    ]
    columns = ("title", "published_at", "lang")
    symbols = ("ABC", "ABC.B", " ABC", "HOT")
    corpus = with_sequential_ids(
        (dict(zip(columns, article)) for article in articles), "corpus_id"
    )
    watchlist = [{"member_code": symbol, "kind": "symbol"} for symbol in symbols]
    actual_df = result(
        spark, tmp_path, "search_news", news_corpus=corpus * 2, watchlist=watchlist
    )
    assert_same_rows(
        to_tuples(actual_df, "symbol", "place", "corpus_id"),
        [("ABC", 1, 2), ("ABC", 2, 4), ("ABC", 3, 1), ("ABC.B", 1, 3)]
        + [("HOT", rank, rank + 7) for rank in range(1, 51)],
    )


def test_recent_bars(spark, tmp_path):
    staged = [
        staged_bar("A", "2024-02-29", "1", 2),
        staged_bar("A", "2024-2-29", "bad", 2),
        staged_bar("A", "2024-02-29", "3", 1),
        staged_bar("A", "2023-02-29", "4"),
        staged_bar("A", "1999-01-01", None),
        *(staged_bar("B", str(jan_2024_date(day)), "5") for day in range(1, 102)),
    ]
    actual_df = result(
        spark, tmp_path, "recent_bars", raw_stock_prices=with_sequential_ids(staged)
    )
    assert_same_rows(
        to_tuples(
            actual_df.filter("symbol = 'A' OR place >= 100"),
            "place",
            "full_date",
            "close_price",
        ),
        [
            (1, date(2024, 2, 29), "bad"),
            (2, date(1999, 1, 1), None),
            (100, jan_2024_date(2), "5"),
        ],
    )


def test_filter_watchlist(spark, tmp_path):
    symbols = ("A", "A", "a", " A", "AAPL")
    actual_df = result(
        spark,
        tmp_path,
        "filter_watchlist",
        watchlist=[
            {"member_code": "A", "kind": kind}
            for kind in ("symbol", "symbol", "Series")
        ],
        raw_stock_prices=with_sequential_ids(
            staged_bar(code, "", "") for code in symbols
        ),
        raw_news_articles=with_sequential_ids(
            staged_article(code, "", "") for code in ("GDP", "A")
        ),
        raw_econ_data=with_sequential_ids(
            staged_observation(code, "", "") for code in ("A", "GDP")
        ),
    )
    assert sorted(to_tuples(actual_df, "table_name", "id", "member_code")) == [
        ("raw_econ_data", 2, "GDP"),
        ("raw_news_articles", 2, "A"),
        ("raw_stock_prices", 1, "A"),
        ("raw_stock_prices", 2, "A"),
    ]


def test_top_movers(spark, tmp_path):
    # One cent on 20,000 is 0.00005%, which rounds away from zero; on 30,000 it rounds to zero.
    tied_gainers = dict.fromkeys("aBCDEFGHIJK", [10, 11])
    tables = market(
        **tied_gainers, X=[20_000, "19999.99"], Y=[30_000, "29999.99"], Z=[8, 2]
    )
    actual_df = result(spark, tmp_path, "top_movers", **tables)
    assert_same_rows(
        to_tuples(actual_df, "side", "place", "symbol", "return_percent"),
        [("gainer", rank, symbol, 10) for rank, symbol in enumerate("BCDEFGHIJK", 1)]
        + [("loser", 1, "Z", -75), ("loser", 2, "X", Decimal("-0.0001"))],
    )


def test_market_index(spark, tmp_path):
    tables = market({"A": {"sector": "Oil"}}, A=[10, 12, 6], B=[10, None, 11])
    assert_same_rows(
        to_tuples(result(spark, tmp_path, "market_index", **tables)),
        [
            ("sector", "Oil", jan_2024_date(2), 1, 20.0, 120.0),
            ("sector", "Oil", jan_2024_date(3), 1, -50.0, 60.0),
            ("sector", "Unknown", jan_2024_date(3), 1, 10.0, 110.0),
            ("market", "", jan_2024_date(2), 1, 20.0, 120.0),
            ("market", "", jan_2024_date(3), 2, -20.0, 96.0),
        ],
    )


def test_sector_breadth(spark, tmp_path):
    energy = {"sector": "Energy"}
    oil = energy | {"industry": "Oil"}
    attributes = {
        "A": oil | {"market_cap": 3},
        "B": oil | {"market_cap": 1},
        "C": energy,
    }
    tables = market(attributes, A=[5, 10, 12], B=[10, 9], C=[7, 7], D=[1])
    assert_same_rows(
        to_tuples(result(spark, tmp_path, "sector_breadth", **tables)),
        [
            ("industry", "Energy", "Oil", 2, 1, 1, 0, 5.0, 12.5),
            ("industry", "Energy", "Unknown", 1, 0, 0, 1, 0.0, None),
            ("sector", "Energy", "", 3, 1, 1, 1, 10 / 3, 12.5),
            ("market", "", "", 3, 1, 1, 1, 10 / 3, 12.5),
        ],
    )


def test_news_price_reaction(spark, tmp_path):
    friday = jan_2024_date(5)
    saturday = jan_2024_date(6)
    monday = jan_2024_date(8)
    tables = market(A=[None] * 4 + [100, None, None, 110, 1, 1, 1, 150])
    articles = (
        news(friday, "a")
        + news(saturday, ["", "b", "b"])
        + news(jan_2024_date(13), "c")
    )
    actual_df = result(
        spark, tmp_path, "news_price_reaction", fact_news=articles, **tables
    )
    assert_same_rows(
        to_tuples(actual_df),
        [
            ("A", friday, 1, None, friday, None, None),
            ("A", saturday, 2, 100, monday, 10.0, 50.0),
            ("A", jan_2024_date(13), 1, 150, None, None, None),
        ],
    )


def test_news_bursts(spark, tmp_path):
    # 30 URLs published 30 days earlier give a baseline of 1, so 3 URLs do not exceed the 3x threshold.
    baseline_urls = list(map(str, range(30)))
    articles = news(jan_2024_date(1), baseline_urls, 1, "") + news(
        jan_2024_date(31), "abc", 1
    )
    articles += (
        news(jan_2024_date(1), baseline_urls, 2, "Wire")
        + news(jan_2024_date(32), "abcc", 2)
        + news(jan_2024_date(99), "ab", 2)
    )
    actual_df = result(
        spark, tmp_path, "news_bursts", fact_news=articles, **market(A=[], B=[])
    )
    assert sorted(to_tuples(actual_df)) == [
        ("A", jan_2024_date(1), 30, 0, 0.0),
        ("B", jan_2024_date(1), 30, 1, 0.0),
        ("B", jan_2024_date(32), 3, 0, 0.0),
    ]


def test_prices_with_macro(spark, tmp_path):
    # The January 2 rate arrives late, after the January 4 rate, so the as-of join never selects it.
    rates = [
        (jan_2024_date(1), 1, datetime(2024, 1, 2, 23)),
        (jan_2024_date(2), 2, datetime(2024, 1, 5)),
        (jan_2024_date(4), 4),
    ]
    tables = market(A=[9] * 5) | build_indicator_data(
        BASERATE=rates, baserate=[(jan_2024_date(1), 7)]
    )
    actual_df = result(spark, tmp_path, "prices_with_macro", **tables)
    assert sorted(to_tuples(actual_df, "full_date", "macro_date", "macro_value")) == [
        (jan_2024_date(1), None, None),
        (jan_2024_date(2), jan_2024_date(1), 1),
        (jan_2024_date(3), jan_2024_date(1), 1),
        (jan_2024_date(4), jan_2024_date(4), 4),
        (jan_2024_date(5), jan_2024_date(4), 4),
    ]


def test_macro_sensitivity(spark, tmp_path):
    months = [date(2024, month, 1) for month in range(1, 8)]
    inverse_series = list(zip(months, [5, 3] * 4))
    linear_series = list(zip(months, range(7)))
    tables = build_indicator_data(
        AGAINST=inverse_series,
        STEADY=linear_series,
        GAPPY=inverse_series[:3] + inverse_series[4:],
    )
    tables |= market(A=dict(zip(months, [1, 2] * 4)))
    assert_same_rows(
        to_tuples(result(spark, tmp_path, "macro_sensitivity", **tables)),
        [("Unknown", "AGAINST", 6, -1.0), ("Unknown", "STEADY", 6, None)],
    )


def test_indicator_year_over_year(spark, tmp_path):
    dates = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29), date(2025, 2, 28)]
    tables = build_indicator_data(S=zip([*dates, date(2030, 1, 1)], [-2, 0, -1, 4, 5]))
    actual_df = result(spark, tmp_path, "indicator_year_over_year", **tables)
    assert sorted(to_tuples(actual_df, "full_date", "base_date", "yoy_percent")) == [
        (dates[0], None, None),
        (dates[1], None, None),
        (dates[2], dates[0], -50.0),
        (dates[3], dates[1], None),
        (date(2030, 1, 1), dates[3], 25.0),
    ]


def test_indicator_vintages(spark, tmp_path):
    batch_values = [
        (1, "9"),
        (1, "1"),
        (2, "1.00004"),
        (4, "1.00005"),
        (5, "bad"),
        (6, "1"),
    ]
    staged = with_sequential_ids(
        staged_observation("S", "2024-1-1", value, batch)
        for batch, value in batch_values
    )
    actual_df = result(spark, tmp_path, "indicator_vintages", raw_econ_data=staged)
    assert sorted(to_tuples(actual_df.drop("series_id", "full_date"))) == [
        (1, 1, 1, 4, None),
        (2, Decimal("1.0001"), 4, 6, Decimal("0.0001")),
        (3, 1, 6, None, Decimal("-0.0001")),
    ]


def test_find_price_gaps(spark, tmp_path):
    # No security has a bar on January 3, so it is not a trading day.
    tables = market(
        A=[1, 1, None, 1, 1, 1], B=[1, None, None, 0, 1], C=[None] * 5 + [1], D=[]
    )
    assert sorted(to_tuples(result(spark, tmp_path, "find_price_gaps", **tables))) == [
        ("B", jan_2024_date(2), jan_2024_date(4), 2, False),
        ("B", jan_2024_date(6), jan_2024_date(6), 1, True),
    ]
