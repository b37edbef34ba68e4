"""Generators for a small test export with a high proportion of edge cases.

All symbols, articles, responses and malformed strings are synthetic test data.
"""

import json
import random
import uuid
from datetime import date, datetime, timedelta

from marketmart.functions.dates import key_of
from tests.builders import with_sequential_ids

STORED_SYMBOLS = [
    "AAPL",
    "abc",
    "ABC",
    " ABC",
    "ABC.B",
    "Ünï",
    "Ａ",
    "\U0001f4c8",
    "",
] + [f"S{index:02d}" for index in range(13)]
NEW_SYMBOLS = ["QORVEX", "TSLA", "BRK.B", ".X", "NEW "]
STORED_SERIES = ["BASERATE", "FLAT", "DAILY", "daily", "SIGNS", "SPARSE", "EMPTY"]
NEW_SERIES = ["GDP", "IDLERATE", "CPIAUCSL", " X"]

EDGE_CASE_DATE_KEYS = [
    0,
    -20250310,
    20191231,
    20230229,
    20250230,
    20250300,
    20251301,
    20310101,
    2**31 - 1,
]
EDGE_CASE_DATES = [
    *(
        "",
        "n/a",
        "2025-02-30",
        "2025-13-01",
        "03/10/2025",
        " 2025-03-1",
        "2025-3-5 16:00",
    ),
    *(
        "0000-01-01",
        "２０２５-03-10",
        "2025-03",
        "2025-3-5",
        "2025-03-5",
        "2025-03-10T23:59:59-05:00",
    ),
    *(
        "2019-12-31",
        "2020-01-01",
        "2024-02-29",
        "2030-12-31",
        "2031-01-01",
        "1970-01-01",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1,5",
        "1 000",
        "0x10",
        "1d",
        "١٢",
        "--1",
        "1e",
        "1e12",
    ),
    *(
        "0",
        "-1",
        "0.004",
        "0.005",
        "1.005",
        "-1.00005",
        " 7 ",
        "\t8\n",
        "+9",
        ".5",
        "5.",
        "1.5E+1",
    ),
    *("99999999.994", "99999999.995", "9223372036854775807", "9223372036854775808"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x" * 150,
    "\U0001f4c8" * 151,
    "<b>Café</b>\nsecond line",
    'say "{hi}"',
]


def _date_range(start: date, count: int, step: int = 1) -> list[date]:
    return [start + timedelta(step * index) for index in range(count)]


def _generate_star_tables(rng: random.Random) -> dict[str, list[dict]]:
    securities = [
        {
            "security_key": 3 * index + 1,
            "symbol": symbol,
            "company_name": rng.choice([None, "Some Company"]),
            "sector": rng.choice([None, "Unknown", "", "Energy", "energy"]),
            "industry": rng.choice(
                [None, "Unknown", "Oil", "Oil", "Oil", "Oil", "Gas"]
            ),
            "market_cap": rng.choice([None, 0, -5, 10**9, 2**62]),
        }
        for index, symbol in enumerate(STORED_SYMBOLS)
    ]
    # The last security has no fact rows, and 999 is an orphan foreign key.
    security_keys = [row["security_key"] for row in securities[:-1]] + [999]
    indicators = [
        {
            "indicator_key": index,
            "series_id": series_id,
            "indicator_name": rng.choice([None, "Rate"]),
        }
        for index, series_id in enumerate(STORED_SERIES)
    ]
    news = _generate_news(rng, security_keys)
    labels = [
        {"article_id": row["article_id"], "sentiment": rng.choice([None, -1, 0, 1, 5])}
        for row in news[::2]
    ]
    return {
        "dim_security": securities,
        "dim_economic_indicator": indicators,
        "fact_prices": with_sequential_ids(
            bar
            for pair in enumerate(security_keys)
            for bar in _generate_bars(rng, *pair)
        ),
        "fact_news": news,
        "fact_economics": with_sequential_ids(_generate_observations(rng)),
        "news_labels": labels,
        "corporate_actions": _generate_corporate_actions(
            random.Random(1), security_keys
        ),
    }


def _generate_corporate_actions(
    rng: random.Random, security_keys: list[int]
) -> list[dict]:
    date_keys = [
        *map(key_of, _date_range(date(2025, 4, 1), 60, -9)),
        *EDGE_CASE_DATE_KEYS,
    ]
    return with_sequential_ids(
        {
            "security_key": rng.choice([security_keys[0], rng.choice(security_keys)]),
            "date_key": rng.choice(date_keys),
            "split_ratio": rng.choice([None, None, 0, -2, 1, "0.1", "1.5", 2]),
            "dividend": rng.choice([None, None, 0, -1, "0.25", 5, 10**6]),
        }
        for _ in range(150)
    )


def _generate_bars(
    rng: random.Random, security_index: int, security_key: int
) -> list[dict]:
    num_days = {0: 460, 7: 1, 8: 2}.get(security_index, rng.randint(35, 90))
    end_date = (
        date(2025, 3, 16)
        if security_index % 4 != 1
        else date(2025, 3, rng.randint(1, 12))
    )
    days = [
        day
        for day in _date_range(end_date, num_days, -1)[::-1]
        if day == end_date or rng.random() < 0.9
    ]
    # Flat, doubling/halving, penny and very large prices. Other securities follow a random walk.
    patterns = {
        2: [500],
        3: [100, 200, 400, 200],
        4: [1, 1, 2, 3],
        5: [9999999999, 9999999998],
    }
    cents, rows = 5000, []
    for index, date_key in enumerate(
        [*map(key_of, days), *rng.sample(EDGE_CASE_DATE_KEYS, 2)]
    ):
        cents = max(1, cents + rng.choice([0, 0, -120, -35, 40, 110]))
        pattern = patterns.get(security_index, [cents])
        close = pattern[index % len(pattern)]
        prices = {
            name: (
                rng.choice([None, 0, -100, close // 2])
                if rng.random() < 0.06
                else close
            )
            for name in ("open_price", "high_price", "low_price", "close_price")
        }
        volume = rng.choice([None, -5, 0, 2**62, 5000, *range(900, 1100, 10)])
        rows.append(
            {name: value and f"{value / 100:.2f}" for name, value in prices.items()}
            | {"security_key": security_key, "date_key": date_key, "volume": volume}
        )
    return rows


def _generate_news(rng: random.Random, security_keys: list[int]) -> list[dict]:
    date_keys = [
        *map(
            key_of,
            _date_range(date(2025, 3, 5), 14) + _date_range(date(2023, 9, 1), 9, 60),
        ),
        *EDGE_CASE_DATE_KEYS[:3],
    ]
    return [
        {
            "article_id": str(uuid.UUID(int=rng.getrandbits(128))),
            "date_key": rng.choice(date_keys),
            "security_key": (
                security_keys[0] if rng.random() < 0.33 else rng.choice(security_keys)
            ),
            "title": rng.choice(EDGE_CASE_TEXTS[1:]),
            "description": rng.choice(EDGE_CASE_TEXTS),
            "url": rng.choice(["", "U1", *(f"u{index}" for index in range(150))]),
            "source_name": rng.choice([None, "", "Wire", "wire"]),
            "sentiment_score": 0,
        }
        for _ in range(320)
    ]


def _generate_observations(rng: random.Random) -> list[dict]:
    month_starts = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(30)]
    series_specs = {
        0: (month_starts, [None, "4.25", "4.5", "5"]),
        1: (month_starts, ["100"]),
        2: (_date_range(date(2023, 2, 20), 380), [None, "3", "4", "4.0402", "4.005"]),
        3: (
            _date_range(date(2023, 6, 1), 96, 7),
            ["99999999999.9999", "99999999999.0001", "99999999990"],
        ),
        4: (month_starts, ["0", "-2", "-1", "0.0001", "2", "0.0101"]),
        5: (_date_range(date(2020, 1, 1), 12, 170), ["1", "2"]),
        99: (month_starts[:3], ["1"]),
    }
    return [
        {
            "indicator_key": indicator_key,
            "date_key": date_key,
            "value": rng.choice(values),
            "change_percent": rng.choice([0, 0, 0, 0, None, "1.5"]),
            "created_at": rng.choice(
                [None, datetime(2024, rng.randint(1, 12), 9, 23), datetime(2040, 1, 1)]
            ),
        }
        for indicator_key, (days, values) in series_specs.items()
        for date_key in (*map(key_of, days), *rng.sample(EDGE_CASE_DATE_KEYS, 2))
    ]


def _random_date_string(rng: random.Random) -> str:
    return (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.2
        else f"2025-03-{rng.randint(9, 18):02d}"
    )


def _random_number_string(
    rng: random.Random, typical_values: list[str], edge_case_rate: float
) -> str | None:
    return rng.choice(
        EDGE_CASE_NUMBERS if rng.random() < edge_case_rate else typical_values
    )


def _randomly_drop_fields(rng: random.Random, item: dict) -> object:
    """Return `item` with random fields dropped or nulled, or occasionally a non-object value."""
    if rng.random() < 0.05:
        return rng.choice([None, 7, "text", []])
    remaining_fields = {
        key: value for key, value in item.items() if rng.random() < 0.95
    }
    return {
        key: None if rng.random() < 0.05 else value
        for key, value in remaining_fields.items()
    }
