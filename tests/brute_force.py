"""Pure-Python reference implementation of the ingest and load rules, to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

BAR_KEYS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
BAR_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")


class ParseError(ValueError):
    """Raised when a string cannot be parsed as the target type."""


def round_half_up(value: Fraction, scale: int) -> Decimal:
    """Round to `scale` decimal places using exact arithmetic, with ties away from zero."""
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}e-{scale}")


def parse_date(text: str | None) -> date | None:
    if text is None:
        return None
    if date_match := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text[:10], re.ASCII):
        try:
            return date(*map(int, date_match.groups()))
        except ValueError:
            pass
    raise ParseError(text)


def parse_decimal(text: str | None, precision: int, scale: int) -> Decimal | None:
    if text is None:
        return None
    if re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", text, re.ASCII | re.IGNORECASE
    ):
        value = round_half_up(Fraction(Decimal(text.strip())), scale)
        if abs(value) < 10 ** (precision - scale):
            return value
    raise ParseError(text)


def parse_integer(text: str | None) -> int | None:
    if text is None:
        return None
    if (
        re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    raise ParseError(text)


def percent_change(value: Decimal | None, previous: Decimal | None) -> Decimal | None:
    if not previous:
        return Decimal(0)
    if value is None:
        return None
    change = round_half_up(100 * (Fraction(value) / Fraction(previous) - 1), 4)
    return change if abs(change) < 10000 else None


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def classify_response(response: dict) -> str:
    if response["http_status"] is None or response["http_status"] >= 400:
        return "http_error"
    match response["feed"], parse_json_object(response["body"]):
        case _, None:
            return "malformed"
        case ("prices", {"Error Message": _}) | ("econ", {"error": _}):
            return "api_error"
        case "prices", {"Note": _}:
            return "rate_limited"
        case (
            ("prices", {"Time Series (Daily)": _})
            | ("news", {"status": "ok"})
            | ("econ", _)
        ):
            return "ok"
        case "news", _:
            return "api_error"
        case "econ_info", {"seriess": [dict(), *_]}:
            return "ok"
        case "econ_info", body if "seriess" not in body:
            return "ok"
    return "no_data"


def _enumerate_objects(items: object) -> list[tuple[int, dict]]:
    elements = items if isinstance(items, list) else []
    return [
        (position, item)
        for position, item in enumerate(elements, 1)
        if isinstance(item, dict)
    ]


def expected_staging_rows(responses: list[dict]) -> dict[str, list[dict]]:
    """Return the rows that `responses` should add to each staging table."""
    responses_by_id = {response["response_id"]: response for response in responses}
    ok_responses = [
        response
        for _, response in sorted(responses_by_id.items())
        if classify_response(response) == "ok"
    ]
    series_info = {
        (response["batch_id"], response["request_key"]): json.loads(
            response["body"]
        ).get("seriess", [{}])[0]
        for response in ok_responses
        if response["feed"] == "econ_info"
    }
    prices, news, observations = [], [], []
    for response in ok_responses:
        request_key, body = response["request_key"], json.loads(response["body"])
        lineage = {
            "response_id": response["response_id"],
            "batch_id": response["batch_id"],
        }
        if response["feed"] == "prices" and isinstance(
            bars := body["Time Series (Daily)"], dict
        ):
            prices += [
                lineage
                | {"symbol": request_key, "trade_date": day}
                | {column: bar[name] for column, name in zip(BAR_COLUMNS, BAR_KEYS)}
                for day, bar in bars.items()
                if isinstance(bar, dict) and bar.keys() >= set(BAR_KEYS)
            ]
        elif response["feed"] == "news":
            for position, item in _enumerate_objects(body.get("articles")):
                item = defaultdict(str, {"source": {}} | item)
                source = item["source"]
                row = {name: item[name] for name in ("title", "description", "url")} | {
                    "source_name": (
                        source.get("name", "") if isinstance(source, dict) else None
                    ),
                    "published_at": item["publishedAt"],
                }
                if None not in (row["title"], row["url"]):
                    news.append(
                        lineage
                        | {"item_number": position, "symbol_searched": request_key}
                        | row
                    )
        elif (
            response["feed"] == "econ"
            and (response["batch_id"], request_key) in series_info
        ):
            name = series_info[response["batch_id"], request_key].get(
                "title", request_key
            )
            observations += [
                lineage
                | {
                    "item_number": position,
                    "series_id": request_key,
                    "series_name": name,
                }
                | {"series_date": item.get("date", ""), "series_value": item["value"]}
                for position, item in _enumerate_objects(body.get("observations"))
                if item.get("value") not in (None, ".")
                and item.get("date", "") is not None
            ]
    return {
        "raw_stock_prices": prices,
        "raw_news_articles": news,
        "raw_econ_data": observations,
    }


def _parse_date_key(text: str | None) -> int:
    day = parse_date(text)
    if day is None or not 2020 <= day.year <= 2030:
        raise ParseError(text)
    return int(f"{day:%Y%m%d}")


def _cast_rows(rows: list[dict], parse_row) -> list[tuple]:
    parsed_rows = []
    for row in rows:
        try:
            parsed_rows.append(parse_row(row))
        except ParseError:
            continue
    return parsed_rows


class PlainWarehouse:
    """In-memory warehouse keyed by symbol and series ID that rescans all staging on every load."""

    def __init__(self, tables: dict[str, list[dict]]):
        tables = defaultdict(list, tables)
        symbols_by_key = {
            row["security_key"]: row["symbol"] for row in tables["dim_security"]
        }
        series_by_key = {
            row["indicator_key"]: row["series_id"]
            for row in tables["dim_economic_indicator"]
        }
        self.staging = {name: list(tables[name]) for name in expected_staging_rows([])}
        self.symbols = set(symbols_by_key.values())
        self.urls = {row["url"] for row in tables["fact_news"]}
        self.news = [
            (symbols_by_key[row["security_key"]], row["date_key"], len(row["title"]))
            for row in tables["fact_news"]
            if row["security_key"] in symbols_by_key
        ]
        self.closes = {
            (symbols_by_key[row["security_key"]], row["date_key"]): row["close_price"]
            for row in tables["fact_prices"]
            if row["security_key"] in symbols_by_key
        }
        self.values = {
            (series_by_key[row["indicator_key"]], row["date_key"]): row["value"]
            for row in tables["fact_economics"]
            if row["indicator_key"] in series_by_key
        }

    def load(self, responses: list[dict]) -> "PlainWarehouse":
        for name, rows in expected_staging_rows(responses).items():
            self.staging[name] += rows
        self._load_prices(self.staging["raw_stock_prices"])
        self._load_news(self.staging["raw_news_articles"])
        self._load_observations(self.staging["raw_econ_data"])
        return self

    def _load_prices(self, rows: list[dict]) -> None:
        def parse_bar(row: dict) -> tuple:
            prices = [parse_decimal(row[name], 10, 2) for name in BAR_COLUMNS[:4]]
            sort_keys = [
                (value is None, value or 0)
                for value in (*prices, parse_integer(row["volume"]))
            ]
            return (
                row["batch_id"],
                sort_keys,
                (row["symbol"], _parse_date_key(row["trade_date"])),
            )

        self.symbols.update(row["symbol"] for row in rows)
        for _, sort_keys, key in sorted(_cast_rows(rows, parse_bar)):
            if (close := sort_keys[3][1]) > 0:
                self.closes.setdefault(key, close)

    def _load_news(self, rows: list[dict]) -> None:
        new_articles = [
            (row, date_key)
            for row, date_key in _cast_rows(
                rows, lambda row: (row, _parse_date_key(row["published_at"]))
            )
            if row["symbol_searched"] in self.symbols and row["url"] not in self.urls
        ]
        self.urls.update(row["url"] for row, _ in new_articles)
        self.news += [
            (row["symbol_searched"], date_key, len(row["title"]))
            for row, date_key in new_articles
        ]

    def _load_observations(self, rows: list[dict]) -> None:
        def parse_observation(row: dict) -> tuple:
            key = row["series_id"], _parse_date_key(row["series_date"])
            return row["batch_id"], parse_decimal(row["series_value"], 15, 4), key

        non_null_rows = [row for row in rows if row["series_value"] is not None]
        for _, value, key in sorted(_cast_rows(non_null_rows, parse_observation)):
            self.values.setdefault(key, value)

    def totals(self) -> list[tuple]:
        """Return the control totals per fact table and dimension member (symbol or series)."""
        facts, previous_values = defaultdict(list), {}
        for (symbol, date_key), close in self.closes.items():
            facts["fact_prices", symbol].append((date_key, close, None))
        for symbol, date_key, title_length in self.news:
            facts["fact_news", symbol].append((date_key, Decimal(title_length), None))
        for series_id, date_key in sorted(self.values):
            value = self.values[series_id, date_key]
            change = percent_change(value, previous_values.get(series_id))
            facts["fact_economics", series_id].append((date_key, value, change))
            previous_values[series_id] = value

        def sum_non_null(values: tuple) -> Decimal | None:
            non_null_values = [value for value in values if value is not None]
            return sum(non_null_values) if non_null_values else None

        return [
            (
                *group_key,
                len(date_keys),
                min(date_keys),
                max(date_keys),
                sum_non_null(amounts),
                sum_non_null(changes),
            )
            for group_key, rows in facts.items()
            for date_keys, amounts, changes in [zip(*rows)]
        ]
