"""Build small test tables and exports from dictionaries. Omitted columns are null."""

import json
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketmart import schema
from marketmart.functions.dates import key_of
from marketmart.model.star import with_full_date, filter_valid_prices, with_security
from marketmart.schema import Table
from marketmart.sources.warehouse import Warehouse

EXPORTED_TABLES = (*schema.INPUT_TABLES, *schema.STAGING_TABLES, *schema.STAR_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build a typed Arrow table from rows. Decimals may be given as strings or numbers."""
    rows = list(rows)

    def make_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in _ARROW_TYPES:
            return pa.array(values, _ARROW_TYPES[data_type])
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(
            decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
        )

    return pa.table(
        {name: make_column(name, data_type) for name, data_type in columns.items()}
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from rows, with all of the table's stored columns."""
    return spark.createDataFrame(
        make_arrow_table(table.stored_columns, rows), table.ddl
    )


def write_file(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.columns, rows), path)


def write_export(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an export from rows keyed by table name. Omitted tables are written empty."""
    for table in EXPORTED_TABLES:
        write_file(folder / f"{table.name}.parquet", table, tables.pop(table.name, []))
    assert not tables
    return str(folder)


def read_export(folder: Path | str) -> dict[str, list[dict]]:
    """Read an export and return its rows keyed by table name."""
    return {
        table.name: pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
        for table in EXPORTED_TABLES
    }


def append_rows(warehouse: Warehouse, table: Table, rows: Iterable[Mapping]) -> None:
    """Append rows to a warehouse table."""
    with warehouse.transaction() as txn:
        txn.append(table, make_df(warehouse.spark, table, rows))


def with_sequential_ids(
    rows: Iterable[Mapping], column: str = "id", first: int = 1
) -> list[dict]:
    """Return the rows with sequential IDs in `column`, starting at `first`."""
    return [{**row, column: row_id} for row_id, row in enumerate(rows, first)]


def staged_bar(
    symbol: str, day: str, close: str | None, batch: int = 1, **other
) -> dict:
    """Build a staging row for a price bar whose open, high and low default to its close."""
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), close
    )
    row = {
        "symbol": symbol,
        "trade_date": day,
        **prices,
        "volume": "1000",
        "batch_id": batch,
    }
    return row | other


def staged_article(
    symbol: str, url: str, published_at: str | None, batch: int = 1, **other
) -> dict:
    """Build a staging row for a news search result."""
    row = {"symbol_searched": symbol, "title": f"About {symbol}", "url": url}
    return row | {"published_at": published_at, "batch_id": batch} | other


def staged_observation(
    series: str, day: str, value: str | None, batch: int = 1, **other
) -> dict:
    """Build a staging row for a time series observation."""
    row = {"series_id": series, "series_date": day, "series_value": value}
    return row | {"series_name": series.title(), "batch_id": batch} | other


def response(
    feed: str, request_key: str, body: object, batch: int = 1, **other
) -> dict:
    """Build a raw API response row. The body is serialised as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetched_at = datetime(2025, 3, 13, 16) + timedelta(hours=batch)
    row = {
        "feed": feed,
        "request_key": request_key,
        "http_status": 200,
        "fetched_at": fetched_at,
    }
    return row | {"body": body_text, "batch_id": batch} | other


def make_securities_df(
    spark: SparkSession, symbols: Iterable[str], **attributes
) -> DataFrame:
    """Build a security dimension with surrogate keys starting at 1."""
    rows = with_sequential_ids(
        ({"symbol": symbol, **attributes} for symbol in symbols), "security_key"
    )
    return make_df(spark, schema.DIM_SECURITY, rows)


def make_price_rows(
    closes_by_symbol: Mapping[str, Iterable], start_date: date = date(2024, 1, 1)
) -> list[dict]:
    """Build one price fact row per symbol and day, with keys from 1. A None close skips that day."""
    return with_sequential_ids(
        {
            "security_key": security_key,
            "date_key": key_of(start_date + timedelta(offset)),
            "open_price": close,
            "close_price": close,
        }
        for security_key, closes in enumerate(closes_by_symbol.values(), 1)
        for offset, close in enumerate(closes)
        if close is not None
    )


def make_bars_df(
    spark: SparkSession, closes_by_symbol: Mapping[str, Iterable], **attributes
) -> DataFrame:
    """Build valid price bars from `make_price_rows`, joined to the security dimension."""
    prices_df = make_df(spark, schema.FACT_PRICES, make_price_rows(closes_by_symbol))
    return with_security(
        filter_valid_prices(prices_df),
        make_securities_df(spark, closes_by_symbol, **attributes),
    )


def make_articles_df(
    spark: SparkSession, symbols: list[str], stories: Iterable[Iterable[str]]
) -> DataFrame:
    """Build one article row per story and symbol. Each story lists the symbols it mentions."""
    security_keys = {symbol: key for key, symbol in enumerate(symbols, 1)}
    rows = [
        {
            "date_key": 20250101,
            "security_key": security_keys[symbol],
            "url": f"story-{story_id}",
        }
        for story_id, story in enumerate(stories)
        for symbol in story
    ]
    return with_security(
        with_full_date(make_df(spark, schema.FACT_NEWS, rows)),
        make_securities_df(spark, symbols),
    )
