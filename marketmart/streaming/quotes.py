"""Live table of each symbol's latest close and its change from the previous close."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.dates import date_from_key
from marketmart.functions.numbers import price_return
from marketmart.model.cleaning import FETCH_ORDER_TYPE, get_loadable_rows
from marketmart.model.facts import get_latest_versions
from marketmart.model.feeds import PRICES
from marketmart.operators.ranking import last_per_key, top_per_group
from marketmart.runtime import materialize_as_parquet
from marketmart.schema import PRICE_TYPE, Table
from marketmart.sources.landing import stream_landed
from marketmart.sources.warehouse import Transaction, Warehouse
from marketmart.sources.writes import upsert_rows
from marketmart.streaming.runner import start_merge_stream

_BAR_COLUMNS = {
    "date_key": "int",
    "fetched": FETCH_ORDER_TYPE,
    "close_price": PRICE_TYPE,
    "volume": "bigint",
}

# Incoming rows only need to be compared with a symbol's two latest bars, so this table doubles as
# the stream's state and stays at one row per symbol however long the stream runs.
LATEST_QUOTES = Table(
    "latest_quotes",
    "live",
    {
        "symbol": "string",
        "latest_date": "date",
        "close_price": PRICE_TYPE,
        "volume": "bigint",
        "previous_date": "date",
        "previous_close": PRICE_TYPE,
        "price_change": "double",
    },
    unique=("symbol",),
    bookkeeping={
        "bars": f"array<struct<{', '.join(map(': '.join, _BAR_COLUMNS.items()))}>>"
    },
)


def stream_latest_quotes(
    warehouse: Warehouse, landing: str, *, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that updates `LATEST_QUOTES` as staged price files arrive."""
    staged = stream_landed(warehouse.spark, landing, PRICES.staging)
    return start_merge_stream(
        staged, warehouse, LATEST_QUOTES.name, merge_quotes, interval
    )


def merge_quotes(draft: Transaction, staged: DataFrame) -> None:
    """Upsert quotes for the symbols in `staged`, using the last fetched version of each bar."""
    latest_versions = get_latest_versions(
        get_loadable_rows(staged, PRICES), PRICES
    ).select("symbol", *_BAR_COLUMNS)
    incoming = materialize_as_parquet(
        _get_latest_two_days(latest_versions).drop("place")
    )
    existing = (
        draft.read(LATEST_QUOTES)
        .join(incoming, "symbol", "left_semi")
        .select("symbol", inline("bars"))
    )
    daily_bars = last_per_key(
        incoming.unionByName(existing), PRICES.member_day, col("fetched")
    )

    def get_bar_field(index: int, field: str) -> Column:
        return get("bars", index)[field]

    quotes = (
        _get_latest_two_days(daily_bars)
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct(*_BAR_COLUMNS)), asc=False).alias("bars"))
        .withColumns(
            {
                "latest_date": date_from_key(get_bar_field(0, "date_key")),
                "close_price": get_bar_field(0, "close_price"),
                "volume": get_bar_field(0, "volume"),
                "previous_date": date_from_key(get_bar_field(1, "date_key")),
                "previous_close": get_bar_field(1, "close_price"),
                "price_change": price_return(
                    get_bar_field(0, "close_price"), get_bar_field(1, "close_price")
                ),
            }
        )
    )
    upsert_rows(draft, LATEST_QUOTES, quotes)


def _get_latest_two_days(daily_bars: DataFrame) -> DataFrame:
    return top_per_group(daily_bars, ["symbol"], [desc("date_key")], 2)
