"""Publish precomputed data for the overview page, so it can be served without querying the facts.

Snapshots are committed separately from the warehouse, in its `overview` directory, so refreshes
and loads never conflict. External readers should open the last file, sorted by name, in
`overview/_versions`; its `tables` entry lists the directories of the current snapshot.
"""

import logging
import time
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from marketmart.functions.dates import today
from marketmart.model.star import Star
from marketmart.reports import moves, panels
from marketmart.runtime import run_in_parallel
from marketmart.schema import (
    CHANGE_TYPE,
    PRICE_TYPE,
    INDICATOR_VALUE_TYPE,
    STAR_TABLES,
    Table,
)
from marketmart.sources.warehouse import (
    ConcurrentWriteError,
    Transaction,
    Version,
    Warehouse,
)

log = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(minutes=5)
_MIN_WAIT_SECONDS = 0.01

# One lock per warehouse root, to serialize refreshes within a process.
_PUBLISH_LOCKS: dict[str, Lock] = {}

# Metadata key for the as-of date and star schema version stamps the snapshot was built from.
_SOURCE_METADATA_KEY = "made_from"

PRICE_HISTORY = Table(
    "price_history",
    "published",
    {
        "full_date": "date",
        "symbol": "string",
        "company_name": "string",
        "close_price": PRICE_TYPE,
        "volume": "bigint",
    },
)

LATEST_NEWS = Table(
    "latest_news",
    "published",
    {
        "place": "int",
        "title": "string",
        "description": "string",
        "url": "string",
        "source_name": "string",
        "symbol": "string",
        "full_date": "date",
    },
)

INDICATOR_HISTORY = Table(
    "indicator_history",
    "published",
    {
        "series_id": "string",
        "full_date": "date",
        "indicator_name": "string",
        "value": INDICATOR_VALUE_TYPE,
        "change_percent": CHANGE_TYPE,
    },
)

MARKET_BREADTH = Table(
    "market_breadth",
    "published",
    {
        "total_securities": "bigint",
        "gainers": "bigint",
        "losers": "bigint",
        "unchanged": "bigint",
        "avg_gain": "decimal(18,2)",
        "avg_loss": "decimal(18,2)",
    },
)

SNAPSHOT_RECORDS = Table(
    "snapshot_records",
    "published",
    {
        "record_type": "string",
        "symbol": "string",
        "dates": "array<string>",
        "prices": "array<double>",
        "volumes": "array<bigint>",
        **MARKET_BREADTH.columns,
        "news_count": "bigint",
        "economic_count": "bigint",
    },
    format="json",
)


class RefreshResult(NamedTuple):
    """A scheduled refresh's as-of date and either the published `records` or the `error` raised."""

    as_of: date
    records: DataFrame | None = None
    error: Exception | None = None


def get_snapshot_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the nested warehouse that holds the published result tables and JSON records."""
    return warehouse.annex("overview")


def publish_snapshot(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Overwrite the four result tables and the JSON records; return the records as written.

    All five are built from one version of the star schema and committed atomically. If another
    process commits first, the refresh is retried, so stale data never overwrites a newer snapshot.
    """
    lock = _PUBLISH_LOCKS.setdefault(warehouse.root, Lock())
    while True:
        try:
            with lock, get_snapshot_warehouse(warehouse).transaction() as txn:
                version = warehouse.current()
                txn.marks[_SOURCE_METADATA_KEY] = _get_source_signature(version, as_of)
                return _write_snapshot(txn, Star(version), as_of)
        except ConcurrentWriteError:
            log.info("another refresh was published first; refreshing again")


def is_snapshot_current(warehouse: Warehouse, as_of: date) -> bool:
    """Return whether the published snapshot matches `as_of` and the current star schema version."""
    published_signature = (
        get_snapshot_warehouse(warehouse).current().marks.get(_SOURCE_METADATA_KEY)
    )
    return published_signature == _get_source_signature(warehouse.current(), as_of)


def refresh_on_timer(
    warehouse: Warehouse,
    interval: timedelta = REFRESH_INTERVAL,
    clock: Callable[[], date] = today,
    wait: Callable[[float], bool | None] = time.sleep,
) -> Iterator[RefreshResult]:
    """Publish a snapshot immediately and then every `interval`, for as long as the caller iterates.

    Each refresh gets its as-of date from `clock`. A failed refresh is logged and leaves the
    previous snapshot in place. `wait` is called with the number of seconds to sleep between
    refreshes; iteration stops if it returns true.
    """
    while True:
        next_refresh_at = time.monotonic() + interval.total_seconds()
        as_of = clock()
        try:
            result = RefreshResult(as_of, publish_snapshot(warehouse, as_of))
        except Exception as error:
            log.exception("the refresh as of %s failed", as_of)
            result = RefreshResult(as_of, error=error)
        yield result
        if wait(max(next_refresh_at - time.monotonic(), _MIN_WAIT_SECONDS)):
            return


def _get_source_signature(version: Version, as_of: date) -> list[str]:
    return [as_of.isoformat(), *map(version.stamp, STAR_TABLES)]


def _write_snapshot(txn: Transaction, star: Star, as_of: date) -> DataFrame:
    economics_df = star.recent_economics(as_of, panels.INDICATOR_DAYS)
    latest_moves_df = moves.latest_moves(star.newest_prices(as_of), star.securities)
    price_window, news_window = (
        star.trailing(as_of, days) for days in (panels.PRICE_DAYS, panels.NEWS_DAYS)
    )
    panel_dfs = {
        PRICE_HISTORY: panels.recent_prices(
            price_window.prices, star.securities, as_of
        ),
        LATEST_NEWS: panels.latest_news(news_window.articles, as_of),
        INDICATOR_HISTORY: panels.recent_observations(
            economics_df, star.indicators, as_of
        ),
        MARKET_BREADTH: moves.market_breadth(latest_moves_df),
    }
    write_tasks = (partial(txn.replace, table, df) for table, df in panel_dfs.items())
    return txn.replace(
        SNAPSHOT_RECORDS, snapshot_records(*run_in_parallel(txn.spark, write_tasks))
    )


def snapshot_records(
    prices: DataFrame, news: DataFrame, observations: DataFrame, breadth: DataFrame
) -> DataFrame:
    """Build one 'series' record per symbol and one 'summary' record from the four panel results."""
    series_df = panels.price_series(prices).select(
        lit("series").alias("record_type"), "*"
    )
    counts_subquery = (
        panels.panel_counts(news, observations).select(struct("*")).scalar()
    )
    summary_df = breadth.withColumn("counts", counts_subquery).select(
        lit("summary").alias("record_type"),
        lit("").alias("symbol"),
        *breadth.columns,
        "counts.*",
    )
    return series_df.unionByName(summary_df, allowMissingColumns=True)
