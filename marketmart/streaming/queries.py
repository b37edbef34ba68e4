"""Named queries for the streaming jobs.

Each query replays the tables at `location` into a working copy, restarting its stream between
input chunks, and returns the resulting table.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketmart.model.feeds import ECON, NEWS, PRICES
from marketmart.plans.snapshot import SNAPSHOT_RECORDS, get_snapshot_warehouse
from marketmart.quality.accounts import fact_totals
from marketmart.schema import API_RESPONSES, STAR_TABLES, Table
from marketmart.settings import DEFAULT_AS_OF
from marketmart.sources.exports import open_tables, create_working_copy
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming import health, indicators, loading, news, quotes
from marketmart.streaming.replay import replay


def _replay_into_warehouse(
    spark: SparkSession,
    location: str,
    start_query: Callable[..., StreamingQuery],
    input_tables: Sequence[Table],
    seed_tables: Sequence[Table] = (),
) -> Warehouse:
    source = open_tables(spark, location)
    warehouse = create_working_copy(spark, location, seed_tables)
    replay(
        [source.read(table) for table in input_tables],
        partial(start_query, warehouse, interval=None),
    )
    return warehouse


def _read_result(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).select(*table.columns)


def stream_elt(spark: SparkSession, location: str) -> DataFrame:
    """Load responses batch by batch as they arrive and return the fact tables' control totals."""
    warehouse = _replay_into_warehouse(
        spark, location, loading.stream_elt, [API_RESPONSES], STAR_TABLES
    )
    return fact_totals(warehouse.current())


def stream_snapshot(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the overview snapshot after each batch and return the final snapshot's records."""
    start_query = partial(loading.stream_snapshot, clock=lambda: as_of)
    warehouse = _replay_into_warehouse(
        spark, location, start_query, [API_RESPONSES], STAR_TABLES
    )
    return _read_result(get_snapshot_warehouse(warehouse), SNAPSHOT_RECORDS)


def stream_indicator_changes(spark: SparkSession, location: str) -> DataFrame:
    """Compute period-over-period changes, handling late and out-of-order observations."""
    warehouse = _replay_into_warehouse(
        spark, location, indicators.stream_indicator_changes, [ECON.staging]
    )
    return _read_result(warehouse, indicators.INDICATOR_CHANGES)


def stream_latest_quotes(spark: SparkSession, location: str) -> DataFrame:
    """Return each symbol's latest close and its change from the previous close."""
    warehouse = _replay_into_warehouse(
        spark, location, quotes.stream_latest_quotes, [PRICES.staging]
    )
    return _read_result(warehouse, quotes.LATEST_QUOTES)


def stream_news_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct articles per symbol and day from a stream of overlapping search results."""
    warehouse = _replay_into_warehouse(
        spark, location, news.stream_news_counts, [NEWS.staging]
    )
    return _read_result(warehouse, news.NEWS_COUNTS)


def stream_news_with_prices(spark: SparkSession, location: str) -> DataFrame:
    """Join streaming news to price bars on symbol and day, regardless of arrival order."""
    input_tables = [NEWS.staging, PRICES.staging]
    warehouse = _replay_into_warehouse(
        spark, location, news.stream_news_with_prices, input_tables
    )
    return _read_result(warehouse, news.NEWS_WITH_PRICES)


def stream_feed_health(spark: SparkSession, location: str) -> DataFrame:
    """Count errors and rate-limited responses per feed in five-minute windows."""
    warehouse = _replay_into_warehouse(
        spark, location, health.stream_feed_health, [API_RESPONSES]
    )
    return _read_result(warehouse, health.FEED_HEALTH)
