"""Named queries for feed ingestion. `location` is the root of a warehouse or an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketmart.ingest import requests, selection, watchlist
from marketmart.model.feeds import ECON, FEEDS, NEWS, PRICES
from marketmart.operators.frames import union_all
from marketmart.schema import API_RESPONSES, NEWS_CORPUS, WATCHLIST
from marketmart.settings import DEFAULT_AS_OF
from marketmart.sources.exports import open_tables


def feed_requests(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the API requests that a run sends for the watchlist."""
    return requests.build_feed_requests(
        open_tables(spark, location).read(WATCHLIST), as_of
    )


def failed_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return the feeds and request keys whose latest response was a retryable failure."""
    return requests.find_failed_requests(
        open_tables(spark, location).read(API_RESPONSES)
    )


def filter_watchlist(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged rows for the symbols and series on the watchlist."""
    tables = open_tables(spark, location)
    return union_all(
        watchlist.filter_watchlist(
            tables.read(feed.staging), tables.read(WATCHLIST), feed
        ).select(
            lit(feed.staging.name).alias("table_name"), "id", "batch_id", "member_code"
        )
        for feed in FEEDS
    )


def plan_incremental_fetch(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the data freshness and next fetch start date for each feed and watchlist member."""
    tables = open_tables(spark, location)
    return watchlist.plan_fetch(tables.read(WATCHLIST), tables, as_of)


def observation_range(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return staged economic observations from the last 730 days, excluding missing values."""
    return selection.filter_recent_observations(
        open_tables(spark, location).read(ECON.staging), as_of
    )


def recent_bars(spark: SparkSession, location: str) -> DataFrame:
    """Return the 100 most recent staged daily bars per symbol, using the latest fetch of each."""
    return selection.recent_bars(open_tables(spark, location).read(PRICES.staging))


def search_news(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the past week's 50 latest English articles mentioning each watchlist symbol."""
    tables = open_tables(spark, location)
    symbols = watchlist.get_listed_members(tables.read(WATCHLIST), NEWS.kind).toDF(
        "symbol"
    )
    return selection.search_news(tables.read(NEWS_CORPUS), symbols, as_of)
