"""Watchlist filtering and incremental fetch planning for tracked symbols and series."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit

from marketmart.functions.dates import on_or_before
from marketmart.ingest.selection import OBSERVATION_DAYS, SEARCH_DAYS
from marketmart.model.facts import with_member_codes
from marketmart.model.feeds import ECON, FEEDS, NEWS, Feed
from marketmart.model.star import with_full_date
from marketmart.operators.frames import literal_frame, union_all
from marketmart.operators.joins import lookup_join
from marketmart.schema import WATCHLIST
from marketmart.sources.exports import TableSource

# Members to track when the watchlist has no entries of their kind.
DEFAULT_MEMBERS = {
    "symbol": ("AAPL", "MSFT", "GOOGL", "TSLA"),
    "series": ("GDP", "UNRATE", "CPIAUCSL", "FEDFUNDS"),
}

# Lookback in days for the initial fetch. Prices are requested without a start date.
_FIRST_FETCH_DAYS: Mapping[Feed, int] = {NEWS: SEARCH_DAYS, ECON: OBSERVATION_DAYS}


def get_listed_members(watchlist: DataFrame, kind: str) -> DataFrame:
    """Return the distinct `member_code` values of the given kind."""
    return watchlist.filter(col("kind") == kind).select("member_code").distinct()


def get_members_or_defaults(watchlist: DataFrame, kind: str) -> DataFrame:
    """Return the watchlist members of the given kind, or the defaults if there are none."""
    members = watchlist.filter(col("kind") == kind).select(*WATCHLIST.columns)
    default_rows = [(code, kind) for code in DEFAULT_MEMBERS[kind]]
    defaults = literal_frame(watchlist.sparkSession, WATCHLIST.columns, default_rows)
    fallback = defaults.join(members.select("kind").distinct(), "kind", "left_anti")
    return get_listed_members(members.unionByName(fallback), kind)


def filter_watchlist(staged: DataFrame, watchlist: DataFrame, feed: Feed) -> DataFrame:
    """Filter staged rows to watchlist members and add the matching `member_code`."""
    keyed_df = staged.withColumn("member_code", col(feed.code))
    return lookup_join(
        keyed_df,
        get_members_or_defaults(watchlist, feed.kind),
        ["member_code"],
        "left_semi",
    )


def plan_fetch(watchlist: DataFrame, tables: TableSource, as_of: date) -> DataFrame:
    """Return the latest stored date and next fetch start date per feed and watchlist member.

    News is refetched from its latest stored date, since more articles may have appeared that day.
    """
    return union_all(
        _plan_feed(get_listed_members(watchlist, feed.kind), tables, feed, as_of)
        for feed in FEEDS
    )


def _plan_feed(
    members: DataFrame, tables: TableSource, feed: Feed, as_of: date
) -> DataFrame:
    fact_df = tables.read(feed.fact)
    dim_df = tables.read(feed.dimension)
    max_date = F.max("full_date").alias("full_date")
    latest_by_key = (
        with_full_date(fact_df)
        .filter(on_or_before(as_of))
        .groupBy(feed.member_key)
        .agg(max_date)
    )
    latest_by_code = (
        with_member_codes(latest_by_key, dim_df, feed)
        .groupBy(col(feed.code).alias("member_code"))
        .agg(max_date)
    )
    last_date = col("full_date")
    default_start = (
        as_of - timedelta(_FIRST_FETCH_DAYS[feed])
        if feed in _FIRST_FETCH_DAYS
        else None
    )
    resume_date = last_date if feed is NEWS else date_add(last_date, 1)
    return members.join(latest_by_code, "member_code", "left").select(
        lit(feed.name).alias("feed"),
        "member_code",
        last_date.alias("last_date"),
        datediff(lit(as_of), last_date).alias("days_behind"),
        coalesce(resume_date, lit(default_start)).alias("fetch_from"),
    )
