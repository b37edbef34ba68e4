"""Live news tables: article counts, and articles joined to the same day's price bar.

Duplicates and join matches can arrive arbitrarily late, so state can never be evicted. It is kept
in tables organized by date instead of a state store, so a micro-batch reads only affected dates.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from marketmart.model.cleaning import FETCH_ORDER_TYPE, fetch_order, get_loadable_rows
from marketmart.model.feeds import NEWS, PRICES
from marketmart.model.star import with_full_date
from marketmart.operators.joins import lookup_join
from marketmart.runtime import run_in_parallel, materialize_as_parquet
from marketmart.schema import PRICE_TYPE, Table
from marketmart.sources.landing import stream_landed
from marketmart.sources.layout import collect_layout_values
from marketmart.sources.warehouse import Transaction, Warehouse
from marketmart.sources.writes import upsert_rows
from marketmart.streaming.runner import start_merge_stream

_SYMBOL_DAY_KEY = ["symbol", "date_key"]
_BAR_MEASURES = {
    "open_price": PRICE_TYPE,
    "close_price": PRICE_TYPE,
    "volume": "bigint",
}

NEWS_COUNTS = Table(
    "news_counts",
    "live",
    {
        "symbol": "string",
        "full_date": "date",
        "article_count": "bigint",
        "hit_count": "bigint",
        "first_batch_id": "bigint",
    },
    unique=tuple(_SYMBOL_DAY_KEY),
    bookkeeping={"date_key": "int"},
    arranged_by="date_key",
)

NEWS_WITH_PRICES = Table(
    "news_with_prices",
    "live",
    {"symbol": "string", "full_date": "date", "url": "string", **_BAR_MEASURES},
    unique=(*_SYMBOL_DAY_KEY, "url"),
    bookkeeping={"date_key": "int"},
    arranged_by="date_key",
)

_COUNTED_ARTICLES = Table(
    "counted_articles",
    "operations",
    {"symbol": "string", "date_key": "int", "url": "string"},
    arranged_by="date_key",
)
_MATCHABLE_ARTICLES = replace(_COUNTED_ARTICLES, name="matchable_articles")
_MATCHABLE_BARS = Table(
    "matchable_bars",
    "operations",
    {
        "symbol": "string",
        "date_key": "int",
        "fetched": FETCH_ORDER_TYPE,
        **_BAR_MEASURES,
    },
    unique=tuple(_SYMBOL_DAY_KEY),
    arranged_by="date_key",
)


def stream_news_counts(
    warehouse: Warehouse, landing: str, *, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that updates `NEWS_COUNTS` as staged news files arrive."""
    staged = stream_landed(warehouse.spark, landing, NEWS.staging)
    return start_merge_stream(
        staged, warehouse, NEWS_COUNTS.name, merge_news_counts, interval
    )


def merge_news_counts(draft: Transaction, staged: DataFrame) -> None:
    """Add search hits to the counts per symbol and day, deduplicating articles across batches."""
    hits = materialize_as_parquet(_hits(staged))
    date_keys = collect_layout_values(hits, NEWS_COUNTS)
    new_articles = _append_unseen_articles(draft, _COUNTED_ARTICLES, hits, date_keys)
    existing = draft.read(NEWS_COUNTS, date_keys).join(
        hits.select(_SYMBOL_DAY_KEY).distinct(), _SYMBOL_DAY_KEY
    )
    counts = (
        hits.withColumn("article_count", lit(0))
        .unionByName(
            new_articles.withColumn("article_count", lit(1)), allowMissingColumns=True
        )
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(_SYMBOL_DAY_KEY)
        .agg(
            F.sum("article_count").alias("article_count"),
            F.sum("hit_count").alias("hit_count"),
            F.min("first_batch_id").alias("first_batch_id"),
        )
    )
    upsert_rows(draft, NEWS_COUNTS, with_full_date(counts))


def stream_news_with_prices(
    warehouse: Warehouse,
    news_landing: str,
    price_landing: str,
    *,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that updates `NEWS_WITH_PRICES` as staged news and price files arrive."""
    news, prices = (
        get_loadable_rows(stream_landed(warehouse.spark, landing, feed.staging), feed)
        for feed, landing in ((NEWS, news_landing), (PRICES, price_landing))
    )
    bar = struct(fetch_order(prices).alias("fetched"), *_BAR_MEASURES)
    events = news.select(
        col(NEWS.code).alias("symbol"), "date_key", "staged.url"
    ).unionByName(
        prices.select(*_SYMBOL_DAY_KEY, bar.alias("bar")), allowMissingColumns=True
    )
    return start_merge_stream(
        events, warehouse, NEWS_WITH_PRICES.name, _merge_matches, interval
    )


def _merge_matches(draft: Transaction, events: DataFrame) -> None:
    """Store new articles and bars, then recompute the join for each affected symbol and day.

    Each event has either a `url` or a `bar`. A stream-stream join would not work here because it
    cannot retract a match when a bar is revised.
    """
    incoming = materialize_as_parquet(
        events.groupBy(*_SYMBOL_DAY_KEY, "url").agg(F.max("bar").alias("bar"))
    )

    def append_articles() -> DataFrame:
        incoming_articles = incoming.dropna(subset="url")
        date_keys = collect_layout_values(incoming_articles, _MATCHABLE_ARTICLES)
        return _append_unseen_articles(
            draft, _MATCHABLE_ARTICLES, incoming_articles, date_keys
        )

    def upsert_bars() -> DataFrame:
        incoming_bars = incoming.dropna(subset="bar").select(*_SYMBOL_DAY_KEY, "bar.*")
        existing_order = col("known")
        existing = draft.read(
            _MATCHABLE_BARS, collect_layout_values(incoming_bars, _MATCHABLE_BARS)
        )
        existing = existing.select(*_SYMBOL_DAY_KEY, col("fetched").alias("known"))
        is_newer = existing_order.isNull() | (col("fetched") > existing_order)
        updates = incoming_bars.join(existing, _SYMBOL_DAY_KEY, "left").filter(is_newer)
        return upsert_rows(draft, _MATCHABLE_BARS, updates)

    articles, bars = run_in_parallel(draft.spark, (append_articles, upsert_bars))
    changed_keys = (
        articles.select(_SYMBOL_DAY_KEY).union(bars.select(_SYMBOL_DAY_KEY)).distinct()
    )
    date_keys = collect_layout_values(changed_keys, NEWS_WITH_PRICES)
    affected_bars = draft.read(_MATCHABLE_BARS, date_keys).join(
        changed_keys, _SYMBOL_DAY_KEY, "left_semi"
    )
    matches = lookup_join(
        draft.read(_MATCHABLE_ARTICLES, date_keys), affected_bars, _SYMBOL_DAY_KEY
    )
    upsert_rows(draft, NEWS_WITH_PRICES, with_full_date(matches))


def _hits(staged: DataFrame) -> DataFrame:
    """Return the hit count and first batch ID per article, keyed by symbol, day and URL."""
    return (
        get_loadable_rows(staged, NEWS)
        .groupBy(
            col(NEWS.code).alias("symbol"), "date_key", col("staged.url").alias("url")
        )
        .agg(count("*").alias("hit_count"), F.min("batch_id").alias("first_batch_id"))
    )


def _append_unseen_articles(
    draft: Transaction, table: Table, hits: DataFrame, date_keys: list[int]
) -> DataFrame:
    """Append the articles that are not already in `table` and return them."""
    return draft.append(
        table, hits.join(draft.read(table, date_keys), list(table.columns), "left_anti")
    )
