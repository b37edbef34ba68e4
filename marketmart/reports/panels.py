"""Market overview panels: price and volume charts, news feeds and economic indicators.

Trailing windows include their start date and have no upper bound, so future-dated rows appear.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    sort_array,
    struct,
)

from marketmart.functions.dates import in_trailing_window, on_or_before
from marketmart.functions.text import (
    change_label,
    date_label,
    direction,
    format_iso_date,
    snippet,
)
from marketmart.model.changes import with_change_percent
from marketmart.model.star import with_full_date, with_indicator, with_security
from marketmart.operators.ranking import top_per_group, top_rows

# Lookback window of each panel, in days, and row limits for the lists.
PRICE_DAYS = 30
NEWS_DAYS = 7
INDICATOR_DAYS = 90
TREND_DAYS = 730
NEWS_ITEMS = 10
INDICATOR_CARDS = 8


def recent_prices(
    prices: DataFrame, securities: DataFrame, as_of: date, days: int = PRICE_DAYS
) -> DataFrame:
    """Return the closes and volumes of the last `days` days, unsorted and including nulls."""
    recent = with_full_date(prices).filter(in_trailing_window(as_of, days))
    return with_security(recent, securities).select(
        "full_date", "symbol", "company_name", "close_price", "volume"
    )


def price_history(
    prices: DataFrame, securities: DataFrame, as_of: date, days: int = PRICE_DAYS
) -> DataFrame:
    """Return `recent_prices` sorted by date and symbol."""
    return recent_prices(prices, securities, as_of, days).orderBy("full_date", "symbol")


def price_series(history: DataFrame) -> DataFrame:
    """Return aligned daily `dates`, `prices` and `volumes` arrays per symbol, keeping nulls."""
    points = _collect_chart_points(
        col("close_price").cast("double").alias("price"), col("volume")
    )
    series = history.groupBy("symbol").agg(points)
    return series.selectExpr(
        "symbol",
        "points.day AS dates",
        "points.price AS prices",
        "points.volume AS volumes",
    )


def volume_series(history: DataFrame) -> DataFrame:
    """Return aligned daily `dates` and `volumes` arrays per symbol, keeping nulls."""
    series = history.groupBy("symbol").agg(_collect_chart_points(col("volume")))
    return series.selectExpr(
        "symbol", "points.day AS dates", "points.volume AS volumes"
    )


def latest_news(
    articles: DataFrame, as_of: date, days: int = NEWS_DAYS, k: int = NEWS_ITEMS
) -> DataFrame:
    """Return the `k` latest articles of the last `days` days across securities, with duplicates."""
    order_by = [desc("date_key"), "url", "symbol", "title", "article_id"]
    return top_rows(
        articles.filter(in_trailing_window(as_of, days)), order_by, k
    ).select(
        "place", "title", "description", "url", "source_name", "symbol", "full_date"
    )


def news_feed_by_symbol(
    news: DataFrame,
    securities: DataFrame,
    as_of: date,
    days: int = NEWS_DAYS,
    k: int = NEWS_ITEMS,
) -> DataFrame:
    """Return each security's `k` latest articles of the last `days` days, with display labels."""
    recent = with_full_date(news).filter(in_trailing_window(as_of, days))
    snippets = recent.withColumn("snippet", snippet(col("description"))).drop(
        "description"
    )
    order_by = [desc("date_key"), "url", "title", "article_id"]
    return with_security(
        top_per_group(snippets, ["security_key"], order_by, k), securities
    ).select(
        "symbol",
        "place",
        "article_id",
        date_label(col("full_date")).alias("date_label"),
        "title",
        "snippet",
        "url",
        "source_name",
    )


def recent_observations(
    economics: DataFrame, indicators: DataFrame, as_of: date, days: int = INDICATOR_DAYS
) -> DataFrame:
    """Return the observations of the last `days` days with their percent change, unsorted.

    Changes are recomputed here, so they are correct even if the stored values are not.
    `Star.recent_economics` provides enough history for `economics`.
    """
    changes = with_change_percent(with_full_date(economics)).filter(
        in_trailing_window(as_of, days)
    )
    return with_indicator(changes, indicators).select(
        "series_id", "full_date", "indicator_name", "value", "change_percent"
    )


def indicator_history(
    economics: DataFrame, indicators: DataFrame, as_of: date, days: int = INDICATOR_DAYS
) -> DataFrame:
    """Return `recent_observations` sorted by date descending, then by name."""
    return recent_observations(economics, indicators, as_of, days).orderBy(
        *_latest_first_order()
    )


def indicator_cards(history: DataFrame, k: int = INDICATOR_CARDS) -> DataFrame:
    """Return the `k` latest observations with display labels. A series may appear repeatedly."""
    change_pct = col("change_percent")
    return top_rows(history, _latest_first_order(), k).select(
        "place",
        "series_id",
        "indicator_name",
        date_label(col("full_date")).alias("date_label"),
        "value",
        direction(change_pct).alias("direction"),
        change_label(change_pct).alias("change_label"),
    )


def indicator_trends(
    observations: DataFrame, as_of: date, days: int = TREND_DAYS
) -> DataFrame:
    """Return aligned `dates` and `readings` arrays per series for the `days` days up to `as_of`."""
    attributes = ("series_id", "indicator_name", "units")
    return (
        observations.filter(in_trailing_window(as_of, days) & on_or_before(as_of))
        .groupBy("indicator_key", *attributes)
        .agg(_collect_chart_points(col("value").cast("double").alias("reading")))
        .select(
            *attributes,
            col("points.day").alias("dates"),
            col("points.reading").alias("readings")
        )
    )


def panel_counts(news: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row with the row counts of the news panel and the indicator history."""
    return news.agg(count("*").alias("news_count")).withColumn(
        "economic_count", observations.agg(count("*")).scalar()
    )


def _collect_chart_points(*values: Column) -> Column:
    """Collect a group's chart points in date order. Using structs keeps the arrays aligned."""
    point = struct(format_iso_date(col("full_date")).alias("day"), *values)
    return sort_array(collect_list(point)).alias("points")


def _latest_first_order() -> list[Column]:
    return [desc("full_date"), asc_nulls_last("indicator_name"), asc("series_id")]
