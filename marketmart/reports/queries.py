"""Named market overview queries. `location` is the root of a warehouse or an export.

Latest-close reports cover the full history. Their `as_of` only determines which dates are read
first.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmart.model.star import Star
from marketmart.reports import moves, panels
from marketmart.reports.panels import INDICATOR_DAYS, NEWS_DAYS, PRICE_DAYS, TREND_DAYS
from marketmart.settings import DEFAULT_AS_OF


def _latest_moves(star: Star, as_of: date) -> DataFrame:
    return moves.latest_moves(star.newest_prices(as_of), star.securities)


def _recent_prices(star: Star, as_of: date) -> DataFrame:
    return panels.recent_prices(
        star.trailing(as_of, PRICE_DAYS).prices, star.securities, as_of
    )


def _latest_news(star: Star, as_of: date) -> DataFrame:
    return panels.latest_news(star.trailing(as_of, NEWS_DAYS).articles, as_of)


def _recent_observations(star: Star, as_of: date) -> DataFrame:
    economics = star.recent_economics(as_of, INDICATOR_DAYS)
    return panels.recent_observations(economics, star.indicators, as_of)


def market_breadth(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count gainers, losers and unchanged securities at the latest close, with average moves."""
    return moves.market_breadth(_latest_moves(Star.at(spark, location), as_of))


def market_breadth_own_bars(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute market breadth, comparing every security, stale or not, with its own previous bar."""
    moves_df = _latest_moves(Star.at(spark, location), as_of)
    return moves.market_breadth(moves_df, own_previous_bar=True)


def price_changes(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each security's latest close with its last close before the market's latest date."""
    return moves.price_changes(_latest_moves(Star.at(spark, location), as_of))


def latest_prices(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each security's two latest closes with their dates."""
    return _latest_moves(Star.at(spark, location), as_of).select(
        "symbol", "latest_date", "close_price", "previous_date", "previous_close"
    )


def security_overview(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per security with its latest close and change, recent volume and news."""
    star = Star.at(spark, location)
    prices = star.trailing(as_of, PRICE_DAYS).prices
    news = star.trailing(as_of, NEWS_DAYS).news
    return moves.security_overview(
        _latest_moves(star, as_of), prices, news, star.securities, as_of
    )


def price_history(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last 30 days of closes and volumes, sorted by date and symbol."""
    star = Star.at(spark, location).trailing(as_of, PRICE_DAYS)
    return panels.price_history(star.prices, star.securities, as_of)


def price_series(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last 30 days as aligned date, close and volume arrays per symbol, for charts."""
    return panels.price_series(_recent_prices(Star.at(spark, location), as_of))


def volume_series(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last 30 days as aligned date and volume arrays per symbol, for charts."""
    return panels.volume_series(_recent_prices(Star.at(spark, location), as_of))


def latest_news(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten latest articles of the last seven days."""
    return _latest_news(Star.at(spark, location), as_of)


def news_feed_by_symbol(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each security's ten latest articles of the past week, with date label and snippet."""
    star = Star.at(spark, location).trailing(as_of, NEWS_DAYS)
    return panels.news_feed_by_symbol(star.news, star.securities, as_of)


def indicator_history(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last 90 days of economic observations with their percent change, newest first."""
    star = Star.at(spark, location)
    economics = star.recent_economics(as_of, INDICATOR_DAYS)
    return panels.indicator_history(economics, star.indicators, as_of)


def indicator_cards(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the eight latest economic observations, with date and change labels."""
    return panels.indicator_cards(_recent_observations(Star.at(spark, location), as_of))


def indicator_trend_series(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each indicator's last two years as aligned date and value arrays, for charts."""
    star = Star.at(spark, location).trailing(as_of, TREND_DAYS)
    return panels.indicator_trends(star.observations, as_of)


def panel_counts(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the row counts of the news panel and the indicator history."""
    star = Star.at(spark, location)
    return panels.panel_counts(
        _latest_news(star, as_of), _recent_observations(star, as_of)
    )
