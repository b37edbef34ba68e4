"""Named entry points for the analyses. `location` is the root path of a warehouse or an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmart.analytics import (
    breadth,
    co_mentions,
    coverage,
    economy,
    momentum,
    peers,
    portfolio,
    returns,
    smoothing,
)
from marketmart.model.adjustments import get_latest_actions
from marketmart.model.star import Star
from marketmart.reports.moves import latest_moves
from marketmart.schema import CORPORATE_ACTIONS
from marketmart.settings import DEFAULT_AS_OF
from marketmart.sources.exports import create_working_copy


def daily_returns(spark: SparkSession, location: str) -> DataFrame:
    """Compute each bar's return relative to the security's previous bar."""
    return returns.compute_daily_returns(Star.at(spark, location).bars)


def top_movers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return returns.top_movers(Star.at(spark, location).bars)


def trailing_performance(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each security's return and rank over the trailing week, month, quarter and year."""
    return returns.compute_trailing_performance(Star.at(spark, location).bars, as_of)


def breadth_history(spark: SparkSession, location: str) -> DataFrame:
    """Return daily gainer and loser counts, their average returns and the advance-decline line."""
    return breadth.breadth_history(Star.at(spark, location).bars)


def sector_breadth(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up each security's latest return to industry, sector and market level."""
    star = Star.at(spark, location)
    return breadth.sector_breadth(
        latest_moves(star.newest_prices(as_of), star.securities)
    )


def market_index(spark: SparkSession, location: str) -> DataFrame:
    """Compute an equal-weighted index for each sector and for the whole market."""
    return breadth.market_index(Star.at(spark, location).bars)


def calendar_effects(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate returns and volume by weekday, month, quarter and year."""
    return breadth.compute_calendar_effects(Star.at(spark, location).bars)


def exponential_trend_signals(spark: SparkSession, location: str) -> DataFrame:
    """Compute exponential moving averages of the close, their signal line and relative strength."""
    return smoothing.exponential_trend_signals(Star.at(spark, location).bars)


def peer_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Return each security's top five industry peers by return correlation."""
    return peers.peer_correlations(Star.at(spark, location).bars)


def backtest_momentum(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest five momentum portfolios, rebalanced monthly, using adjusted returns."""
    star = Star.at(spark, location)
    actions_df = get_latest_actions(star.tables.read(CORPORATE_ACTIONS), as_of)
    return momentum.backtest_momentum(star.bars, actions_df)


def portfolio_value_at_risk(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute VaR, expected shortfall and contributions, holding each security at market cap."""
    star = Star.at(spark, location)
    actions_df = get_latest_actions(star.tables.read(CORPORATE_ACTIONS), as_of)
    holdings_df = star.securities.withColumnRenamed("market_cap", "amount")
    return portfolio.value_at_risk(star.bars, actions_df, holdings_df)


def news_price_reaction(spark: SparkSession, location: str) -> DataFrame:
    """Compute forward returns over one and five trading days for each security and news date."""
    star = Star.at(spark, location)
    return coverage.compute_price_reaction(star.news, star.prices, star.securities)


def news_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Find the days on which a security's news coverage spiked relative to the preceding month."""
    star = Star.at(spark, location)
    return coverage.news_bursts(star.news, star.securities)


def source_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Compute article volume, security count and top security per news source and month."""
    return coverage.compute_source_coverage(Star.at(spark, location).articles)


def approx_most_covered(spark: SparkSession, location: str) -> DataFrame:
    """Find the securities with the most news coverage in each month."""
    star = Star.at(spark, location)
    return coverage.find_most_covered(star.news, star.securities)


def approx_news_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct articles per sector by day, month and all time from stored HLL sketches."""
    sketches_df = coverage.build_daily_reach_sketches(Star.at(spark, location).articles)
    with create_working_copy(spark, location).transaction() as txn:
        return coverage.estimate_reach_by_period(
            txn.replace(coverage.NEWS_REACH, sketches_df)
        )


def co_mention_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Count how often each pair of securities appears in the same article."""
    return co_mentions.compute_co_mention_pairs(Star.at(spark, location).articles)


def top_co_mentions(spark: SparkSession, location: str) -> DataFrame:
    """Return each security's top ten co-mention partners."""
    return co_mentions.rank_co_mentions(Star.at(spark, location).articles)


def co_mention_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of securities that are repeatedly co-mentioned."""
    star = Star.at(spark, location)
    return co_mentions.find_co_mention_components(star.articles, star.securities)


def co_mention_influence(spark: SparkSession, location: str) -> DataFrame:
    """Compute each security's PageRank centrality in the co-mention graph."""
    return co_mentions.compute_co_mention_pagerank(Star.at(spark, location).articles)


def prices_with_macro(
    spark: SparkSession, location: str, series_id: str = economy.LENDING_RATE
) -> DataFrame:
    """Join each bar to the point-in-time value of a series (the lending rate by default)."""
    star = Star.at(spark, location)
    return economy.prices_with_macro(star.bars, star.observations, series_id)


def macro_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Correlate each economic series' monthly changes with each sector's returns."""
    star = Star.at(spark, location)
    return economy.macro_sensitivity(star.bars, star.observations)


def indicator_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Compare each economic observation with the value as of one year earlier."""
    return economy.compute_year_over_year(Star.at(spark, location).observations)


def indicator_monthly_panel(spark: SparkSession, location: str) -> DataFrame:
    """Resample daily, weekly, monthly and quarterly series into one monthly panel."""
    return economy.build_monthly_panel(Star.at(spark, location).observations)
