"""Latest closes, price changes and market breadth."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from marketmart.functions.dates import in_trailing_window
from marketmart.functions.numbers import (
    price_return,
    relative_change,
    round_summary_metric,
)
from marketmart.model.star import (
    with_full_date,
    deduplicate_daily_bars,
    filter_valid_prices,
    get_latest_two_days,
    with_security,
)
from marketmart.reports.panels import NEWS_DAYS, PRICE_DAYS


def latest_moves(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Return the attributes and two latest closes of each security that has bars.

    The added columns are `latest_date`, `close_price`, `previous_date` and `previous_close`; the
    last two are null if there is only one bar. Each map task emits two days per security, and the
    dimension is joined after aggregating to one row per security.
    """

    def value_at_rank(rank: int, column: str) -> Column:
        return max_by(column, when(col("age") == rank, col("id")))

    moves = (
        get_latest_two_days(prices)
        .groupBy("security_key")
        .agg(
            value_at_rank(1, "full_date").alias("latest_date"),
            value_at_rank(1, "close_price").alias("close_price"),
            value_at_rank(2, "full_date").alias("previous_date"),
            value_at_rank(2, "close_price").alias("previous_close"),
        )
    )
    return with_security(moves, securities)


def price_changes(moves: DataFrame, *, own_previous_bar: bool = False) -> DataFrame:
    """Compare each security's latest close with its last close before the market's latest date.

    A stale security is therefore compared with itself, and one without an earlier bar is excluded.
    With `own_previous_bar`, each security is compared with its own previous bar instead.
    """
    if not own_previous_bar:
        is_stale = col("latest_date") < moves.agg(F.max("latest_date")).scalar()
        moves = moves.withColumns(
            {
                previous_col: when(is_stale, col(latest_col)).otherwise(
                    col(previous_col)
                )
                for previous_col, latest_col in (
                    ("previous_date", "latest_date"),
                    ("previous_close", "close_price"),
                )
            }
        )
    return moves.filter(col("previous_close").isNotNull()).select(
        "symbol",
        "latest_date",
        col("close_price").alias("current_price"),
        "previous_date",
        col("previous_close").alias("previous_price"),
        price_return("close_price", "previous_close").alias("price_change"),
    )


def market_breadth(moves: DataFrame, *, own_previous_bar: bool = False) -> DataFrame:
    """Summarize `price_changes` in one row: gainers, losers, unchanged and average gain and loss.

    Moves are aggregated by latest date. The most recent group is used as is and all other
    securities count as unchanged, which avoids a second scan to find the market's latest date.
    With no securities, the total is 0 and the three counts are null.
    """
    close = col("close_price")
    prev_close = col("previous_close")
    if own_previous_bar:
        moves = moves.filter(prev_close.isNotNull()).withColumn(
            "latest_date", lit(date.max)
        )
    change_pct = (relative_change(close, prev_close) * 100).cast("decimal(28,15)")
    daily_stats = struct(
        count("*").alias("securities"),
        count_if(close > prev_close).alias("gainers"),
        count_if(close < prev_close).alias("losers"),
        count_if(close == prev_close).alias("flat"),
        avg(when(close > prev_close, change_pct)).alias("gain"),
        avg(when(close < prev_close, change_pct)).alias("loss"),
    )
    latest_stats = (
        moves.groupBy("latest_date")
        .agg(daily_stats.alias("tally"))
        # There is at most one row per calendar day, so use a single partition to avoid a shuffle.
        .coalesce(1)
        .agg(
            F.sum("tally.securities").alias("all"),
            max_by("tally", "latest_date").alias("tally"),
        )
        .select("all", "tally.*")
    )
    unchanged = col("flat") + col("all") - col("securities")
    total = col("gainers") + col("losers") + unchanged
    return latest_stats.select(
        coalesce(total, lit(0)).alias("total_securities"),
        when(total > 0, col("gainers")).alias("gainers"),
        when(total > 0, col("losers")).alias("losers"),
        when(total > 0, unchanged).alias("unchanged"),
        # Round to 13 places first so that precision lost in division does not affect rounding ties.
        round_summary_metric(F.round("gain", 13)).alias("avg_gain"),
        round_summary_metric(F.round("loss", 13)).alias("avg_loss"),
    )


def security_overview(
    moves: DataFrame,
    prices: DataFrame,
    news: DataFrame,
    securities: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per security with its latest close and change, recent volume and news."""
    changes = moves.select(
        "security_key",
        "latest_date",
        "close_price",
        price_return("close_price", "previous_close").alias("price_change"),
    )
    volumes = (
        deduplicate_daily_bars(
            filter_valid_prices(prices).filter(in_trailing_window(as_of, PRICE_DAYS))
        )
        .groupBy("security_key")
        .agg(avg("volume").alias("avg_volume"))
    )
    newest_first = struct((-col("date_key")).alias("age"), "url", "title")
    news_summary = (
        with_full_date(news)
        .filter(in_trailing_window(as_of, NEWS_DAYS))
        .groupBy("security_key")
        .agg(
            count_distinct("url").alias("news_count"),
            F.min(newest_first)["title"].alias("headline"),
        )
    )
    overview = securities.select("security_key", "symbol", "company_name")
    for metrics_df in (changes, volumes, news_summary):
        overview = overview.join(metrics_df, "security_key", "left")
    return overview.fillna({"news_count": 0}).drop("security_key")
