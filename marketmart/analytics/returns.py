"""Return calculations and bar-over-bar helpers shared by the other analytics modules.

`Star.bars` has one bar per security and calendar day, so a window partitioned by security holds
at most a few thousand rows, regardless of table size.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    inline,
    lag,
    lit,
    log1p,
    struct,
    unix_date,
    when,
)

from marketmart.functions.dates import on_or_before
from marketmart.functions.numbers import price_return, rounded_percent_change
from marketmart.model.star import security_history_window
from marketmart.operators.ranking import rank_descending, top_per_group
from marketmart.runtime import materialize


def with_returns(bars: DataFrame) -> DataFrame:
    """Add `previous_close` (across date gaps) and `return_percent`; both null on a first bar."""
    return bars.withColumn(
        "previous_close", lag("close_price").over(security_history_window())
    ).withColumn("return_percent", price_return("close_price", "previous_close"))


def compute_valid_returns(bars: DataFrame) -> DataFrame:
    """Add the return columns and drop bars that have no previous close."""
    return with_returns(bars).filter(col("previous_close").isNotNull())


def collect_return_histories(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect `extra_cols` and aligned `days` and `returns` arrays for each security with returns.

    `days` holds days since the Unix epoch. Each occurs once, so the calendar bounds the array size.
    """
    point = struct(unix_date("full_date").alias("day"), "return_percent")
    return (
        compute_valid_returns(bars)
        .groupBy("security_key", *extra_cols)
        .agg(collect_list(point).alias("points"))
        .selectExpr(
            *extra_cols, "points.day AS days", "points.return_percent AS returns"
        )
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's simple return, log return and days since the previous bar."""
    gap_days = datediff("full_date", lag("full_date").over(security_history_window()))
    return with_returns(bars.withColumn("gap_days", gap_days)).select(
        "symbol",
        "full_date",
        "close_price",
        "previous_close",
        "gap_days",
        "return_percent",
        log1p(col("return_percent") / 100).alias("log_return"),
    )


def top_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` gainers and losers per day, ranked by return rounded to four decimals."""
    close = col("close_price")
    prev_close = col("previous_close")
    return_pct = col("return_percent")
    movers = (
        compute_valid_returns(bars)
        .withColumn("return_percent", _rounded_return(close, prev_close))
        .filter(return_pct != 0)
        .withColumn("side", when(return_pct > 0, "gainer").otherwise("loser"))
    )
    return top_per_group(
        movers, ["full_date", "side"], [F.abs(return_pct).desc(), "symbol"], k
    ).select(
        "full_date",
        "side",
        "place",
        "symbol",
        "return_percent",
        "close_price",
        "volume",
    )


def compute_trailing_performance(
    bars: DataFrame, as_of: date, horizons: Sequence[int] = (7, 30, 90, 365)
) -> DataFrame:
    """Compute each security's trailing return and market rank for each horizon (in days).

    Start and end prices come from the latest bar on or before the respective date. All of them
    are found in a single aggregation.
    """

    def latest_bar(cutoff_date: date) -> Column:
        return F.max(
            when(on_or_before(cutoff_date), struct("full_date", "id", "close_price"))
        )

    start_bars = [
        struct(
            lit(days).alias("horizon_days"),
            latest_bar(as_of - timedelta(days)).alias("start"),
        )
        for days in horizons
    ]
    start_close = col("start.close_price")
    end_close = col("end.close_price")
    performance = (
        bars.filter(on_or_before(as_of))
        .groupBy("security_key", "symbol")
        .agg(latest_bar(as_of).alias("end"), array(*start_bars).alias("starts"))
        .select("symbol", "end", inline("starts"))
        .filter(col("start").isNotNull())
        .select(
            "symbol",
            "horizon_days",
            col("start.full_date").alias("start_date"),
            start_close.alias("start_close"),
            end_close.alias("end_close"),
            _rounded_return(end_close, start_close).alias("return_percent"),
        )
    )
    return rank_descending(
        materialize(performance), ["horizon_days"], "return_percent", "market_rank"
    )


def _rounded_return(close: Column, prev_close: Column) -> Column:
    return rounded_percent_change(close, prev_close).cast("decimal(18,4)")
