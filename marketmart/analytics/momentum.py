"""Momentum backtest that measures whether recent top performers continue to outperform."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    month,
    product,
    struct,
    try_divide,
    year,
)

from marketmart.functions.dates import month_start
from marketmart.model.adjustments import with_adjustment_factors
from marketmart.operators.ranking import number_ascending
from marketmart.runtime import Totals, materialize_as_parquet

_SIGNAL_DECIMALS = 9


def backtest_momentum(
    bars_df: DataFrame,
    actions_df: DataFrame,
    *,
    num_portfolios: int = 5,
    lookback_months: int = 3,
) -> DataFrame:
    """Rank securities into portfolios by trailing return each month and track their performance.

    Prices are month-end closes, adjusted for the corporate actions in `actions_df`. A security is
    held in a month if it has a price in the previous month and `lookback_months` before that. The
    ratio of the two is its signal. Portfolio 1 holds the lowest signals, with ties broken by
    security key. A holding with no bar in the month returns 0. Selection only uses data up to the
    previous month, so there is no look-ahead bias.

    Returns:
        One row per `month_start` and `portfolio`, with `members`, their `mean_return` in percent,
        and `portfolio_value`, compounded from 100.
    """
    month_ends_df = bars_df.groupBy(
        "security_key", month_start("full_date").alias("month_start")
    ).agg(
        F.max("date_key").alias("date_key"),
        max_by("close_price", struct("date_key", "id")).alias("close"),
    )
    adjusted_close = col("level")
    metrics = Totals(last=F.max("month_start"))
    adjusted_closes_df = materialize_as_parquet(
        with_adjustment_factors(month_ends_df, bars_df, actions_df).select(
            "security_key", "month_start", (col("close") * col("factor")).alias("level")
        ),
        metrics,
    )
    month_index = year("month_start") * 12 + month("month_start")
    history_window = Window.partitionBy("security_key").orderBy(month_index)

    def get_close_at(month_offset: int) -> Column:
        return F.max(adjusted_close).over(
            history_window.rangeBetween(month_offset, month_offset)
        )

    last_month = lit(metrics["last"]).cast("date")
    holdings_df = materialize_as_parquet(
        adjusted_closes_df.select(
            "security_key",
            add_months("month_start", 1).alias("held_in"),
            F.round(
                try_divide(adjusted_close, get_close_at(-lookback_months)),
                _SIGNAL_DECIMALS,
            ).alias("signal"),
            coalesce(
                100 * try_divide(get_close_at(1) - adjusted_close, adjusted_close),
                lit(0.0),
            ).alias("earned"),
        ).filter(col("signal").isNotNull() & (col("held_in") <= last_month))
    )
    holding_counts_df = holdings_df.groupBy("held_in").agg(count("*").alias("held"))
    portfolio = expr(f"int(1 + {int(num_portfolios)} * place DIV held)").alias(
        "portfolio"
    )
    # The calendar has 132 months, which bounds `holding_counts_df` and each window partition.
    cumulative_window = Window.partitionBy("portfolio").orderBy("month_start")
    return (
        number_ascending(holdings_df, ["held_in"], "signal", "security_key", "place")
        .join(broadcast(holding_counts_df), "held_in")
        .groupBy(col("held_in").alias("month_start"), portfolio)
        .agg(count("*").alias("members"), avg("earned").alias("mean_return"))
        .withColumn(
            "portfolio_value",
            100 * product(1 + col("mean_return") / 100).over(cumulative_window),
        )
    )
