"""Cross-sectional market analytics: breadth, sector returns, indexes and calendar effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lag,
    last,
    lit,
    month,
    product,
    quarter,
    try_divide,
    weekday,
    when,
    year,
)

from marketmart.analytics.returns import compute_valid_returns
from marketmart.functions.numbers import price_return
from marketmart.model.star import coalesce_unknown, security_history_window
from marketmart.operators.frames import explode_cases
from marketmart.operators.median import exact_median
from marketmart.runtime import materialize

# Sum returns as decimals so that retracting one leaves no floating-point error.
RETURN_SUM_TYPE = "decimal(38,16)"


def aggregate_daily_breadth(bars_df: DataFrame) -> DataFrame:
    """Count gainers, losers and unchanged bars per date, and sum the gains and losses."""
    return _aggregate_returns(
        compute_valid_returns(bars_df).withColumn("weight", lit(1))
    )


def compute_breadth_deltas(bars_df: DataFrame, is_new: Column) -> DataFrame:
    """Compute the incremental update that new bars make to `aggregate_daily_breadth` output.

    Each new bar adds its own return. If an existing bar follows it, that bar's return is retracted
    and recomputed from the new close. `bars_df` therefore only needs to start one bar before the
    first new bar.
    """
    history_window = security_history_window()
    close = col("close_price")
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    old_base = when(
        ~is_new, last(when(~is_new, close), ignorenulls=True).over(preceding_window)
    )
    affected_df = bars_df.withColumns(
        {
            "new_base": lag(close).over(history_window),
            "old_base": old_base,
            "affected": is_new | lag(is_new).over(history_window),
        }
    ).filter("affected")
    base_by_weight = {1: col("new_base"), -1: col("old_base")}
    signed_df = explode_cases(affected_df, "weight", "base", base_by_weight).dropna(
        subset="base"
    )
    return _aggregate_returns(
        signed_df.withColumn("return_percent", price_return(close, "base"))
    )


def _aggregate_returns(returns_df: DataFrame) -> DataFrame:
    return_pct = col("return_percent")
    weight = col("weight")
    weighted_return = (return_pct * weight).cast(RETURN_SUM_TYPE)

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return returns_df.groupBy("full_date").agg(
        sum_if(return_pct > 0, weight).alias("gainers"),
        sum_if(return_pct < 0, weight).alias("losers"),
        sum_if(return_pct == 0, weight).alias("unchanged"),
        sum_if(return_pct > 0, weighted_return).alias("gain_total"),
        sum_if(return_pct < 0, weighted_return).alias("loss_total"),
    )


def compute_market_breadth(daily_breadth_df: DataFrame) -> DataFrame:
    """Sum breadth aggregates per date, adding average gain, loss and the advance-decline line."""

    def mean_or_zero(total_col: str, count_col: str) -> Column:
        return coalesce(
            try_divide(col(total_col).cast("double"), col(count_col)), lit(0.0)
        )

    sum_exprs = (
        F.sum(name).alias(name)
        for name in daily_breadth_df.columns
        if name != "full_date"
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    advance_decline = F.sum(col("gainers") - col("losers")).over(
        Window.orderBy("full_date")
    )
    return (
        daily_breadth_df.groupBy("full_date")
        .agg(*sum_exprs)
        .withColumns(
            {
                "avg_gain": mean_or_zero("gain_total", "gainers"),
                "avg_loss": mean_or_zero("loss_total", "losers"),
                "advance_decline": advance_decline,
            }
        )
    )


def breadth_history(bars_df: DataFrame) -> DataFrame:
    """Return daily gainer and loser counts, their average returns and the advance-decline line."""
    return compute_market_breadth(aggregate_daily_breadth(bars_df)).drop(
        "gain_total", "loss_total"
    )


def sector_breadth(moves_df: DataFrame) -> DataFrame:
    """Roll up `latest_moves` output to industry, sector and market, including stale prices."""
    return_pct = col("move")
    market_cap = when(col("market_cap") > 0, col("market_cap").cast("double"))
    rollup_level = (
        when(grouping("sector") == 1, "market")
        .when(grouping("industry") == 1, "sector")
        .otherwise("industry")
    )
    return (
        moves_df.dropna(subset="previous_close")
        .select(
            coalesce_unknown("sector"),
            coalesce_unknown("industry"),
            "market_cap",
            price_return("close_price", "previous_close").alias("move"),
        )
        .rollup("sector", "industry")
        .agg(
            rollup_level.alias("level"),
            count("*").alias("securities"),
            count_if(return_pct > 0).alias("gainers"),
            count_if(return_pct < 0).alias("losers"),
            count_if(return_pct == 0).alias("unchanged"),
            avg(return_pct).alias("mean_change"),
            (F.sum(return_pct * market_cap) / F.sum(market_cap)).alias(
                "weighted_change"
            ),
        )
        .fillna("", ["sector", "industry"])
        .select(
            "level",
            "sector",
            "industry",
            "securities",
            "gainers",
            "losers",
            "unchanged",
            "mean_change",
            "weighted_change",
        )
    )


def market_index(bars_df: DataFrame) -> DataFrame:
    """Compute an equal-weighted index (base 100) for each sector and for the whole market."""
    growth_factor = product(1 + col("mean_return") / 100)
    # The grouping set with a null sector is the market index. Each index has one row per day.
    cumulative_window = Window.partitionBy("sector").orderBy("full_date")
    return (
        compute_valid_returns(bars_df)
        .select(coalesce_unknown("sector"), "full_date", "return_percent")
        .groupingSets([["sector", "full_date"], ["full_date"]], "sector", "full_date")
        .agg(count("*").alias("members"), avg("return_percent").alias("mean_return"))
        .withColumn("index_value", growth_factor.over(cumulative_window) * 100)
        .select(
            when(col("sector").isNull(), "market").otherwise("sector").alias("level"),
            "*",
        )
        .fillna("", ["sector"])
    )


def compute_calendar_effects(bars_df: DataFrame) -> DataFrame:
    """Aggregate returns and volume by weekday (Monday = 1), month, quarter and year.

    Median returns are exact.
    """
    full_date = col("full_date")
    return_pct = col("return_percent")
    calendar_attributes = {
        "weekday": weekday(full_date) + 1,
        "month": month(full_date),
        "quarter": quarter(full_date),
        "year": year(full_date),
    }
    # There are at most 34 groups: 7 weekdays, 12 months, 4 quarters and 11 calendar years.
    group_cols = ["attribute", "attribute_value"]
    returns_df = materialize(
        compute_valid_returns(bars_df).select(
            "security_key", full_date, return_pct, "volume"
        )
    )
    exploded_df = explode_cases(returns_df, *group_cols, calendar_attributes)
    summary_df = exploded_df.groupBy(*group_cols).agg(
        count("*").alias("bar_count"),
        count_distinct("security_key").alias("securities"),
        count_if(return_pct > 0).alias("gainers"),
        avg(return_pct).alias("mean_return"),
        avg("volume").alias("avg_volume"),
    )
    return summary_df.join(
        exact_median(exploded_df, group_cols, "return_percent"), group_cols
    ).select(
        *summary_df.columns[:-1], col("median").alias("median_return"), "avg_volume"
    )
