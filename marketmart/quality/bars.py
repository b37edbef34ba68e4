"""Anomaly and gap detection for stored price bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    row_number,
    struct,
    when,
)

from marketmart.analytics.returns import with_returns
from marketmart.model.star import security_history_window


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Comparisons with null are not violations."""
    open_price = col("open_price")
    high = col("high_price")
    low = col("low_price")
    close = col("close_price")
    prev_close = col("previous_close")
    volume = col("volume")
    rules = {
        "missing_measure": open_price.isNull()
        | high.isNull()
        | low.isNull()
        | volume.isNull(),
        "not_positive": least(open_price, high, low) <= 0,
        "negative_volume": volume < 0,
        "high_below_low": high < low,
        "outside_range": (greatest(open_price, close) > high)
        | (least(open_price, close) < low),
        "jump": (close >= prev_close * 2) | (close * 2 <= prev_close),
    }
    violated_rules = array(
        *(when(condition, rule) for rule, condition in rules.items())
    )
    return (
        with_returns(bars)
        .select(
            "symbol", "full_date", explode(violated_rules).alias("rule"), "close_price"
        )
        .dropna(subset="rule")
    )


def get_trading_days(bars: DataFrame) -> DataFrame:
    """Return the distinct bar dates with their sequence number and adjacent trading days.

    The windows are unpartitioned, but their input is bounded by the size of the calendar.
    """
    date_window = Window.orderBy("full_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bars.select("full_date")
        .distinct()
        .select(
            "full_date",
            row_number().over(date_window).alias("day_number"),
            lag("full_date").over(date_window).alias("day_before"),
            lead("full_date").over(date_window).alias("day_after"),
            F.max("full_date").over(full_window).alias("last_day"),
            count("*").over(full_window).alias("day_count"),
        )
    )


def price_gaps(bars: DataFrame) -> DataFrame:
    """Return each range of missing trading days after a security's first bar.

    Gaps are detected from the day numbers of consecutive bars, which avoids a cross join of
    securities and days.
    """
    numbered_bars = bars.join(broadcast(get_trading_days(bars)), "full_date")
    next_bar = lead(struct("day_number", "day_before")).over(security_history_window())
    next_day_number = coalesce("following.day_number", col("day_count") + 1)
    return (
        numbered_bars.withColumn("following", next_bar)
        .select(
            "symbol",
            col("day_after").alias("first_missing"),
            coalesce("following.day_before", "last_day").alias("last_missing"),
            (next_day_number - col("day_number") - 1).cast("int").alias("missing_days"),
            col("following").isNull().alias("still_open"),
        )
        .filter(col("missing_days") > 0)
    )
