"""Adjust closing prices for splits and dividends so returns are comparable over time.

A corporate action has a `security_key`, a `date_key` (the ex-date), a `split_ratio` (new shares per
old share), a cash `dividend` per old share, and an `inferred` flag set if it was derived from
prices.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    desc,
    exp,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    product,
    when,
)

from marketmart.functions.dates import on_or_before
from marketmart.model.star import (
    with_full_date,
    deduplicate_daily_bars,
    filter_valid_prices,
    security_history_window,
)
from marketmart.operators.joins import asof_join
from marketmart.operators.ranking import last_per_key
from marketmart.schema import PRICE_TYPE

# Relative tolerance between an opening gap and a split ratio: when volume is unknown, and when it
# is known and shows no spike. The surrounding closes may deviate more, as trading moves the price.
_GAP_TOLERANCE = 0.015
_LOW_VOLUME_GAP_TOLERANCE = 0.035
_CLOSE_TOLERANCE = 0.15
# Volume at this multiple of both the preceding and following averages indicates news, not a split.
_VOLUME_SPIKE_RATIO = 3.5
_VOLUME_BARS = 10
_HALF_TICK = 0.005


def get_latest_actions(reported_actions: DataFrame, as_of: date) -> DataFrame:
    """Return the reported action with the highest `id` per security and date, up to `as_of`.

    A later report therefore supersedes an earlier one, and a report with no values cancels it.
    """
    effective = with_full_date(reported_actions).filter(on_or_before(as_of))
    latest = last_per_key(effective, ["security_key", "date_key"], col("id"))
    value_cols = (col(name).cast("double") for name in ("split_ratio", "dividend"))
    return latest.select(
        "security_key", "date_key", *value_cols, lit(False).alias("inferred")
    )


def infer_splits(prices: DataFrame, known_actions: DataFrame) -> DataFrame:
    """Infer splits from price gaps between bars that have no split in `known_actions`.

    A candidate is an opening gap of about 3:2, 5:2 or N:1 for any integer N, forward or reverse,
    regardless of the time between the bars. The same day's close and the next close must confirm
    it, which excludes transient spikes. The gap must also be too large to be explained by rounding
    to cents and must not coincide with a volume spike, which indicates a crash. Dividends have no
    comparable price signature and are never inferred.
    """
    window = security_history_window()
    close = col("close_price").cast("double")
    log_volume = when(col("volume") > 0, log("volume"))
    baseline_log_volume = greatest(
        avg(log_volume).over(window.rowsBetween(-_VOLUME_BARS, -1)),
        avg(log_volume).over(window.rowsBetween(1, _VOLUME_BARS)),
    )
    bars = deduplicate_daily_bars(filter_valid_prices(prices)).select(
        "security_key",
        "date_key",
        lag("date_key").over(window).alias("previous_key"),
        coalesce(lag(close, 2).over(window), lag(close).over(window)).alias("earlier"),
        lag(close).over(window).alias("previous"),
        when(col("open_price") > 0, col("open_price"))
        .otherwise(close)
        .alias("opening"),
        close.alias("close"),
        lead(close).over(window).alias("next"),
        exp(log_volume - baseline_log_volume).alias("surge"),
    )

    def log_ratio_error(before_col: str, after_col: str) -> Column:
        return F.abs(log(col(before_col) / col(after_col) / col("split_ratio")))

    lower_price = least("previous", "opening")
    gap_ratio = greatest("previous", "opening") / lower_price
    rounded_ratio = when(gap_ratio < 3, F.round(2 * gap_ratio) / 2).otherwise(
        F.round(gap_ratio)
    )
    split_ratio = when(col("previous") > col("opening"), rounded_ratio).otherwise(
        1 / rounded_ratio
    )
    is_normal_volume = col("surge") < _VOLUME_SPIKE_RATIO
    tolerance = when(is_normal_volume.isNull(), _GAP_TOLERANCE).when(
        is_normal_volume, _LOW_VOLUME_GAP_TOLERANCE
    )
    candidate_splits = (
        bars.filter((rounded_ratio > 1) & (_HALF_TICK / lower_price < tolerance))
        .withColumn("split_ratio", split_ratio)
        .filter(log_ratio_error("previous", "opening") <= tolerance)
        .filter(log_ratio_error("previous", "close") <= _CLOSE_TOLERANCE)
        .filter(log_ratio_error("earlier", "next") <= 2 * _CLOSE_TOLERANCE)
        .select("security_key", "date_key", "previous_key", "split_ratio")
    )
    known_splits = known_actions.filter("split_ratio > 0 AND split_ratio != 1").select(
        "security_key", "date_key", col("date_key").alias("settled_key")
    )
    return (
        asof_join(candidate_splits, known_splits, "security_key", "date_key")
        .filter("settled_key IS NULL OR settled_key <= previous_key")
        .withColumns({"dividend": lit(None).cast("double"), "inferred": lit(True)})
        .select(known_actions.columns)
    )


def with_adjustment_factors(
    df: DataFrame, prices: DataFrame, actions: DataFrame
) -> DataFrame:
    """Add each row's cumulative adjustment `factor` and whether any part of it was `inferred`.

    The factor is a product over the security's later actions: 1 / ratio for a split and
    1 - dividend / previous close for a dividend. Non-positive ratios are ignored, as are dividends
    that are not strictly between zero and the previous close.
    """
    key_cols = ["security_key", "date_key"]
    close = col("close_price")
    split_ratio = col("split_ratio")
    bars = filter_valid_prices(prices).select(*key_cols, "id", close)
    # Actions have a null id, so they sort before the bar for the same date.
    asc_window = Window.partitionBy("security_key").orderBy(
        "date_key", asc_nulls_first("id")
    )
    previous_close = expr("lag(close_price) IGNORE NULLS").over(asc_window)
    dividend_yield = col("dividend") / col("before")
    dividend_factor = when(
        (dividend_yield > 0) & (dividend_yield < 1), 1 - dividend_yield
    ).otherwise(1.0)
    desc_window = Window.partitionBy("security_key").orderBy(desc("date_key"))
    factors = (
        actions.unionByName(bars, allowMissingColumns=True)
        .withColumn("before", previous_close)
        .filter(close.isNull())
        .withColumn(
            "step", dividend_factor / when(split_ratio > 0, split_ratio).otherwise(1.0)
        )
        .select(
            *key_cols,
            product("step").over(desc_window).alias("factor"),
            F.max("inferred").over(desc_window).alias("inferred"),
        )
        # An action applies only to rows strictly before its ex-date.
        .withColumn("date_key", col("date_key") - 1)
    )
    return asof_join(df, factors, *key_cols, forward=True).fillna(
        {"factor": 1.0, "inferred": False}
    )


def compute_adjusted_closes(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the adjusted close for each price fact.

    Returns:
        `id`, `date_key`, `factor`, `inferred`, `adjusted_close` (null if it overflows the column
        type) and `differs` (whether it differs from the stored value).
    """
    stored_prices = prices.select(
        "security_key", "date_key", "id", "close_price", "adjusted_close"
    )
    # Round before casting so floating-point error in the factor does not affect rounding ties.
    adjusted_close = F.round(col("close_price") * col("factor"), 6).try_cast(PRICE_TYPE)
    return with_adjustment_factors(stored_prices, prices, actions).select(
        "id",
        "date_key",
        "factor",
        "inferred",
        adjusted_close.alias("adjusted_close"),
        (~adjusted_close.eqNullSafe(col("adjusted_close"))).alias("differs"),
    )
