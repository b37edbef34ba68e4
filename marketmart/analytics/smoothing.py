"""Recursive trend indicators: exponential moving averages (EMA), MACD signal line and RSI.

Each value depends on the previous result, which window functions cannot express. Bars are sorted
by security within each partition and smoothed one Arrow batch at a time. Only the last row is
carried between batches, so memory use is independent of history length.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    first,
    lag,
    try_divide,
    unix_date,
)

from marketmart.model.star import security_history_window
from marketmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Smoothing factors: the weight of the latest value in each EMA.
FAST_EMA_ALPHA = 2 / 13
SLOW_EMA_ALPHA = 2 / 27
SIGNAL_EMA_ALPHA = 0.2
RSI_ALPHA = 1 / 14

_RESULT_SCHEMA = {
    "symbol": "string",
    "day": "int",
    "start": "double",
    "ema_12": "double",
    "ema_26": "double",
    "signal_line": "double",
    "gain": "double",
    "loss": "double",
}


def exponential_trend_signals(bars: DataFrame) -> DataFrame:
    """Compute `ema_12`, `ema_26`, `signal_line` and `rsi` from each security's history to date.

    `rsi` is null until the close first changes.
    """
    close = col("close_price")
    gain = col("gain")
    window = security_history_window()
    # Smooth the offset from the first close rather than the price itself, so that subtracting the
    # two EMAs does not lose precision at high prices.
    first_close = col("start")
    return (
        bars.repartition("security_key")
        .withColumn("move", (close - lag(close).over(window)).cast("double"))
        .withColumn("start", first(close).over(window))
        .sortWithinPartitions("security_key", "date_key", "id")
        .select(
            "security_key",
            "symbol",
            unix_date("full_date").alias("day"),
            first_close.cast("double"),
            (close - first_close).cast("double").alias("close"),
            "move",
        )
        .mapInPandas(_smooth_batches, ", ".join(map(" ".join, _RESULT_SCHEMA.items())))
        .select(
            "symbol",
            date_from_unix_date("day").alias("full_date"),
            (first_close + col("ema_12")).alias("ema_12"),
            (first_close + col("ema_26")).alias("ema_26"),
            "signal_line",
            (try_divide(gain, gain + col("loss")) * 100).alias("rsi"),
        )
    )


def _smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    prev_row = None
    for bars in batches:
        _add_ema_column(bars, "ema_12", bars["close"], FAST_EMA_ALPHA, prev_row)
        _add_ema_column(bars, "ema_26", bars["close"], SLOW_EMA_ALPHA, prev_row)
        _add_ema_column(
            bars,
            "signal_line",
            bars["ema_12"] - bars["ema_26"],
            SIGNAL_EMA_ALPHA,
            prev_row,
        )
        _add_ema_column(bars, "gain", bars["move"].clip(lower=0), RSI_ALPHA, prev_row)
        _add_ema_column(
            bars, "loss", (-bars["move"]).clip(lower=0), RSI_ALPHA, prev_row
        )
        prev_row = bars.tail(1)
        yield bars[list(_RESULT_SCHEMA)]


def _add_ema_column(
    bars: pd.DataFrame,
    col_name: str,
    values: pd.Series,
    alpha: float,
    prev_row: pd.DataFrame | None,
) -> None:
    """Set column `col_name` in place to the per-security EMA of `values`.

    An EMA is seeded with its first value, so prepending the previous batch's last result
    continues it across batches.
    """
    keys = bars["security_key"]
    if prev_row is not None:
        values = pd.concat([prev_row[col_name], values], ignore_index=True)
        keys = pd.concat([prev_row["security_key"], keys], ignore_index=True)
    smoothed = values.groupby(keys, sort=False).ewm(alpha=alpha, adjust=False).mean()
    bars[col_name] = smoothed.to_numpy()[len(values) - len(bars) :]
