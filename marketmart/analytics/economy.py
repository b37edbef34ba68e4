"""Resample economic series to common frequencies and join them to prices.

A series has at most one observation per calendar day, which bounds the window partition sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from marketmart.analytics.returns import compute_valid_returns
from marketmart.functions.dates import month_start
from marketmart.functions.numbers import correlation
from marketmart.model.star import coalesce_unknown
from marketmart.operators.joins import asof_join
from marketmart.runtime import materialize_as_parquet
from marketmart.settings import CALENDAR_END

LENDING_RATE = "BASERATE"


def get_daily_as_of_observations(
    observations_df: DataFrame, series_id: str
) -> DataFrame:
    """Return the series' latest-dated observation available as of each calendar day.

    An observation becomes available on the later of its observation date and its load date.
    """
    known_from = greatest("full_date", to_date("created_at"))
    latest_observation = F.max(struct("full_date", "id", "value"))
    # The unpartitioned window is safe because grouping leaves at most one row per calendar day.
    date_window = Window.orderBy("known_from")
    valid_until = coalesce(
        date_sub(lead("known_from").over(date_window), 1), lit(CALENDAR_END)
    )
    return (
        observations_df.filter(
            (col("series_id") == series_id) & (known_from <= CALENDAR_END)
        )
        .groupBy(known_from.alias("known_from"))
        .agg(latest_observation.alias("latest"))
        .select(
            "known_from",
            valid_until.alias("until"),
            F.max("latest").over(date_window).alias("latest"),
        )
        .select(
            explode(sequence("known_from", "until")).alias("full_date"),
            col("latest.full_date").alias("macro_date"),
            col("latest.value").alias("macro_value"),
        )
    )


def prices_with_macro(
    bars_df: DataFrame, observations_df: DataFrame, series_id: str = LENDING_RATE
) -> DataFrame:
    """Join each bar to the series' point-in-time value, avoiding look-ahead bias.

    The lookup has at most one row per calendar day, so it is broadcast to avoid shuffling the bars.
    """
    lookup_df = broadcast(get_daily_as_of_observations(observations_df, series_id))
    return bars_df.join(lookup_df, "full_date", "left").select(
        "symbol", "full_date", "close_price", "macro_date", "macro_value"
    )


def compute_year_over_year(observations_df: DataFrame) -> DataFrame:
    """Compare each observation with the value as of a year earlier, for any series frequency."""
    current_df = observations_df.select(
        "indicator_key",
        "series_id",
        "full_date",
        "value",
        add_months("full_date", -12).alias("day"),
    )
    base_df = observations_df.select(
        "indicator_key",
        col("full_date").alias("day"),
        col("full_date").alias("base_date"),
        col("value").alias("base_value"),
    )
    base_value = col("base_value")
    change_pct = try_divide(
        ((col("value") - base_value) * 100).cast("double"), base_value.cast("double")
    )
    return asof_join(current_df, base_df, "indicator_key", "day").select(
        "series_id",
        "full_date",
        "value",
        "base_date",
        "base_value",
        (change_pct + 0.0).alias("yoy_percent"),
    )


def aggregate_monthly_observations(observations_df: DataFrame) -> DataFrame:
    """Return the count, mean and last observation for each series and non-empty month."""
    return observations_df.groupBy(
        "indicator_key", "series_id", month_start("full_date").alias("month_start")
    ).agg(
        count("*").alias("observation_count"),
        (F.sum("value").cast("double") / count("*")).alias("mean_value"),
        F.max("full_date").alias("end_date"),
        max_by("value", struct("date_key", "id")).alias("end_value"),
    )


def _adjacent_month_value(offset: int, column: str) -> Column:
    """Return `column` from the series' next (1) or previous (-1) month with observations."""
    return lead(column, offset).over(
        Window.partitionBy("indicator_key").orderBy("month_start")
    )


def build_monthly_panel(observations_df: DataFrame) -> DataFrame:
    """Resample every series to monthly frequency, forward-filling the last value over gaps."""
    months_covered = months_between(
        _adjacent_month_value(1, "month_start"), "month_start"
    ).cast("int")
    is_observed = col("age") == 0
    return (
        aggregate_monthly_observations(observations_df)
        .withColumn("months_covered", coalesce(months_covered, lit(1)))
        .withColumn("age", explode(sequence(lit(0), col("months_covered") - 1)))
        .select(
            "series_id",
            add_months("month_start", col("age")).alias("month_start"),
            when(is_observed, col("observation_count"))
            .otherwise(0)
            .alias("observation_count"),
            when(is_observed, col("mean_value")).alias("mean_value"),
            "end_date",
            "end_value",
        )
    )


def macro_sensitivity(
    bars_df: DataFrame, observations_df: DataFrame, min_months: int = 6
) -> DataFrame:
    """Correlate each sector's monthly mean return with each series' month-over-month change.

    Both sides are aggregated by month before the join, so bars are never joined to series. The
    sector side is materialized first so that Spark can broadcast it based on its actual size
    instead of shuffling the series on a low-cardinality month key.
    """
    sector_returns_df = materialize_as_parquet(
        compute_valid_returns(bars_df)
        .groupBy(
            coalesce_unknown("sector"), month_start("full_date").alias("month_start")
        )
        .agg(avg("return_percent").alias("mean_return"))
    )
    is_consecutive = add_months(_adjacent_month_value(-1, "month_start"), 1) == col(
        "month_start"
    )
    monthly_change = when(
        is_consecutive, col("end_value") - _adjacent_month_value(-1, "end_value")
    ).cast("double")
    return (
        aggregate_monthly_observations(observations_df)
        .withColumn("move", monthly_change)
        .dropna(subset="move")
        .join(sector_returns_df, "month_start")
        .groupBy("sector", "indicator_key", "series_id")
        .agg(
            count("*").alias("month_count"),
            correlation(col("mean_return"), col("move")).alias("correlation"),
        )
        .filter(col("month_count") >= min_months)
        .drop("indicator_key")
    )
