"""Reporting frequency and freshness checks for economic series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    median,
    when,
)

from marketmart.functions.dates import on_or_before

# Maximum median gap, in days, for each frequency.
FREQUENCIES = {"Daily": 4, "Weekly": 10, "Monthly": 45, "Quarterly": 135}

# A value is dated at the start of its period and published during the next one, so a series is
# overdue only after more than this many periods, and never within a week.
_GRACE_PERIODS = 3
_MIN_GRACE_DAYS = 7


def series_cadence(observations: DataFrame, as_of: date) -> DataFrame:
    """Return the measured and stored frequency of series with two or more observations by `as_of`.

    The dimension's `frequency` is only a default. The measured frequency is derived from the
    median gap, which is cheap to compute because a series has at most one observation per day.
    """
    series_window = Window.partitionBy("indicator_key").orderBy("date_key")
    median_gap = col("usual_gap_days")
    frequency_cases = (
        when(median_gap <= max_gap, name) for name, max_gap in FREQUENCIES.items()
    )
    grace_days = greatest(median_gap * _GRACE_PERIODS, lit(_MIN_GRACE_DAYS))
    return (
        observations.filter(on_or_before(as_of))
        .withColumn("gap", datediff("full_date", lag("full_date").over(series_window)))
        .dropna(subset="gap")
        .groupBy("indicator_key", "series_id", "frequency")
        .agg(
            median("gap").alias("usual_gap_days"), F.max("full_date").alias("last_date")
        )
        .select(
            "series_id",
            col("frequency").alias("stored_frequency"),
            coalesce(*frequency_cases, lit("Rarer")).alias("measured_frequency"),
            median_gap,
            "last_date",
            (datediff(lit(as_of), "last_date") > grace_days).alias("is_overdue"),
        )
    )
