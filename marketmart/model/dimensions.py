"""Build new rows for the calendar, security and indicator dimensions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, min_by, struct, when

from marketmart.functions.dates import calendar_attributes
from marketmart.functions.text import map_codes, strip_share_class

# Company names for known symbols. All of them are assigned the same sector and industry.
COMPANY_NAMES = {
    "AAPL": "Apple Inc.",
    "MSFT": "Microsoft Corporation",
    "GOOGL": "Alphabet Inc.",
    "TSLA": "Tesla, Inc.",
    "QORVEX": "Qorvex Labs",
}
KNOWN_SECTOR = "Technology"
KNOWN_INDUSTRY = "Software"
UNKNOWN = "Unknown"

# Units and frequencies of well-known series, with defaults for all others.
SERIES_UNITS = {
    "GDP": "Billions of Dollars",
    "UNRATE": "Percent",
    "CPIAUCSL": "Index 1982-1984=100",
    "FEDFUNDS": "Percent",
    "TOTALOUT": "Billions of Dollars",
    "IDLERATE": "Percent",
}
SERIES_FREQUENCIES = {"GDP": "Quarterly", "TOTALOUT": "Quarterly"}
DEFAULT_UNITS = "Units"
DEFAULT_FREQUENCY = "Monthly"


def build_missing_dates(
    calendar: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build the missing calendar dimension rows from `start_date` to `end_date`, inclusive."""
    offsets = calendar.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    return (
        offsets.select(
            date_add(lit(start_date), col("id").cast("int")).alias("full_date")
        )
        .join(calendar, "full_date", "left_anti")
        .withColumns(calendar_attributes(col("full_date")))
    )


def new_securities(staged_prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Return staged symbols not yet in the dimension, with default attributes and no surrogate key.

    A symbol is included even if none of its rows are loadable.
    """
    symbol = col("symbol")
    is_known = symbol.isin(*COMPANY_NAMES)
    return (
        staged_prices.select("symbol")
        .distinct()
        .join(securities, "symbol", "left_anti")
        .select(
            "symbol",
            map_codes(symbol, COMPANY_NAMES, strip_share_class(symbol)).alias(
                "company_name"
            ),
            when(is_known, KNOWN_SECTOR).otherwise(UNKNOWN).alias("sector"),
            when(is_known, KNOWN_INDUSTRY).otherwise(UNKNOWN).alias("industry"),
            lit(0).cast("bigint").alias("market_cap"),
        )
    )


def new_indicators(staged_observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return staged series not yet in the dimension, with default attributes and no surrogate key.

    The name comes from the series' earliest batch, with ties broken by ascending name, nulls last.
    """
    series_id = col("series_id")
    series_name = col("series_name")
    earliest_name = min_by(
        series_name, struct("batch_id", series_name.isNull(), series_name)
    )
    return (
        staged_observations.groupBy("series_id")
        .agg(earliest_name.alias("indicator_name"))
        .join(indicators, "series_id", "left_anti")
        .select(
            "series_id",
            "indicator_name",
            col("indicator_name").alias("description"),
            map_codes(series_id, SERIES_UNITS, DEFAULT_UNITS).alias("units"),
            map_codes(series_id, SERIES_FREQUENCIES, DEFAULT_FREQUENCY).alias(
                "frequency"
            ),
        )
    )
