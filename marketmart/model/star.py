"""Facts joined to their dimensions: the bars, articles and observations used by reports.

Dates are computed from the date key, so the date dimension is never joined. The other dimensions
grow with the data and have no broadcast hint; Spark broadcasts them while they are small enough.
"""

from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, dense_rank, desc, expr, lead, lit

from marketmart import schema
from marketmart.functions.dates import (
    date_from_key,
    date_key_in_calendar,
    trailing_date_keys,
)
from marketmart.model.dimensions import UNKNOWN
from marketmart.operators.incremental import (
    lookback_start_key,
    read_recent_with_fallback,
)
from marketmart.operators.joins import lookup_join
from marketmart.sources.exports import TableSource, open_tables
from marketmart.sources.warehouse import Version

# Metadata key for the price fact table's stamp at the last refresh of `LATEST_BARS`.
LATEST_BARS_MARK = "newest_bars_cover"

# An active security has at least two bars in this many days, even with holidays and short outages.
_TRADING_DAYS = 14


def with_full_date(facts_df: DataFrame) -> DataFrame:
    """Add `full_date` from `date_key`, dropping facts whose key is not a valid calendar date."""
    full_date, is_calendar_day = _date_columns()
    return facts_df.withColumn("full_date", full_date).filter(is_calendar_day)


@cache
def _date_columns() -> tuple[Column, Column]:
    """Build the date expression and its validity check. Cached, as most queries need them."""
    return (
        date_from_key(col("date_key")),
        date_key_in_calendar() & col("full_date").isNotNull(),
    )


def filter_valid_prices(prices_df: DataFrame) -> DataFrame:
    """Return price facts with a valid date and a positive close, adding `full_date`."""
    return with_full_date(prices_df).filter(col("close_price") > 0)


def security_history_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by date, then id."""
    return Window.partitionBy("security_key").orderBy("date_key", "id")


def deduplicate_daily_bars(bars_df: DataFrame) -> DataFrame:
    """Keep the bar with the highest id for each security and day.

    Loads never duplicate a day, but imported facts may. All analyses apply this same rule.
    """
    next_date_key = lead("date_key").over(security_history_window())
    is_last = ~next_date_key.eqNullSafe(col("date_key"))
    return bars_df.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")


def get_latest_two_days(prices_df: DataFrame) -> DataFrame:
    """Return valid prices for each security's latest two days, ranked by `age` (1 or 2)."""
    day_rank = dense_rank().over(
        Window.partitionBy("security_key").orderBy(desc("date_key"))
    )
    return (
        filter_valid_prices(prices_df)
        .withColumn("age", day_rank)
        .filter(col("age") <= 2)
    )


def with_security(df: DataFrame, securities_df: DataFrame) -> DataFrame:
    """Join the security dimension on `security_key`, dropping unmatched rows.

    Use this when the row count per security is bounded. Per-security windows reuse its shuffle.
    """
    return df.join(securities_df.drop("created_at"), "security_key")


def with_indicator(df: DataFrame, indicators_df: DataFrame) -> DataFrame:
    """Join the indicator dimension on `indicator_key`, dropping unmatched rows."""
    return df.join(indicators_df, "indicator_key")


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in a sector or industry column with 'Unknown'."""
    return coalesce(col(col_name), lit(UNKNOWN)).alias(col_name)


class Star:
    """The star schema of a warehouse version or export, with facts optionally limited to `days`."""

    def __init__(self, tables: TableSource, days: range | None = None):
        self.tables, self.days = tables, days

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Star":
        """Open the root of a warehouse or an export."""
        return cls(open_tables(spark, location))

    def trailing(self, as_of: date, days: int) -> "Star":
        """Return a view with facts limited to a trailing window. Older files are pruned."""
        return Star(self.tables, trailing_date_keys(as_of, days))

    @property
    def securities(self) -> DataFrame:
        return self.tables.read(schema.DIM_SECURITY)

    @property
    def indicators(self) -> DataFrame:
        return self.tables.read(schema.DIM_INDICATOR)

    @property
    def prices(self) -> DataFrame:
        return self.tables.read(schema.FACT_PRICES, self.days)

    @property
    def news(self) -> DataFrame:
        return self.tables.read(schema.FACT_NEWS, self.days)

    @property
    def economics(self) -> DataFrame:
        return self.tables.read(schema.FACT_ECONOMICS, self.days)

    def newest_prices(self, as_of: date) -> DataFrame:
        """Return price facts that include each security's latest two days, however old.

        If the `LATEST_BARS` table is up to date, it is used and no history is scanned. Otherwise
        the read starts two weeks before `as_of`, falling back to older bars only for securities
        with fewer than two days of valid prices since then.
        """
        refresh_stamp = isinstance(self.tables, Version) and self.tables.marks.get(
            LATEST_BARS_MARK
        )
        if refresh_stamp and refresh_stamp == self.tables.stamp(schema.FACT_PRICES):
            return self.tables.read(schema.LATEST_BARS)

        def find_fallback_keys(recent_df: DataFrame) -> DataFrame:
            all_keys_df = self.securities.selectExpr("security_key", "NULL")
            dates_df = (
                filter_valid_prices(recent_df)
                .select("security_key", "date_key")
                .union(all_keys_df)
            )
            has_too_few_days = expr("min(date_key) <=> max(date_key) AS is_short")
            return (
                dates_df.groupBy("security_key")
                .agg(has_too_few_days)
                .filter("is_short")
            )

        reader = partial(self.tables.read, schema.FACT_PRICES)
        cutoff_key = trailing_date_keys(as_of, _TRADING_DAYS).start
        return read_recent_with_fallback(
            reader, cutoff_key, "security_key", find_fallback_keys
        )

    def recent_economics(self, as_of: date, days: int) -> DataFrame:
        """Return economic facts that include a trailing window and each observation's predecessor.

        Older history is used only for series with no observation in the months before the window.
        """
        start_key = trailing_date_keys(as_of, days).start

        def find_fallback_keys(recent_df: DataFrame) -> DataFrame:
            has_no_baseline = expr(f"min(date_key) >= {start_key} AS is_baseless")
            return (
                with_full_date(recent_df)
                .groupBy("indicator_key")
                .agg(has_no_baseline)
                .filter("is_baseless")
            )

        reader = partial(self.tables.read, schema.FACT_ECONOMICS)
        return read_recent_with_fallback(
            reader, lookback_start_key(start_key), "indicator_key", find_fallback_keys
        )

    @property
    def bars(self) -> DataFrame:
        """Valid price facts with their date and security, deduplicated per security and day."""
        return deduplicate_daily_bars(
            with_security(filter_valid_prices(self.prices), self.securities)
        )

    @property
    def articles(self) -> DataFrame:
        """News facts with their date and security. The join key may be heavily skewed."""
        return lookup_join(
            with_full_date(self.news),
            self.securities.drop("created_at"),
            ["security_key"],
        )

    @property
    def observations(self) -> DataFrame:
        """Economic facts with a non-null value, with their date and indicator."""
        non_null_df = self.economics.filter(col("value").isNotNull())
        return with_indicator(with_full_date(non_null_df), self.indicators)
