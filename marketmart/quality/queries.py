"""Named data quality queries. `location` is the root of a warehouse or an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmart.model.feeds import ECON, NEWS, PRICES, Feed
from marketmart.model.star import Star
from marketmart.operators.frames import union_all
from marketmart.quality import accounts, bars, constraints, reconciliation, series
from marketmart.schema import FACT_TABLES, IMPORTED_TABLES, STAGING_TABLES
from marketmart.settings import DEFAULT_AS_OF
from marketmart.sources.exports import open_tables


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count not-null, key and foreign key violations in staging and the star schema."""
    source = open_tables(spark, location)
    return union_all(
        constraints.violations(source.read(table), table, source)
        for table in IMPORTED_TABLES
    )


def check_bar_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return stored bars that are incomplete, inconsistent or suggest an unadjusted split."""
    return bars.find_bar_violations(Star.at(spark, location).bars)


def find_price_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return the ranges of trading days missing from each security's history."""
    return bars.price_gaps(Star.at(spark, location).bars)


def reconcile_price_load(spark: SparkSession, location: str) -> DataFrame:
    """Count each batch's staged price rows by outcome: loaded, duplicate, filtered or rejected."""
    return _reconcile(spark, location, PRICES).withColumnRenamed("members", "symbols")


def reconcile_indicator_load(spark: SparkSession, location: str) -> DataFrame:
    """Count each batch's staged observations by outcome: loaded, duplicate or excluded."""
    return _reconcile(spark, location, ECON).withColumnRenamed("members", "series")


def _reconcile(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    source = open_tables(spark, location)
    staged, facts, dimension = map(
        source.read, (feed.staging, feed.fact, feed.dimension)
    )
    return reconciliation.reconcile_daily_rows(staged, facts, dimension, feed)


def reconcile_news_load(spark: SparkSession, location: str) -> DataFrame:
    """Count each batch's staged articles by outcome: loaded, duplicate, pending or excluded."""
    source = open_tables(spark, location)
    symbols = union_all(
        source.read(table).select("symbol")
        for table in (PRICES.dimension, PRICES.staging)
    )
    return reconciliation.reconcile_news(
        source.read(NEWS.staging), source.read(NEWS.fact), symbols
    )


def check_series_cadence(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each economic series' measured and stored frequency, and whether it is overdue."""
    return series.series_cadence(Star.at(spark, location).observations, as_of)


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each staging and fact table."""
    return accounts.table_counts(
        open_tables(spark, location), (*STAGING_TABLES, *FACT_TABLES)
    )


def fact_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return control totals per fact table and dimension member, for comparing two warehouses."""
    return accounts.fact_totals(open_tables(spark, location))
