"""Named queries over cleaned staging rows. `location` is a warehouse root or an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from marketmart.model.cleaning import get_loadable_rows
from marketmart.model.feeds import ECON, NEWS, PRICES, Feed
from marketmart.sources.exports import open_tables


def _clean_feed(
    spark: SparkSession, location: str, feed: Feed, *text_cols: str
) -> DataFrame:
    loadable_df = get_loadable_rows(
        open_tables(spark, location).read(feed.staging), feed
    )
    raw_cols = (f"staged.{name}" for name in text_cols)
    return loadable_df.select(
        "id", "batch_id", feed.code, "full_date", *feed.measures, *raw_cols
    )


def clean_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return loadable staged bars, typed and rounded, including duplicates."""
    return _clean_feed(spark, location, PRICES)


def clean_news(spark: SparkSession, location: str) -> DataFrame:
    """Return staged articles within the calendar range, with their date, including duplicates."""
    return _clean_feed(
        spark, location, NEWS, "title", "description", "url", "source_name"
    )


def clean_observations(spark: SparkSession, location: str) -> DataFrame:
    """Return loadable staged observations, typed and rounded, including duplicates."""
    return _clean_feed(spark, location, ECON)


def waiting_news(spark: SparkSession, location: str) -> DataFrame:
    """Summarise, per symbol, the staged news that cannot load because the symbol has no prices."""
    tables = open_tables(spark, location)
    pending_df = (
        get_loadable_rows(tables.read(NEWS.staging), NEWS)
        .groupBy(col(NEWS.code).alias("symbol"))
        .agg(
            count("*").alias("hit_count"),
            count_distinct("staged.url").alias("url_count"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("full_date").alias("newest_date"),
        )
    )
    for symbol_table in (PRICES.dimension, PRICES.staging):
        pending_df = pending_df.join(
            tables.read(symbol_table).select("symbol").distinct(), "symbol", "left_anti"
        )
    return pending_df
