"""Handling of the duplicate bars and revised observations staged by overlapping runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from marketmart.model.cleaning import fetch_order, get_loadable_rows
from marketmart.model.feeds import ECON, PRICES


def deduplicate_staged_prices(staged_df: DataFrame) -> DataFrame:
    """Deduplicate staged prices on their raw string values, keeping the first row fetched.

    `copies` and `last_batch_id` record the fetch count and latest batch, including earlier
    compactions. No values are parsed, and loading the result adds the same facts as the full table.
    """
    raw_cols = [PRICES.code, PRICES.day, *PRICES.numbers]
    first_fetch = F.min(
        struct("batch_id", "response_id", "item_number", "id", "created_at")
    )
    return (
        staged_df.groupBy(*raw_cols)
        .agg(
            first_fetch.alias("first"),
            F.sum(coalesce("copies", lit(1))).alias("copies"),
            F.max(coalesce("last_batch_id", "batch_id")).alias("last_batch_id"),
        )
        .select(*raw_cols, "first.*", "copies", "last_batch_id")
    )


def vintages(staged_df: DataFrame) -> DataFrame:
    """Return every version of each observation, with the batch range in which it was current.

    A new version starts whenever the value differs from the previous batch, even if it reverts to
    an earlier value. Rows are deduplicated first, so the window holds one row per batch.
    """
    loadable_df = get_loadable_rows(staged_df, ECON)
    batch_values_df = loadable_df.groupBy(
        *ECON.member_day, "full_date", "batch_id"
    ).agg(max_by("value", fetch_order(loadable_df)).alias("value"))
    batch_window = Window.partitionBy(*ECON.member_day).orderBy("batch_id")
    revision = col("revision")
    return (
        batch_values_df.withColumn(
            "revision", col("value") - lag("value").over(batch_window)
        )
        .filter(revision.isNull() | (revision != 0))
        .select(
            "series_id",
            "full_date",
            row_number().over(batch_window).alias("version"),
            "value",
            col("batch_id").alias("from_batch"),
            lead("batch_id").over(batch_window).alias("to_batch"),
            "revision",
            "date_key",
        )
    )
