"""Load reconciliation: classify every staged row by its expected outcome and count per batch.

The counts sum to the number of staged rows, and the 'loaded' counts to the number of new facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from marketmart.functions.dates import in_calendar
from marketmart.model.cleaning import cast_staged_rows
from marketmart.model.facts import get_first_versions, with_member_codes
from marketmart.model.feeds import ECON, NEWS, PRICES, Feed
from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize

_FILTER_REASONS = {PRICES: "no_close", NEWS: "no_url", ECON: "no_value"}


def reconcile_daily_rows(
    staged: DataFrame, facts: DataFrame, dimension: DataFrame, feed: Feed
) -> DataFrame:
    """Count staged bars or observations, and their distinct `members`, by batch and outcome.

    A row that is not excluded either matches a stored fact's key ('stored_same' or
    'stored_differs'), is 'loaded', or is dropped in deduplication as a 'duplicate' or 'conflict'.
    """
    versions = materialize(
        cast_staged_rows(staged, feed)
        .groupBy("batch_id", *feed.member_day, *feed.measures, _exclusion_reason(feed))
        .agg(count("*").alias("copies"))
    )
    loadable = versions.filter(col("outcome").isNull())

    measures = struct(*feed.measures)
    copies = col("copies")
    stored = (
        with_member_codes(facts, dimension, feed)
        .groupBy(*feed.member_day)
        .agg(min_by(measures, "id").alias("stored"))
    )
    first_versions = (
        get_first_versions(loadable, feed)
        .select(
            *feed.member_day, col("batch_id").alias("won_in"), measures.alias("winner")
        )
        .join(stored, feed.member_day, "left")
    )
    outcome = (
        when(measures == col("stored"), "stored_same")
        .when(col("stored").isNotNull(), "stored_differs")
        .when(measures == col("winner"), "duplicate")
        .otherwise("conflict")
    )
    # Exactly one copy of the first version is loaded.
    n_loaded = ((outcome == "duplicate") & (col("batch_id") == col("won_in"))).cast(
        "bigint"
    )
    outcome_counts = stack(lit(2), lit("loaded"), n_loaded, outcome, copies - n_loaded)
    return (
        lookup_join(loadable, first_versions, feed.member_day)
        .select("batch_id", feed.code, outcome_counts.alias("outcome", "copies"))
        .unionByName(versions.select("batch_id", feed.code, "outcome", "copies"))
        .filter(col("outcome").isNotNull() & (copies > 0))
        .groupBy("batch_id", "outcome")
        .agg(
            F.sum(copies).alias("row_count"), count_distinct(feed.code).alias("members")
        )
    )


def reconcile_news(staged: DataFrame, news: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count staged articles, and their distinct `urls`, by batch and outcome.

    A row that is not excluded is 'stored_url' if its URL is already stored, otherwise 'loaded' if
    its symbol is in `symbols`, and otherwise 'waiting'.
    """
    articles = (
        cast_staged_rows(staged, NEWS)
        .select(
            "batch_id",
            col(NEWS.code).alias("symbol"),
            "staged.url",
            _exclusion_reason(NEWS),
        )
        .groupBy("batch_id", "symbol", "url", "outcome")
        .agg(count("*").alias("copies"))
    )
    for lookup_df, key in ((news, "url"), (symbols, "symbol")):
        known_keys = (
            lookup_df.select(key).distinct().withColumn(f"known_{key}", lit(True))
        )
        articles = lookup_join(articles, known_keys, [key], "left")
    load_outcome = when(col("known_url"), "stored_url").when(
        col("known_symbol"), "loaded"
    )
    return (
        articles.withColumn(
            "outcome", coalesce("outcome", load_outcome, lit("waiting"))
        )
        .groupBy("batch_id", "outcome")
        .agg(F.sum("copies").alias("row_count"), count_distinct("url").alias("urls"))
    )


def _exclusion_reason(feed: Feed) -> Column:
    """Return the reason a typed row is excluded from the load, or null if it is loadable."""

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return (
        when(col("fault").isNotNull(), "rejected")
        .when(is_not_true(expr(feed.wanted)), _FILTER_REASONS[feed])
        .when(is_not_true(in_calendar(col("full_date"))), "outside_calendar")
        .alias("outcome")
    )
