"""News coverage per security, and price reactions to news.

Articles can be heavily skewed toward one security, source or URL. Each analysis therefore counts
first, using partial aggregation, and applies window functions to the counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    xxhash64,
)

from marketmart.functions.dates import month_start
from marketmart.functions.numbers import price_return
from marketmart.model.star import (
    with_full_date,
    deduplicate_daily_bars,
    coalesce_unknown,
    filter_valid_prices,
    with_security,
)
from marketmart.operators.frames import explode_cases
from marketmart.schema import Table
from marketmart.settings import CALENDAR_START

NEWS_REACH = Table(
    "news_reach",
    "derived",
    {"sector": "string", "full_date": "date", "row_count": "bigint", "urls": "binary"},
    unique=("sector", "full_date"),
)

# 2^14 HyperLogLog registers take at most 16 KB and give a relative error of about 0.8%.
_SKETCH_BITS = 14


def compute_price_reaction(
    news_df: DataFrame, prices_df: DataFrame, securities_df: DataFrame
) -> DataFrame:
    """Compute forward returns per security and news date, relative to the last prior close.

    `change_1` and `change_5` end at the close of the first and fifth bar on or after that date, so
    weekend news maps to the next trading day.
    """
    key_cols = ["security_key", "full_date"]
    news_days_df = (
        with_full_date(news_df)
        .groupBy(key_cols)
        .agg(count_distinct("url").alias("url_count"))
    )
    bar_date = col("full_date").alias("bar_date")
    bars_df = deduplicate_daily_bars(filter_valid_prices(prices_df)).select(
        *key_cols, "id", "close_price", bar_date
    )
    # News rows are interleaved with the bars. Their null `id` sorts them before the same day's bar.
    timeline_window = Window.partitionBy("security_key").orderBy(
        "full_date", asc_nulls_first("id")
    )

    def get_bar_value(window_func: str, column: str, offset: int) -> Column:
        return expr(f"{window_func}({column}, {offset}) IGNORE NULLS").over(
            timeline_window
        )

    base_close = get_bar_value("lag", "close_price", 1)
    reactions_df = (
        news_days_df.unionByName(bars_df, allowMissingColumns=True)
        .select(
            "security_key",
            col("full_date").alias("news_date"),
            "url_count",
            base_close.alias("base_close"),
            get_bar_value("lead", "bar_date", 1).alias("reaction_date"),
            price_return(get_bar_value("lead", "close_price", 1), base_close).alias(
                "change_1"
            ),
            price_return(get_bar_value("lead", "close_price", 5), base_close).alias(
                "change_5"
            ),
        )
        .dropna(subset="url_count")
    )
    return with_security(reactions_df, securities_df).select(
        "symbol", *reactions_df.columns[1:]
    )


def news_bursts(
    news_df: DataFrame,
    securities_df: DataFrame,
    *,
    lookback_days: int = 30,
    spike_factor: int = 3,
    min_urls: int = 3,
) -> DataFrame:
    """Find the days on which a security's news coverage spiked.

    A day qualifies if it has at least `min_urls` distinct URLs and more than `spike_factor` times
    the daily mean of the preceding `lookback_days`.
    """
    source_name = col("source_name")
    url_count = col("url_count")
    history_window = Window.partitionBy("security_key").orderBy(unix_date("full_date"))
    lookback_window = history_window.rangeBetween(-lookback_days, -1)
    bursts_df = (
        with_full_date(news_df)
        .groupBy("security_key", "full_date")
        .agg(
            count_distinct("url").alias("url_count"),
            count_distinct(when(source_name != "", source_name)).alias("source_count"),
        )
        .withColumn("earlier", coalesce(F.sum(url_count).over(lookback_window), lit(0)))
        .filter(
            (url_count >= min_urls)
            & (url_count * lookback_days > col("earlier") * spike_factor)
        )
    )
    return with_security(bursts_df, securities_df).select(
        "symbol",
        "full_date",
        "url_count",
        "source_count",
        (col("earlier") / lookback_days).alias("baseline"),
    )


def compute_source_coverage(articles_df: DataFrame) -> DataFrame:
    """Compute URL count, monthly share, security count and top security per source and month."""
    group_cols = ["source_name", "month_start"]
    mentions_df = articles_df.select(
        coalesce("source_name", lit("")).alias("source_name"),
        month_start("full_date").alias("month_start"),
        "security_key",
        "symbol",
        "url",
    ).distinct()
    url_counts_df = mentions_df.groupBy(*group_cols).agg(
        count_distinct("url").alias("url_count")
    )
    # One row per calendar month, so this is small enough to broadcast.
    monthly_totals_df = url_counts_df.groupBy("month_start").agg(
        F.sum("url_count").alias("month_urls")
    )
    top_securities_df = (
        mentions_df.groupBy(*group_cols, "security_key", "symbol")
        .agg(count("*").alias("urls"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("securities"),
            min_by("symbol", struct(-col("urls"), "symbol")).alias("top_symbol"),
            F.max("urls").alias("top_urls"),
        )
    )
    return (
        url_counts_df.join(top_securities_df, group_cols)
        .join(broadcast(monthly_totals_df), "month_start")
        .withColumn("month_share", col("url_count") / col("month_urls"))
        .select(
            *group_cols,
            "url_count",
            "securities",
            "month_share",
            "top_symbol",
            "top_urls",
        )
    )


def find_most_covered(
    news_df: DataFrame, securities_df: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find securities with at least 1/`share_denominator` of a month's articles.

    Duplicate articles are counted. The count per security and month uses map-side aggregation and
    is needed for the dimension join anyway, so the estimate is exact and a sketch would not save
    a shuffle.
    """
    counts_df = (
        with_full_date(news_df)
        .groupBy("security_key", month_start("full_date").alias("month_start"))
        .agg(count("*").alias("article_estimate"))
    )
    counts_df = with_security(counts_df, securities_df)
    # One row per calendar month, so this is small enough to broadcast.
    monthly_totals_df = counts_df.groupBy("month_start").agg(
        F.sum("article_estimate").alias("month_articles")
    )
    return (
        counts_df.join(broadcast(monthly_totals_df), "month_start")
        .filter(col("article_estimate") * share_denominator >= col("month_articles"))
        .select("month_start", "symbol", "month_articles", "article_estimate")
    )


def build_daily_reach_sketches(articles_df: DataFrame) -> DataFrame:
    """Return the article count and a mergeable HLL sketch of distinct URLs per sector and day."""
    # Hash the URLs first because HLL sketches ignore empty strings.
    url_sketch = hll_sketch_agg(xxhash64("url"), _SKETCH_BITS)
    return articles_df.groupBy(coalesce_unknown("sector"), "full_date").agg(
        count("*").alias("row_count"), url_sketch.alias("urls")
    )


def estimate_reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Count articles and estimate distinct URLs per sector by day, month and all time.

    Reads only the output of `build_daily_reach_sketches`, without rescanning the articles.
    """
    period_starts = {
        "day": col("full_date"),
        "month": month_start("full_date"),
        "all": CALENDAR_START,
    }
    return (
        explode_cases(sketches_df, "period", "period_start", period_starts)
        .groupBy("sector", "period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("urls")).alias("url_estimate"),
        )
    )
