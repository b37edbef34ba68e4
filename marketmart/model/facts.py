"""Select the staged rows to load into the fact tables.

Runs overlap, so the same dimension member and date is staged many times. The functions here
deduplicate with aggregations, which benefit from map-side combining, and join the duplicates only
where a skewed key can be split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, when

from marketmart.functions.text import deterministic_uuid
from marketmart.model.cleaning import (
    to_rejects,
    fault,
    fetch_order,
    is_loadable,
    get_loadable_rows,
    cast_staged_rows,
    with_date_key,
)
from marketmart.model.feeds import NEWS, Feed
from marketmart.operators.joins import lookup_join, anti_join
from marketmart.operators.ranking import first_per_key

CONFLICT = "conflict"

# Each block of 2^6 consecutive date keys is stored as a bitmap in one long, one bit per key.
_BITMAP_BLOCK_EXPR = "shiftright(date_key, 6)"
_BITMAP_BIT_EXPR = "shiftleft(1L, date_key & 63)"


def get_member_codes(dim_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a dimension's surrogate keys and codes, using the staging column name for the code."""
    return dim_df.select(
        feed.member_key, F.col(feed.dimension.unique[0]).alias(feed.code)
    )


def with_member_codes(facts_df: DataFrame, dim_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the member code (natural key) to stored facts so they can be matched to staged rows."""
    return facts_df.join(get_member_codes(dim_df, feed), feed.member_key)


def with_member_keys(df: DataFrame, dim_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the member's surrogate key to typed rows, dropping rows with no dimension match."""
    min_key = F.min(feed.member_key).alias(feed.member_key)
    return lookup_join(
        df, get_member_codes(dim_df, feed).groupBy(feed.code).agg(min_key), [feed.code]
    )


def load_priority(feed: Feed) -> Column:
    """Build the deduplication sort key: earliest batch, then lowest measures, nulls last."""
    sort_cols = [
        col for name in feed.measures for col in (F.col(name).isNull(), F.col(name))
    ]
    return struct("batch_id", *sort_cols)


def get_first_versions(loadable_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the batch and measures to load per member and date, chosen by `load_priority`."""
    return (
        loadable_df.groupBy(*feed.member_day)
        .agg(F.min(load_priority(feed)).alias("winner"))
        .select(
            *feed.member_day,
            *(f"winner.{name}" for name in ("batch_id", *feed.measures)),
        )
    )


def get_latest_versions(loadable_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the last fetched measures per member and date, with their fetch order as `fetched`."""
    latest = F.max(struct(fetch_order(loadable_df).alias("fetched"), *feed.measures))
    return (
        loadable_df.groupBy(*feed.member_day)
        .agg(latest.alias("latest"))
        .select(*feed.member_day, "latest.*")
    )


def build_stored_day_bitmaps(
    facts_df: DataFrame, dim_df: DataFrame, feed: Feed
) -> DataFrame:
    """Build a bitmap (`bits`) of the dates with facts, per member `code` and date key `block`."""
    block = expr(f"{_BITMAP_BLOCK_EXPR} AS block")
    bits = expr(f"bit_or({_BITMAP_BIT_EXPR}) AS bits")
    bitmaps_df = with_member_codes(
        facts_df.groupBy(feed.member_key, block).agg(bits), dim_df, feed
    )
    return bitmaps_df.select(F.col(feed.code).alias("code"), "block", "bits")


def classify_staged_days(
    staged_df: DataFrame,
    facts_df: DataFrame,
    dim_df: DataFrame,
    feed: Feed,
    *,
    is_large: bool = False,
) -> DataFrame:
    """Return the (member, date) keys of staged bars or observations that are new or have rejects.

    Most rows in a run duplicate stored facts. If `is_large` is set, they are dropped first by an
    anti join against `build_stored_day_bitmaps`. This costs a few extra Spark jobs, but keeps both
    the duplicates and the facts out of the sort that selects each key's first version.

    Returns:
        The member and date, two flags and, for a new key, the measures of its first version.
        `is_new`: the key has a loadable row and is not stored yet (first write wins).
        `has_rejects`: one of its rows has a cast error or conflicts with the new fact. Rows with an
        unparseable date are grouped under a null date.
    """
    can_load = is_loadable(feed)
    is_invalid = F.col("fault").isNotNull()
    versions_df = (
        cast_staged_rows(staged_df, feed)
        .filter(can_load | is_invalid)
        .select(
            *feed.member_day,
            when(can_load, load_priority(feed)).alias("version"),
            is_invalid.alias("is_bad"),
            lit(False).alias("is_stored"),
        )
    )
    if is_large:
        is_stored = expr(
            f"{feed.code} <=> code AND {_BITMAP_BLOCK_EXPR} = block AND ({_BITMAP_BIT_EXPR} & bits) != 0"
        )
        stored_df = build_stored_day_bitmaps(facts_df, dim_df, feed)
        versions_df = versions_df.join(
            stored_df, is_stored & ~F.col("is_bad"), "left_anti"
        )
    else:
        # Union the stored keys into the same aggregation so duplicate facts cannot cause fan-out.
        stored_df = with_member_codes(facts_df, dim_df, feed)
        versions_df = versions_df.union(
            stored_df.selectExpr(*feed.member_day, "NULL", "false", "true")
        )
    measures = F.col("version").dropFields("batch_id")
    return (
        versions_df.groupBy(*feed.member_day)
        .agg(
            F.min("version").alias("winner"),
            (~F.min(measures).eqNullSafe(F.max(measures))).alias("is_contested"),
            expr("bool_or(is_bad) AS has_bad_row"),
            expr("count(version) > 0 AND NOT bool_or(is_stored) AS is_new"),
        )
        .filter("is_new OR has_bad_row")
        .selectExpr(
            *feed.member_day,
            *(f"winner.{name}" for name in feed.measures),
            "winner.batch_id AS source_batch",
            "is_new",
            "has_bad_row OR (is_new AND is_contested) AS has_rejects",
        )
    )


def get_days_with_rejects(classified_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the classified keys that have rejects, with any new fact's measures as `winner`."""
    new_measures = when(F.col("is_new"), struct(*feed.measures))
    return classified_df.filter("has_rejects").select(
        *feed.member_day, new_measures.alias("winner")
    )


def get_rejected_rows(
    staged_df: DataFrame, reject_days_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the invalid and conflicting rows for the keys from `get_days_with_rejects` as rejects.

    Rows are joined on member and date first, so numeric columns are recast only for those keys.
    """
    staged_row = F.col("staged")
    candidates_df = lookup_join(
        with_date_key(staged_df, feed), reject_days_df, feed.member_day
    ).drop("date_key")
    is_conflict = is_loadable(feed) & (struct(*feed.measures) != staged_row["winner"])
    flagged_df = (
        cast_staged_rows(candidates_df, feed)
        .withColumn("fault", coalesce("fault", when(is_conflict, fault(CONFLICT))))
        .withColumn("staged", staged_row.dropFields("winner"))
    )
    return to_rejects(flagged_df, feed)


def find_unseen_articles(staged_df: DataFrame, news_df: DataFrame) -> DataFrame:
    """Return the loadable staged articles whose url is not yet stored for any security."""
    return get_loadable_rows(anti_join(staged_df, news_df, ["url"]), NEWS)


def build_article_facts(
    loadable_df: DataFrame, securities_df: DataFrame, *, dedupe: bool = False
) -> DataFrame:
    """Build fact rows for the articles from `find_unseen_articles` that match a known security.

    Duplicates are kept unless `dedupe` is set, which keeps the first fetched per url and symbol.
    """
    articles_df = loadable_df.select(
        "id",
        NEWS.code,
        "date_key",
        "staged.title",
        "staged.description",
        "staged.url",
        "staged.source_name",
        F.col("batch_id").alias("source_batch"),
        fetch_order(loadable_df).alias("fetched"),
    )
    if dedupe:
        articles_df = first_per_key(articles_df, [NEWS.code, "url"], F.col("fetched"))
    return with_member_keys(articles_df, securities_df, NEWS).withColumns(
        {
            "article_id": deterministic_uuid("id", NEWS.code, "url"),
            "sentiment_score": lit(0),
        }
    )


def find_pending_articles(
    loadable_df: DataFrame, securities_df: DataFrame
) -> DataFrame:
    """Return the staged rows of articles that cannot be loaded until their symbol has prices."""
    known_symbols_df = get_member_codes(securities_df, NEWS)
    return lookup_join(loadable_df, known_symbols_df, [NEWS.code], "left_anti").select(
        "staged.*"
    )


def find_revisions(
    loadable_df: DataFrame, facts_df: DataFrame, dim_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the new or changed rows from `get_latest_versions`, with the member's surrogate key.

    `stored` holds the id and measures of the fact to update, and is null for an insert.
    """
    join_keys = [feed.member_key, "date_key"]
    stored_df = facts_df.select(
        *join_keys, struct("id", *feed.measures).alias("stored")
    )
    has_changed = struct(*feed.measures) != F.col("stored").dropFields("id")
    return (
        with_member_keys(get_latest_versions(loadable_df, feed), dim_df, feed)
        .join(stored_df, join_keys, "left")
        .filter(F.col("stored").isNull() | has_changed)
        .withColumn("source_batch", F.col("fetched.batch_id"))
        .drop("fetched")
    )
