"""Graph analytics on securities that are mentioned in the same articles.

A story is identified by a non-empty URL, and the edge weight between two securities is the number
of stories they share. A single market summary can mention a large fraction of all securities, so
top partners, connected components and PageRank are computed without enumerating a story's pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from marketmart.operators.graph import connected_components, membership_pagerank
from marketmart.operators.joins import lookup_join
from marketmart.operators.overlaps import BLOCK_SIZE, find_links, find_top_partners
from marketmart.operators.ranking import add_surrogate_key
from marketmart.operators.tiles import count_shared_groups, with_group_size
from marketmart.runtime import materialize_as_parquet


def extract_mentions(articles_df: DataFrame) -> DataFrame:
    """Return the distinct (`symbol`, `url`) pairs with a non-empty URL."""
    return articles_df.filter(col("url") != "").select("symbol", "url").distinct()


def build_story_memberships(mentions_df: DataFrame) -> DataFrame:
    """Return each symbol (`node`), story (`group`) and `group_size` for multi-symbol stories.

    Stories get a surrogate key so that downstream steps do not have to carry their URLs.
    """
    story_sizes_df = mentions_df.groupBy("url").agg(count("*").alias("group_size"))
    stories_df = add_surrogate_key(
        story_sizes_df.filter(col("group_size") > 1), "group", above=0, identity=["url"]
    )
    memberships_df = lookup_join(mentions_df, stories_df, ["url"]).withColumnRenamed(
        "symbol", "node"
    )
    return materialize_as_parquet(memberships_df.drop("url"))


def compute_co_mention_pairs(articles_df: DataFrame) -> DataFrame:
    """Return each pair of co-mentioned securities with the Jaccard similarity of their stories.

    Every pair is emitted, so a story with many symbols produces a large result. The work for such
    a story is split into tiles across tasks.
    """
    mentions_df = extract_mentions(articles_df)
    url_counts_df = mentions_df.groupBy("symbol").count()
    pairs_df = count_shared_groups(
        build_story_memberships(mentions_df), "group", "node"
    )
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df, url_counts_df.toDF(side, f"urls_{side}"), [side]
        )
    shared_urls = col("weight")
    return pairs_df.select(
        col("a").alias("symbol_a"),
        col("b").alias("symbol_b"),
        shared_urls.alias("shared_urls"),
        "urls_a",
        "urls_b",
        (shared_urls / (col("urls_a") + col("urls_b") - shared_urls)).alias("overlap"),
    )


def rank_co_mentions(
    articles_df: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each security's top `k` partners by shared stories, and its total partner count."""
    mentions_df = materialize_as_parquet(extract_mentions(articles_df))
    url_counts_df = mentions_df.groupBy("symbol").count()
    top_partners_df = find_top_partners(
        build_story_memberships(mentions_df), k, block_size
    )
    for side in ("node", "partner"):
        top_partners_df = lookup_join(
            top_partners_df, url_counts_df.toDF(side, f"{side}_urls"), [side]
        )
    shared_urls = col("weight")
    return top_partners_df.select(
        col("node").alias("symbol"),
        "place",
        col("partner").alias("partner_symbol"),
        shared_urls.alias("shared_urls"),
        (shared_urls / (col("node_urls") + col("partner_urls") - shared_urls)).alias(
            "overlap"
        ),
        "partner_count",
    )


def find_co_mention_components(
    articles_df: DataFrame,
    securities_df: DataFrame,
    least_weight: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each security to a connected component, using edges of at least `least_weight`.

    Each component is labeled with its smallest symbol. A security with no edges is a singleton.
    """
    links = find_links(
        build_story_memberships(extract_mentions(articles_df)), least_weight, block_size
    )
    components_df = connected_components(links.skeleton).toDF("symbol", "root")
    members_df = (
        securities_df.select("symbol")
        .join(components_df, "symbol", "left")
        .select("symbol", coalesce("root", "symbol").alias("group_symbol"))
    )
    return (
        with_group_size(members_df, "group_symbol")
        .join(links.counts.toDF("symbol", "link_count"), "symbol", "left")
        .fillna({"link_count": 0})
    )


def compute_co_mention_pagerank(articles_df: DataFrame) -> DataFrame:
    """Compute the degree, total edge weight and weighted PageRank of each co-mentioned security."""
    memberships_df = build_story_memberships(extract_mentions(articles_df))
    pagerank_df = membership_pagerank(memberships_df).toDF(
        "symbol", "total_weight", "influence"
    )
    degrees_df = find_links(memberships_df, least_weight=1).counts.toDF(
        "symbol", "neighbours"
    )
    return degrees_df.join(pagerank_df, "symbol")
