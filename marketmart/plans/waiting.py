"""Staged articles that remain pending until their symbol has prices.

Some symbols never get prices, so their articles accumulate. A load therefore processes only the
articles whose symbol is now known, and rewrites only the files that contain them.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketmart.model.facts import get_member_codes, find_pending_articles
from marketmart.model.feeds import NEWS
from marketmart.operators.frames import is_one_of
from marketmart.operators.joins import lookup_join, prefilter_by_keys
from marketmart.plans.progress import Batches
from marketmart.schema import PENDING_NEWS
from marketmart.sources.layout import FILE, collect_file_paths
from marketmart.sources.warehouse import Transaction, Version


def get_ready_articles(version: Version, batches: Collection[int]) -> DataFrame:
    """Return pending articles from other batches whose symbol is known. Load securities first.

    The prefilter allows false positives, so a few of the articles may have to remain pending.
    """
    known_symbols = get_member_codes(version.read(NEWS.dimension), NEWS)
    pending_df = version.read(PENDING_NEWS).filter(~is_one_of("batch_id", batches))
    return prefilter_by_keys(pending_df, known_symbols, [NEWS.code])


def update_pending_news(
    txn: Transaction, new_articles: DataFrame, batches: Batches
) -> None:
    """Add the batches' `new_articles` with unknown symbols and remove entries with known symbols.

    A batch that is reloaded for late-arriving rows replaces its earlier entries.
    """
    securities = txn.read(NEWS.dimension)
    new_pending = find_pending_articles(new_articles, securities)
    if batches is None or not txn.folders_of(PENDING_NEWS):
        txn.replace(PENDING_NEWS, new_pending)
        return

    known_symbols = get_member_codes(securities, NEWS)
    in_batches = is_one_of("batch_id", batches)

    def merge_pending(existing: DataFrame) -> DataFrame:
        retained = lookup_join(
            existing.filter(~in_batches), known_symbols, [NEWS.code], "left_anti"
        )
        return retained.unionByName(new_pending.filter(in_batches))

    stale_files = (
        txn.read_located(PENDING_NEWS)
        .groupBy(FILE, NEWS.code)
        .agg(F.max(in_batches).alias("has_own"))
        .join(known_symbols, NEWS.code, "left")
        .filter(col("has_own") | col(NEWS.member_key).isNotNull())
    )
    txn.rewrite(PENDING_NEWS, collect_file_paths(stale_files), merge_pending)
