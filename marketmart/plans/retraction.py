"""Retract a faulty batch from a loaded warehouse.

Loads are first-write-wins, so a batch's incorrect values would otherwise block the correct ones
permanently. Every loaded fact records its `source_batch`. A retraction deletes the batch's facts
and reloads the affected (member, date) keys and URLs from the other loaded batches. Imported facts
have no source batch and are retained.
"""

import logging
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from marketmart.functions.dates import date_key
from marketmart.model import facts
from marketmart.model.cleaning import profile_staged_rows, with_date_key
from marketmart.model.feeds import ECON, FEEDS, NEWS, PRICES, Feed
from marketmart.operators.frames import union_all
from marketmart.operators.joins import lookup_join, prefilter_by_keys
from marketmart.plans import loads
from marketmart.plans.maintenance import BREADTH_MARK
from marketmart.plans.progress import finished_batches, mark_batch_withdrawn
from marketmart.runtime import run_in_parallel, scratch_space, materialize_as_parquet
from marketmart.schema import REJECTS, PENDING_NEWS
from marketmart.sources.layout import collect_file_paths
from marketmart.sources.warehouse import Transaction, Warehouse
from marketmart.sources.writes import delete_rows

log = logging.getLogger(__name__)

# Archive tables for the staged rows of retracted batches, keyed by feed.
WITHDRAWN_TABLES = {
    feed: replace(feed.staging, name=f"withdrawn_{feed.staging.name}") for feed in FEEDS
}


class RetractionCounts(NamedTuple):
    """Counts of facts deleted from a table and of replacements loaded from other batches."""

    removed: int = 0
    succeeded: int = 0


def retract_batch(
    warehouse: Warehouse, batch: int, *, dedupe_news: bool = False
) -> dict[str, RetractionCounts]:
    """Retract a batch in one transaction and return the counts for each fact table.

    Each of the batch's bars and observations is replaced by the next candidate, or deleted if there
    is none, and indicator percent changes are recomputed. A URL loaded only from this batch is
    reloaded from the earliest other batch that contains it. Dimension members are retained, and all
    other facts keep their IDs and load times. The batch's staged rows move to `WITHDRAWN_TABLES`,
    and its late-arriving API responses are ignored. The operation is idempotent.
    """
    with scratch_space(warehouse.spark), warehouse.transaction() as txn:
        mark_batch_withdrawn(txn, batch)
        tasks = (
            partial(_retract_feed, txn, feed, batch, dedupe_news) for feed in FEEDS
        )
        results = dict(zip(FEEDS, run_in_parallel(txn.spark, tasks)))
        _refresh_conflict_rejects(
            txn, [result for result in results.values() if result.freed_days]
        )
    report = {feed.fact.name: result.counts for feed, result in results.items()}
    log.info("retracted batch %d: %s", batch, report)
    return report


class _FeedRetractionResult(NamedTuple):
    """A feed's counts and, for daily facts, the affected keys and their reclassified rows."""

    counts: RetractionCounts
    freed_days: DataFrame | None = None
    assessed: loads.ClassifiedRows | None = None


def _retract_feed(
    draft: Transaction, feed: Feed, batch: int, dedupe_news: bool
) -> _FeedRetractionResult:
    if not (archived_df := _archive_staged_rows(draft, feed, batch)):
        return _FeedRetractionResult(RetractionCounts())
    _, batch_days, _ = profile_staged_rows(archived_df, feed)
    batch_facts_df = draft.read(feed.fact, batch_days).filter(
        col("source_batch") == batch
    )
    deleted_df = delete_rows(draft, feed.fact, batch_facts_df)
    other_batches_df = draft.read(feed.staging, finished_batches(draft))
    deleted_count = deleted_df.count()
    if feed is NEWS:
        candidates_df = _semi_join(other_batches_df, deleted_df, ["url"])
        return _FeedRetractionResult(
            RetractionCounts(
                deleted_count,
                _reload_blocked_articles(draft, candidates_df, batch, dedupe_news),
            )
        )
    if not deleted_count:
        return _FeedRetractionResult(RetractionCounts())

    dimension_df = draft.read(feed.dimension)
    deleted_with_codes_df = facts.with_member_codes(deleted_df, dimension_df, feed)
    candidates_df = _semi_join(
        with_date_key(other_batches_df, feed), deleted_with_codes_df, feed.member_day
    ).drop("date_key")
    classified = loads.assess_days(draft, feed, materialize_as_parquet(candidates_df))
    replacements_df = classified.new and facts.with_member_keys(
        classified.new, dimension_df, feed
    )
    if feed is ECON:
        inserted = loads.store_changes(draft, new=replacements_df, revised=deleted_df)
    else:
        # Insert even with no replacements, because this also refreshes each security's latest bars.
        inserted = loads.insert_daily_facts(
            draft, PRICES, replacements_df or deleted_df.limit(0)
        )
        draft.marks.pop(BREADTH_MARK, None)
    affected_keys_df = deleted_with_codes_df.select(
        lit(feed.staging.name), *feed.member_day
    )
    return _FeedRetractionResult(
        RetractionCounts(deleted_count, inserted.count), affected_keys_df, classified
    )


def _archive_staged_rows(
    draft: Transaction, feed: Feed, batch: int
) -> DataFrame | None:
    """Move a batch's staged rows to the archive table; return them, or None if there are none."""
    if not (
        affected_files := collect_file_paths(draft.read_located(feed.staging, [batch]))
    ):
        return None

    def exclude_batch(df: DataFrame) -> DataFrame:
        if "last_batch_id" in df.columns:
            # A compacted row also represents duplicates from later batches; reassign to the last.
            reassigned_batch_id = coalesce(
                nullif("batch_id", lit(batch)), "last_batch_id"
            )
            df = df.withColumn("batch_id", reassigned_batch_id)
        return df.filter(col("batch_id") != batch)

    archived_df = draft.append(
        WITHDRAWN_TABLES[feed], draft.read(feed.staging, [batch])
    )
    draft.rewrite(feed.staging, affected_files, exclude_batch)
    return archived_df


def _semi_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    prefiltered_df = prefilter_by_keys(df, lookup_df, join_keys)
    return lookup_join(
        prefiltered_df, lookup_df.select(join_keys).distinct(), join_keys, "left_semi"
    )


def _reload_blocked_articles(
    draft: Transaction, candidates_df: DataFrame, batch: int, dedupe: bool
) -> int:
    """Load articles blocked only by the batch's URLs; those with unknown symbols become pending."""
    securities_df = draft.read(NEWS.dimension)
    unseen_df = materialize_as_parquet(
        facts.find_unseen_articles(candidates_df, draft.read(NEWS.fact))
    )
    pending_df = draft.read(PENDING_NEWS).filter(col("batch_id") != batch)
    pending_df = pending_df.unionByName(
        facts.find_pending_articles(unseen_df, securities_df)
    )
    draft.replace(PENDING_NEWS, pending_df.dropDuplicates(["id"]))
    articles_df = facts.build_article_facts(unseen_df, securities_df, dedupe=dedupe)
    earliest_batch_df = articles_df.groupBy("url").agg(
        F.min("source_batch").alias("source_batch")
    )
    return loads.insert_articles(
        draft, lookup_join(articles_df, earliest_batch_df, earliest_batch_df.columns)
    ).count


def _refresh_conflict_rejects(
    draft: Transaction, results: list[_FeedRetractionResult]
) -> None:
    """Replace the conflict rejects for the affected keys with those of the remaining conflicts."""
    if not results:
        return
    join_keys = ["table_name", "member_code", "date_key"]
    remaining_batches = finished_batches(draft)
    affected_keys_df = union_all(
        result.freed_days.toDF(*join_keys) for result in results
    )
    conflicts_df = draft.read_located(REJECTS, remaining_batches).filter(
        col("reason") == facts.CONFLICT
    )
    stale_df = materialize_as_parquet(
        _semi_join(
            conflicts_df.withColumn("date_key", date_key(col("full_date"))),
            affected_keys_df,
            join_keys,
        )
    )
    if affected_files := collect_file_paths(stale_df):
        stale_ids_df = stale_df.select("table_name", "id")
        draft.rewrite(
            REJECTS,
            affected_files,
            lambda df: df.join(stale_ids_df, stale_ids_df.columns, "left_anti"),
        )
    loads.list_assessed_rejects(
        draft, (result.assessed for result in results), remaining_batches
    )
