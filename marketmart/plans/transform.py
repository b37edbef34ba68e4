"""Transform staged data and load it into the star schema in a single transaction."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from marketmart.model.cleaning import bad_rows
from marketmart.model.facts import with_member_keys
from marketmart.model.feeds import ECON, FEEDS, NEWS, PRICES, Feed
from marketmart.operators.frames import union_all
from marketmart.plans import loads
from marketmart.plans.loads import ClassifiedRows
from marketmart.plans.progress import (
    Batches,
    get_batches_by_feed,
    mark_batches_finished,
    finished_batches,
    get_open_batches,
)
from marketmart.plans.rejects import RejectCounts, count_rejects, append_rejects
from marketmart.quality.accounts import count_tables
from marketmart.quality.constraints import deferred_constraints
from marketmart.runtime import run_in_parallel, scratch_space, materialize_as_parquet
from marketmart.schema import (
    DIM_DATE,
    FACT_TABLES,
    IMPORTED_TABLES,
    MEMBER_TABLES,
    PENDING_NEWS,
    Table,
)
from marketmart.sources.warehouse import Transaction, Version, Warehouse
from marketmart.sources.writes import cache_max_keys

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Inserted, rejected and total fact row counts for a transform, keyed by table name."""

    added: Mapping[str, int]
    rejected: Mapping[str, RejectCounts]
    fact_counts: Mapping[str, int]


@dataclass(frozen=True)
class StagingValidation:
    """Result of validating staged batches against the facts, reused by strict loads and quarantine.

    Attributes:
        basis: Signature of the batch selection and table state that were validated.
        fed: IDs of the batches that have staged rows, by feed.
        assessed: Classified price bars and observations, if any are staged.
        rejects: Invalid rows and conflict rejects for all feeds, whether or not already recorded.
    """

    basis: tuple
    fed: Mapping[Feed, set[int]]
    assessed: Mapping[Feed, ClassifiedRows]
    rejects: DataFrame

    def holds_for(self, version: Version, batches: Batches = None) -> bool:
        """Return whether this result is valid for `batches` (default: all open) of `version`."""
        return self.basis == _get_validation_signature(version, batches)


class DirtyStagingError(ValueError):
    """A strict transform found invalid or conflicting rows, counted by fact table in `rejected`."""

    def __init__(self, rejected: Mapping[str, RejectCounts]):
        details = (
            f"{name}: {counts.bad_rows} bad rows, {counts.conflicts} conflicts"
            for name, counts in rejected.items()
            if any(counts)
        )
        super().__init__(f"nothing was loaded ({'; '.join(details)})")
        self.rejected = rejected


def load_dimensions(
    draft: Transaction, batches: Batches, fed: Collection[Feed]
) -> dict[str, int]:
    """Load the date dimension and those of the feeds in `fed`; return insert counts by table."""
    loaders = {PRICES: loads.load_securities, ECON: loads.load_indicators}
    feeds = [feed for feed in loaders if feed in fed]
    cache_max_keys(
        draft, [table for feed in feeds for table in (feed.dimension, feed.fact)]
    )
    tasks = {
        feed.dimension.name: partial(loaders[feed], draft, batches) for feed in feeds
    }
    tasks[DIM_DATE.name] = partial(loads.load_calendar, draft)
    counts = (
        inserted.count for inserted in run_in_parallel(draft.spark, tasks.values())
    )
    return {table.name: 0 for table in MEMBER_TABLES} | dict(zip(tasks, counts))


def assess_feeds(
    draft: Transaction, batches: Batches, fed: Collection[Feed]
) -> dict[Feed, ClassifiedRows]:
    """Classify the staged rows of each feed in `fed` by running `loads.assess` in parallel."""
    tasks = (partial(loads.assess, draft, feed, batches) for feed in fed)
    return dict(zip(fed, run_in_parallel(draft.spark, tasks)))


def load_facts(
    draft: Transaction,
    batches: Batches,
    classified: Mapping[Feed, ClassifiedRows],
    *,
    dedupe_news: bool = False,
    on_written: Callable[[Table], object] = lambda table: None,
) -> tuple[dict[str, int], DataFrame]:
    """Write the facts and rejects of the `classified` feeds in parallel.

    Observations are inserted with their percent changes. Stale percent changes are recomputed even
    if there are no new observations.

    Returns:
        The number of rows inserted into each fact table, and the newly recorded rejects.
    """

    def load_feed(feed: Feed) -> int:
        new_df = classified[feed].new if feed in classified else None
        if feed is ECON:
            keyed_df = new_df and with_member_keys(
                new_df, draft.read(ECON.dimension), ECON
            )
            inserted = loads.store_changes(draft, new=keyed_df)
        else:
            inserted = loads.insert_new(
                draft, feed, new_df, batches, dedupe=dedupe_news
            )
        on_written(feed.fact)
        return inserted.count

    write_rejects = partial(
        loads.list_assessed_rejects, draft, classified.values(), batches
    )
    *counts, rejects_df = run_in_parallel(
        draft.spark, [*(partial(load_feed, feed) for feed in FEEDS), write_rejects]
    )
    return {feed.fact.name: count for feed, count in zip(FEEDS, counts)}, rejects_df


def transform_staging(
    warehouse: Warehouse,
    batches: Batches = None,
    *,
    strict: bool = False,
    inspection: StagingValidation | None = None,
    dedupe_news: bool = False,
    on_written: Callable[[Table], object] = lambda table: None,
) -> TransformReport:
    """Load `batches` (default: all open) atomically: dimensions, facts, then percent changes.

    Invalid and conflicting rows are written to the rejects table. With `strict`, any such row not
    already recorded there fails the load before any fact is written; use `quarantine_staging_rows`
    to record them once they are accepted as rejects. A strict load reuses the rows in `inspection`
    if it is still valid, and revalidates otherwise. `on_written` is called with each fact table
    after it is written but before the commit makes it visible.

    Raises:
        DirtyStagingError: A strict load found unrecorded rejects. No table was changed.
    """
    with scratch_space(warehouse.spark), warehouse.transaction() as txn:
        if strict:
            inspection = _require_clean_staging(txn, batches, inspection)
            batches_by_feed, preclassified = dict(inspection.fed), inspection.assessed
        else:
            batches_by_feed, preclassified = (
                get_batches_by_feed(txn, batches, only_open=batches is None),
                {},
            )
        batches = _collect_batch_ids(batches_by_feed)
        if txn.folders_of(PENDING_NEWS):
            batches_by_feed.setdefault(NEWS, set())
        daily_feeds = [
            feed
            for feed in batches_by_feed
            if feed is not NEWS and feed not in preclassified
        ]
        tasks = (
            partial(_load_dimensions_and_assess_news, txn, batches, batches_by_feed),
            partial(assess_feeds, txn, batches, daily_feeds),
            partial(count_rows, txn, FACT_TABLES),
        )
        with deferred_constraints():
            (dim_insert_counts, classified_news), classified_daily, row_counts = (
                run_in_parallel(txn.spark, tasks)
            )
            classified = {**preclassified, **classified_daily, **classified_news}
            if strict:
                # Strict validation passed, so all rejects are already recorded.
                classified = {
                    feed: result._replace(rejects=None)
                    for feed, result in classified.items()
                }
            options = {"dedupe_news": dedupe_news, "on_written": on_written}
            fact_insert_counts, rejects_df = load_facts(
                txn, batches, classified, **options
            )
        reject_counts = count_rejects(rejects_df)
        for table in FACT_TABLES:
            row_counts[table.name] += fact_insert_counts[table.name]
            txn.marks[_row_count_metadata_key(table)] = {
                txn.stamp(table): row_counts[table.name]
            }
        mark_batches_finished(txn, batches)
    report = TransformReport(
        dim_insert_counts | fact_insert_counts, reject_counts, row_counts
    )
    log.info("transformed batches %s: %s", batches, report)
    return report


def validate_staging(
    warehouse: Warehouse, batches: Batches = None
) -> StagingValidation:
    """Validate `batches` (default: all open) against the facts without modifying any table.

    The result is materialized in the caller's `scratch_space` and is usable until that exits.
    """
    with warehouse.transaction() as txn:
        return _validate_batches(txn, batches)


def quarantine_staging_rows(
    warehouse: Warehouse,
    *,
    conflicts: bool = False,
    inspection: StagingValidation | None = None,
) -> dict[str, RejectCounts]:
    """Record the invalid rows of all open batches as rejects; return the counts by fact table.

    With `conflicts`, rows that conflict resolution would discard are recorded too, and all rejects
    are taken from `inspection` if it is still valid.
    """
    with scratch_space(warehouse.spark), warehouse.transaction() as txn:
        batches = get_open_batches(txn)
        if conflicts and inspection and inspection.holds_for(txn):
            rejects_df = inspection.rejects
        else:
            classified = assess_feeds(txn, batches, (PRICES, ECON) if conflicts else ())
            rejects_df = _find_rejects(txn, batches, classified)
        return _record_rejects(txn, rejects_df, batches)


def count_rows(draft: Transaction, tables: Collection[Table]) -> dict[str, int]:
    """Return each table's row count, scanning only tables with a missing or stale cached count."""
    counts = {
        table.name: _get_cached_row_count(draft, table, draft.stamp(table))
        for table in tables
    }
    if uncached_tables := [table for table in tables if counts[table.name] is None]:
        counts.update(count_tables(draft, uncached_tables))
    for table in uncached_tables:
        draft.marks[_row_count_metadata_key(table)] = {
            draft.stamp(table): counts[table.name]
        }
    return counts


def update_cached_row_count(
    draft: Transaction, table: Table, previous_stamp: str, added: int = 0
) -> None:
    """Carry the row count cached at `previous_stamp` forward, plus `added`, to avoid a rescan.

    Only valid if rows have just been moved or appended since that stamp.
    """
    if (count := _get_cached_row_count(draft, table, previous_stamp)) is not None:
        draft.marks[_row_count_metadata_key(table)] = {
            draft.stamp(table): count + added
        }


def _load_dimensions_and_assess_news(
    draft: Transaction, batches: Batches, fed: Collection[Feed]
) -> tuple[dict[str, int], dict[Feed, ClassifiedRows]]:
    """Load dimensions before classifying news, as new securities can unblock pending articles."""
    dim_insert_counts = load_dimensions(draft, batches, fed)
    return dim_insert_counts, assess_feeds(
        draft, batches, [NEWS] if NEWS in fed else []
    )


def _collect_batch_ids(fed: Mapping[Feed, set[int]]) -> list[int]:
    return sorted(set().union(*fed.values()))


def _get_validation_signature(version: Version, batches: Batches) -> tuple:
    stamps = [version.stamp(table) for table in IMPORTED_TABLES]
    return (
        None if batches is None else sorted(batches),
        finished_batches(version),
        stamps,
    )


def _validate_batches(draft: Transaction, batches: Batches) -> StagingValidation:
    batches_by_feed = get_batches_by_feed(draft, batches, only_open=batches is None)
    batch_ids = _collect_batch_ids(batches_by_feed)
    classified = assess_feeds(
        draft, batch_ids, [feed for feed in batches_by_feed if feed is not NEWS]
    )
    rejects_df = materialize_as_parquet(_find_rejects(draft, batch_ids, classified))
    return StagingValidation(
        _get_validation_signature(draft, batches),
        batches_by_feed,
        classified,
        rejects_df,
    )


def _require_clean_staging(
    draft: Transaction, batches: Batches, inspection: StagingValidation | None
) -> StagingValidation:
    """Return an up-to-date validation result, raising if any of its rejects is not yet recorded."""
    if not (inspection and inspection.holds_for(draft, batches)):
        inspection = _validate_batches(draft, batches)
    new_reject_counts = _record_rejects(
        draft, inspection.rejects, _collect_batch_ids(inspection.fed)
    )
    if any(map(any, new_reject_counts.values())):
        raise DirtyStagingError(new_reject_counts)
    return inspection


def _find_rejects(
    draft: Transaction, batches: Batches, classified: Mapping[Feed, ClassifiedRows]
) -> DataFrame:
    """Union the rejects of the `classified` daily feeds with the other feeds' invalid rows."""
    reject_dfs = [result.rejects for result in classified.values() if result.rejects]
    for feed in FEEDS:
        if feed not in classified:
            reject_dfs.append(bad_rows(draft.read(feed.staging, batches), feed))
    return union_all(reject_dfs)


def _record_rejects(
    draft: Transaction, rejects_df: DataFrame, batches: Batches
) -> dict[str, RejectCounts]:
    return count_rejects(append_rejects(draft, [rejects_df], batches))


def _row_count_metadata_key(table: Table) -> str:
    return f"row_count.{table.name}"


def _get_cached_row_count(draft: Transaction, table: Table, stamp: str) -> int | None:
    return draft.marks.get(_row_count_metadata_key(table), {}).get(stamp)
