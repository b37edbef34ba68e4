"""Individual load steps. Each is idempotent and runs in an open transaction, `draft`.

New rows are validated against their table's constraints before the transaction commits, so a
violation fails the load before anything reaches the warehouse.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from marketmart.functions.dates import load_timestamp
from marketmart.learning.sentiment import score_with_stored_model
from marketmart.model import changes, dimensions, facts
from marketmart.model.cleaning import bad_rows, profile_staged_rows
from marketmart.model.feeds import ECON, NEWS, PRICES, Feed
from marketmart.model.star import LATEST_BARS_MARK, get_latest_two_days
from marketmart.operators.frames import union_all
from marketmart.operators.incremental import read_history_since_change
from marketmart.operators.joins import broadcast_if_small, json_size, upsert
from marketmart.plans.progress import Batches
from marketmart.plans.rejects import append_rejects
from marketmart.plans.waiting import get_ready_articles, update_pending_news
from marketmart.quality.constraints import enforce_constraints
from marketmart.runtime import Totals, run_in_parallel, materialize_as_parquet
from marketmart.schema import DIM_DATE, LATEST_BARS, PENDING_NEWS, Table
from marketmart.settings import CALENDAR_END, CALENDAR_START
from marketmart.sources.warehouse import Transaction
from marketmart.sources.writes import (
    InsertResult,
    highest_key,
    insert_with_surrogate_keys,
    insert_rows,
    empty_insert_result,
    update_rows,
)

# The date range that the calendar dimension was last populated for.
_CALENDAR_MARK = "calendar_covers"
# High-water mark: the highest observation id whose stored `change_percent` is up to date.
_CHANGES_MARK = "changes_cover_id"

# At this many staged rows, sorting them with their days' facts costs more than a few extra jobs.
_LARGE_RUN_ROWS = 1 << 17


class FactLoadResult(NamedTuple):
    """The facts that a step inserted and the rejects that it recorded."""

    added: InsertResult
    rejects: DataFrame


class ClassifiedRows(NamedTuple):
    """Staged rows classified into `new` rows and `rejects`, each None if there are none."""

    new: DataFrame | None
    rejects: DataFrame | None


def load_calendar(
    draft: Transaction, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> InsertResult:
    """Insert the missing dates from `first` to `last` into the calendar dimension."""
    date_range = f"{first}/{last}"
    if draft.marks.get(_CALENDAR_MARK) == date_range:
        return empty_insert_result(draft, DIM_DATE)
    draft.marks[_CALENDAR_MARK] = date_range
    return insert_rows(
        draft,
        DIM_DATE,
        dimensions.build_missing_dates(draft.read(DIM_DATE), first, last),
    )


def load_securities(draft: Transaction, batches: Batches = None) -> InsertResult:
    """Insert new symbols from staged prices into the security dimension."""
    return _load_members(draft, PRICES, dimensions.new_securities, batches)


def load_indicators(draft: Transaction, batches: Batches = None) -> InsertResult:
    """Insert new staged series into the indicator dimension."""
    return _load_members(draft, ECON, dimensions.new_indicators, batches)


def load_daily_facts(
    draft: Transaction, feed: Feed, batches: Batches = None
) -> FactLoadResult:
    """Append the staged bars or observations whose dimension member and date are not stored yet.

    The dimension must be loaded first. Invalid rows and rows discarded during conflict resolution
    are written to the rejects table.
    """
    return load_classified_rows(draft, feed, assess(draft, feed, batches), batches)


def load_news(
    draft: Transaction, batches: Batches = None, *, dedupe: bool = False
) -> FactLoadResult:
    """Append the staged articles whose URL is not stored yet.

    Securities must be loaded first. An article with an unknown symbol stays pending until the first
    load in which that symbol exists. With `dedupe`, each URL is loaded once per symbol. If the
    warehouse has a trained sentiment model, the new articles are scored with it.
    """
    return load_classified_rows(
        draft, NEWS, assess(draft, NEWS, batches), batches, dedupe=dedupe
    )


def assess(draft: Transaction, feed: Feed, batches: Batches = None) -> ClassifiedRows:
    """Classify a feed's staged rows as new or rejected, comparing them with its facts only once.

    The fact scan is limited to the staged dates or, for news, prefiltered by the staged URLs.
    Dimensions need not be loaded yet, except for news with explicit `batches`: pending articles
    from other batches are picked up only if their securities are loaded.
    """
    staged_df = draft.read(feed.staging, batches)
    if feed is not NEWS:
        return assess_days(draft, feed, staged_df)
    candidates_df = staged_df
    if batches is not None and draft.folders_of(PENDING_NEWS):
        candidates_df = staged_df.unionByName(get_ready_articles(draft, batches))
    unseen_df = facts.find_unseen_articles(candidates_df, draft.read(NEWS.fact))
    return ClassifiedRows(materialize_as_parquet(unseen_df), bad_rows(staged_df, NEWS))


def assess_days(draft: Transaction, feed: Feed, staged_df: DataFrame) -> ClassifiedRows:
    """Classify any DataFrame of staged bars or observations; see `assess`."""
    staged_df, date_keys, row_count = profile_staged_rows(staged_df, feed)
    stored_df = draft.read(feed.fact, date_keys)
    dim_df = draft.read(feed.dimension)
    reject_day_size = when(
        col("has_rejects"), json_size([*feed.member_day, *feed.measures])
    )
    metrics = Totals(any_new=F.max("is_new"), suspect_bytes=F.sum(reject_day_size))
    days_df = facts.classify_staged_days(
        staged_df, stored_df, dim_df, feed, is_large=row_count >= _LARGE_RUN_ROWS
    )
    days_df = materialize_as_parquet(days_df, metrics)
    rejects_df = None
    if size_bytes := metrics["suspect_bytes"]:
        reject_days_df = broadcast_if_small(
            facts.get_days_with_rejects(days_df, feed), size_bytes
        )
        rejects_df = facts.get_rejected_rows(staged_df, reject_days_df, feed)
    return ClassifiedRows(
        days_df.filter("is_new") if metrics["any_new"] else None, rejects_df
    )


def load_classified_rows(
    draft: Transaction,
    feed: Feed,
    classified: ClassifiedRows,
    batches: Batches = None,
    *,
    dedupe: bool = False,
) -> FactLoadResult:
    """Insert the new rows and append the rejects in parallel."""
    insert_step = partial(
        insert_new, draft, feed, classified.new, batches, dedupe=dedupe
    )
    reject_step = partial(list_assessed_rejects, draft, [classified], batches)
    return FactLoadResult(*run_in_parallel(draft.spark, (insert_step, reject_step)))


def list_assessed_rejects(
    draft: Transaction, feeds: Iterable[ClassifiedRows], batches: Batches
) -> DataFrame:
    """Append the rejects of several classified feeds in a single write; see `append_rejects`."""
    return append_rejects(
        draft,
        [classified.rejects for classified in feeds if classified.rejects],
        batches,
    )


def insert_new(
    draft: Transaction,
    feed: Feed,
    new: DataFrame | None,
    batches: Batches,
    *,
    dedupe: bool = False,
) -> InsertResult:
    """Append the facts that `assess` classified as `new` for `batches`. See `load_news` for `dedupe`."""
    if new is None:
        return empty_insert_result(draft, feed.fact)
    dim_df = draft.read(feed.dimension)
    if feed is not NEWS:
        return insert_daily_facts(
            draft, feed, facts.with_member_keys(new, dim_df, feed)
        )
    steps = (
        lambda: insert_articles(
            draft, facts.build_article_facts(new, dim_df, dedupe=dedupe)
        ),
        lambda: update_pending_news(draft, new, batches),
    )
    return run_in_parallel(draft.spark, steps)[0]


def insert_articles(draft: Transaction, rows: DataFrame) -> InsertResult:
    """Append the output of `facts.build_article_facts`, adding sentiment and a load timestamp."""
    scored_df = score_with_stored_model(rows, draft).withColumn(
        "created_at", load_timestamp()
    )
    return _validate_added_rows(
        draft, NEWS.fact, insert_rows(draft, NEWS.fact, scored_df)
    )


def insert_daily_facts(draft: Transaction, feed: Feed, rows: DataFrame) -> InsertResult:
    """Append keyed bars or observations, adding ids, a load timestamp and missing column defaults."""
    defaults = {"adjusted_close": None, "change_percent": 0}
    missing_cols = {
        name: lit(value) for name, value in defaults.items() if name not in rows.columns
    }
    before = draft.stamp(feed.fact)
    added = insert_with_surrogate_keys(
        draft,
        feed.fact,
        rows.withColumns(missing_cols | {"created_at": load_timestamp()}),
    )
    steps = [partial(_validate_added_rows, draft, feed.fact, added)]
    if feed is PRICES:
        steps.append(partial(keep_newest_bars, draft, before, added.rows))
    return run_in_parallel(draft.spark, steps)[0]


def keep_newest_bars(
    draft: Transaction, before: str, changed: DataFrame | None = None
) -> None:
    """Refresh `LATEST_BARS`, given the price fact table's version stamp from `before` the write.

    `changed` holds the bars that were inserted or whose close was updated, if any. When it is
    given and `LATEST_BARS` was already stale, the table is rebuilt from the full history.
    """
    refreshed_stamp = draft.marks.get(LATEST_BARS_MARK)
    current_stamp = draft.stamp(PRICES.fact)
    if refreshed_stamp == current_stamp or (
        changed is None and refreshed_stamp != before
    ):
        return
    if refreshed_stamp != before:
        draft.replace(LATEST_BARS, get_latest_two_days(draft.read(PRICES.fact)))
    elif changed is not None:
        candidates_df = upsert(draft.read(LATEST_BARS), changed, ["id"])
        draft.replace(LATEST_BARS, get_latest_two_days(candidates_df))
    draft.marks[LATEST_BARS_MARK] = current_stamp


def store_changes(
    draft: Transaction,
    *,
    new: DataFrame | None = None,
    revised: DataFrame | None = None,
) -> InsertResult:
    """Update stored `change_percent` values, and append `new` keyed observations with theirs.

    New observations are unioned with their series' history before the write, so each is written
    once, and a stored row is rewritten only if its change differs. After the first full computation,
    each series is recomputed only from its earliest new observation onward. After updating or
    deleting stored observations, pass their series and dates as `revised`.
    """
    table = ECON.fact
    watermark = draft.marks.get(_CHANGES_MARK)
    changed_dfs = [rows for rows in (new, revised) if rows is not None]
    if watermark is None:
        history_df = draft.read(table)
        should_recompute = True
    else:
        if watermark < highest_key(draft, table):
            changed_dfs.append(draft.read(table).filter(col("id") > watermark))
        if not changed_dfs:
            return empty_insert_result(draft, table)
        changed_keys = union_all(rows.select(*table.unique) for rows in changed_dfs)
        history_df = read_history_since_change(
            partial(draft.read, table), changed_keys, ECON.member_key
        )
        should_recompute = ~col("is_base")
    if new is not None:
        incoming_df = new.select(*table.unique, "value", "source_batch")
        history_df = history_df.unionByName(incoming_df, allowMissingColumns=True)

    is_stored = col("id").isNotNull()
    metrics = Totals(days=collect_set(when(is_stored, col("date_key"))))
    recomputed_df = materialize_as_parquet(
        changes.recompute_changes(history_df, should_recompute), metrics
    )

    def insert_observations() -> InsertResult:
        if new is None:
            return empty_insert_result(draft, table)
        return insert_daily_facts(draft, ECON, recomputed_df.filter(~is_stored))

    updates_df = recomputed_df.filter(is_stored).select("id", "change_percent")
    update_observations = partial(
        update_rows, draft, table, updates_df, metrics["days"]
    )
    added, _ = run_in_parallel(draft.spark, (insert_observations, update_observations))
    draft.marks[_CHANGES_MARK] = highest_key(draft, table)
    return added


def store_pending_changes(draft: Transaction) -> None:
    """Compute `change_percent` only where it is still zero; see `changes.compute_pending_changes`."""
    pending_df = changes.compute_pending_changes(draft.read(ECON.fact))
    update_rows(draft, ECON.fact, pending_df.select("id", "date_key", "change_percent"))
    draft.marks.pop(_CHANGES_MARK, None)


def _load_members(
    draft: Transaction,
    feed: Feed,
    find_new_members: Callable[[DataFrame, DataFrame], DataFrame],
    batches: Batches,
) -> InsertResult:
    table = feed.dimension
    new = find_new_members(draft.read(feed.staging, batches), draft.read(table))
    added = insert_with_surrogate_keys(
        draft, table, new.withColumn("created_at", load_timestamp())
    )
    return _validate_added_rows(draft, table, added)


def _validate_added_rows(
    draft: Transaction, table: Table, added: InsertResult
) -> InsertResult:
    if added.count:
        enforce_constraints(added.rows, table, draft)
    return added
