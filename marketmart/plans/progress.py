"""Tracking of which staged batches still need to be transformed.

Staging is never truncated. Recording the finished batches lets a load read only the new ones, so
its cost scales with the size of the run rather than with the warehouse's history.
"""

from collections.abc import Collection, Iterable

from pyspark.sql.functions import expr

from marketmart.model.feeds import FEEDS, Feed
from marketmart.operators.frames import is_none_of, union_all
from marketmart.runtime import Totals
from marketmart.sources.warehouse import Transaction, Version

# The ids of the staged batches that a step processes; None means all batches.
Batches = Collection[int] | None

_FINISHED_BATCHES_KEY = "finished_batches"
_WITHDRAWN_BATCHES_KEY = "withdrawn_batches"


def get_batches_by_feed(
    version: Version, batches: Batches = None, *, only_open: bool = False
) -> dict[Feed, set[int]]:
    """Return the staged batch ids of each feed, omitting feeds that have none."""
    feeds = [feed for feed in FEEDS if version.folders_of(feed.staging)]
    if not feeds:
        return {}
    staged_df = union_all(
        version.read(feed.staging, batches).selectExpr(
            f"'{feed.name}' AS feed", "batch_id"
        )
        for feed in feeds
    )
    if only_open:
        staged_df = staged_df.filter(is_none_of("batch_id", finished_batches(version)))
    agg_exprs = {
        f.name: expr(f"collect_set(if(feed = '{f.name}', batch_id, NULL))")
        for f in feeds
    }
    ids_by_feed = Totals(**agg_exprs).gather(staged_df)
    return {
        feed: set(ids_by_feed[feed.name]) for feed in feeds if ids_by_feed[feed.name]
    }


def get_last_batch_id(version: Version) -> int:
    """Return the highest batch id in use, or 0. Ids of retracted or compacted batches stay reserved."""
    recorded_ids = [*finished_batches(version), *withdrawn_batches(version)]
    return max([*recorded_ids, *get_open_batches(version)], default=0)


def get_open_batches(version: Version) -> list[int]:
    """Return the ids of staged batches that are not fully loaded, in ascending order."""
    return sorted(set().union(*get_batches_by_feed(version, only_open=True).values()))


def finished_batches(version: Version) -> list[int]:
    """Return the ids of fully loaded batches, in ascending order."""
    return version.marks.get(_FINISHED_BATCHES_KEY, [])


def mark_batches_finished(txn: Transaction, batches: Iterable[int]) -> None:
    """Record batches as loaded."""
    txn.marks[_FINISHED_BATCHES_KEY] = sorted({*finished_batches(txn), *batches})


def reopen_batches(txn: Transaction, batches: Iterable[int]) -> None:
    """Reopen batches that received late-arriving rows, so that the next load reprocesses them."""
    txn.marks[_FINISHED_BATCHES_KEY] = sorted(
        set(finished_batches(txn)).difference(batches)
    )


def withdrawn_batches(version: Version) -> list[int]:
    """Return the ids of retracted batches, in ascending order."""
    return version.marks.get(_WITHDRAWN_BATCHES_KEY, [])


def mark_batch_withdrawn(txn: Transaction, batch_id: int) -> None:
    """Record a batch as retracted, so that staging ignores it from now on."""
    txn.marks[_WITHDRAWN_BATCHES_KEY] = sorted({*withdrawn_batches(txn), batch_id})
