"""Sequential, resumable loading of a backlog of staged batches.

Unlike `transform_staging`, which runs in a single transaction, this commits each phase together
with a checkpoint of the batch's progress. A restart therefore repeats at most one phase.
"""

from collections.abc import Container, Iterator
from typing import NamedTuple

from marketmart.model.feeds import ECON, FEEDS, NEWS, PRICES
from marketmart.operators.frames import literal_frame
from marketmart.plans import loads
from marketmart.plans.merging import compact_if_due
from marketmart.plans.progress import mark_batches_finished, get_open_batches
from marketmart.plans.transform import (
    assess_feeds,
    count_rows,
    update_cached_row_count,
    load_dimensions,
    load_facts,
)
from marketmart.quality.constraints import deferred_constraints
from marketmart.runtime import scratch_space
from marketmart.schema import DIM_SECURITY, LOAD_LOG, MEMBER_TABLES, STAR_TABLES
from marketmart.sources.warehouse import Transaction, Warehouse

# The phases of a batch. The last one loads news and observations and writes the load log.
DIMENSIONS = "dimensions"
PRICE_FACTS = "price_facts"
FINISHED = "finished"

# Loads only append to these tables, so their row counts can be updated incrementally. Loads may
# also rewrite stored observations, so those are recounted whenever they change.
_APPENDED_TABLES = (*MEMBER_TABLES, PRICES.fact, NEWS.fact)


class CommittedPhase(NamedTuple):
    """A phase of a batch that has been committed."""

    batch_id: int
    phase: str


def run_backlog_phases(warehouse: Warehouse) -> Iterator[CommittedPhase]:
    """Load the open batches in ascending order, yielding after each commit.

    The caller may stop at any point; a later call resumes from the last commit.
    """
    for batch_id in get_open_batches(warehouse.current()):
        phase = None
        while phase != FINISHED:
            with scratch_space(warehouse.spark), warehouse.transaction() as txn:
                phase = _run_next_phase(txn, batch_id)
            yield CommittedPhase(batch_id, phase)
        compact_if_due(warehouse)


def load_backlog(warehouse: Warehouse) -> list[int]:
    """Load all open batches in ascending order and return their ids. Row counts go to the load log."""
    return [
        batch_id
        for batch_id, phase in run_backlog_phases(warehouse)
        if phase == FINISHED
    ]


def _run_next_phase(txn: Transaction, batch_id: int) -> str:
    checkpoint_key = f"added_rows.{batch_id}"
    batch_counts = txn.marks.setdefault(checkpoint_key, {})
    previous_stamps = {table: txn.stamp(table) for table in _APPENDED_TABLES}
    with deferred_constraints():
        phase, phase_counts = _load_next_tables(txn, batch_id, batch_counts)
    batch_counts.update(phase_counts)
    for table, stamp in previous_stamps.items():
        update_cached_row_count(txn, table, stamp, phase_counts.get(table.name, 0))
    if phase == FINISHED:
        total_counts = count_rows(txn, STAR_TABLES)
        log_entries = [
            (batch_id, name, batch_counts[name], total)
            for name, total in total_counts.items()
        ]
        txn.append(
            LOAD_LOG,
            literal_frame(txn.spark, LOAD_LOG.columns, log_entries).coalesce(1),
        )
        del txn.marks[checkpoint_key]
        mark_batches_finished(txn, [batch_id])
    return phase


def _load_next_tables(
    txn: Transaction, batch_id: int, loaded_tables: Container[str]
) -> tuple[str, dict[str, int]]:
    """Run the first phase not in `loaded_tables`; return the phase and its inserted row counts."""
    if DIM_SECURITY.name not in loaded_tables:
        return DIMENSIONS, load_dimensions(txn, [batch_id], FEEDS)
    if PRICES.fact.name not in loaded_tables:
        inserted = loads.load_daily_facts(txn, PRICES, [batch_id]).added
        return PRICE_FACTS, {PRICES.fact.name: inserted.count}
    remaining_feeds = (NEWS, ECON)
    row_counts, _ = load_facts(
        txn, [batch_id], assess_feeds(txn, [batch_id], remaining_feeds)
    )
    return FINISHED, {
        feed.fact.name: row_counts[feed.fact.name] for feed in remaining_feeds
    }
