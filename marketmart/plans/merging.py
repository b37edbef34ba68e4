"""Compaction of the small files produced by frequent loads.

Every load adds a write folder to each table it has rows for. Periodic compaction keeps a table's
file count proportional to its size rather than to the number of loads. The data is unchanged.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql.functions import col

from marketmart import schema
from marketmart.plans.loads import keep_newest_bars
from marketmart.plans.transform import update_cached_row_count
from marketmart.runtime import run_in_parallel
from marketmart.schema import FACT_PRICES, FACT_TABLES, Table
from marketmart.sources.layout import FILE_BYTES, as_archive_table, collect_file_paths
from marketmart.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# One day of hourly loads.
WRITES_PER_COMPACTION = 24
_SMALL_FILE_BYTES = 1 << 24

_BATCH_TABLES = (*schema.STAGING_TABLES, schema.RESPONSE_LOG, schema.REJECTS)
_METADATA_TABLES = (schema.STAGED_FILES, schema.PENDING_NEWS, schema.LOAD_LOG)
_COMPACTED_TABLES = (*schema.STAR_TABLES, *_BATCH_TABLES, *_METADATA_TABLES)

# The number of write folders remaining in each table after its last compaction.
_WRITES_MARK = "writes_after_merge"


def compact_if_due(
    warehouse: Warehouse, small_bytes: int = _SMALL_FILE_BYTES
) -> list[str]:
    """Compact tables with `WRITES_PER_COMPACTION` or more new writes, and return their names.

    Runs at the end of each load. No Spark job starts unless a table is due, and a table with only
    large files is checked once per compaction interval rather than after every load.
    """
    with warehouse.transaction() as draft:
        baseline_counts = draft.marks.get(_WRITES_MARK, {})
        due_tables = [
            table
            for table in _COMPACTED_TABLES
            if len(draft.folders_of(table))
            >= baseline_counts.get(table.name, 0) + WRITES_PER_COMPACTION
        ]
        if due_tables:
            _compact_tables(draft, due_tables, small_bytes)
            draft.marks[_WRITES_MARK] = baseline_counts | {
                t.name: len(draft.folders_of(t)) for t in due_tables
            }
    return [table.name for table in due_tables]


def merge_small_folders(
    warehouse: Warehouse, most_folders: int = 1, small_bytes: int = _SMALL_FILE_BYTES
) -> None:
    """Immediately compact every table that has more than `most_folders` write folders."""
    with warehouse.transaction() as draft:
        fragmented_tables = [
            table
            for table in _COMPACTED_TABLES
            if len(draft.folders_of(table)) > most_folders
        ]
        _compact_tables(draft, fragmented_tables, small_bytes)


def _compact_tables(
    draft: Transaction, tables: Sequence[Table], small_bytes: int
) -> None:
    """Compact tables in parallel, keeping the latest bars and cached fact row counts valid."""
    previous_stamps = {table: draft.stamp(table) for table in FACT_TABLES}
    run_in_parallel(
        draft.spark,
        (partial(_compact_small_files, draft, table, small_bytes) for table in tables),
    )
    keep_newest_bars(draft, previous_stamps[FACT_PRICES])
    for table, stamp in previous_stamps.items():
        update_cached_row_count(draft, table, stamp)


def _compact_small_files(draft: Transaction, table: Table, small_bytes: int) -> None:
    """Rewrite a table's files smaller than `small_bytes` in one write. Larger files are not read."""
    small_files = collect_file_paths(
        draft.read_located(table).filter(col(FILE_BYTES) < small_bytes)
    )
    if len(small_files) < 2:
        return
    target_table = as_archive_table(table) if table in _BATCH_TABLES else table
    # Only tables with `arranged_by` are shuffled on write. Rebalance the others to avoid producing
    # one file per read task.
    draft.rewrite(
        target_table,
        small_files,
        lambda df: df if table.arranged_by else df.hint("rebalance"),
    )
    log.info("merged %d small files of %s", len(small_files), table.name)
