"""Keyed writes to warehouse tables: inserts with surrogate keys, updates, upserts and deletes."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from marketmart.operators.frames import literal_frame, union_all
from marketmart.operators.joins import update_from, upsert
from marketmart.operators.ranking import add_surrogate_key
from marketmart.runtime import Totals, materialize_as_parquet
from marketmart.schema import Table
from marketmart.sources.layout import FILE, collect_file_paths
from marketmart.sources.warehouse import Transaction, Version


class InsertResult(NamedTuple):
    """The rows inserted by one write, read from storage, and their count."""

    rows: DataFrame
    count: int


def empty_insert_result(version: Version, table: Table) -> InsertResult:
    """Return an empty result for a skipped insert."""
    return InsertResult(literal_frame(version.spark, table.stored_columns), 0)


def _max_key_metadata_key(table: Table) -> str:
    return f"highest_key.{table.name}"


def highest_key(version: Version, table: Table) -> int:
    """Return the maximum primary key assigned, at least 0. Only imported tables need a scan."""
    return _get_max_keys(version, [table])[table]


def cache_max_keys(draft: Transaction, tables: Sequence[Table]) -> None:
    """Cache each table's `highest_key` ahead of inserts, computing them all in a single pass."""
    for table, max_key in _get_max_keys(draft, tables).items():
        draft.marks[_max_key_metadata_key(table)] = max_key


def _get_max_keys(version: Version, tables: Sequence[Table]) -> dict[Table, int]:
    max_keys = {
        table: version.marks.get(_max_key_metadata_key(table)) for table in tables
    }
    if uncached := [
        table
        for table in tables
        if max_keys[table] is None and version.folders_of(table)
    ]:
        keys_df = union_all(
            version.read(table)
            .select(lit(table.name), table.primary_key)
            .toDF("name", "key")
            for table in uncached
        )
        agg_exprs = {
            t.name: expr(f"max(if(name = '{t.name}', key, 0))") for t in uncached
        }
        totals = Totals(**agg_exprs).gather(keys_df)
        max_keys.update({table: totals[table.name] for table in uncached})
    return {table: max(max_key or 0, 0) for table, max_key in max_keys.items()}


def insert_rows(draft: Transaction, table: Table, rows: DataFrame) -> InsertResult:
    """Append rows that already have a primary key."""
    draft.marks.pop(_max_key_metadata_key(table), None)
    totals = Totals()
    return InsertResult(draft.append(table, rows, totals), totals["count"])


def insert_with_surrogate_keys(
    draft: Transaction, table: Table, rows: DataFrame
) -> InsertResult:
    """Append rows with new surrogate keys greater than all previously assigned keys.

    Dimension keys are deterministic across reruns. Keys for fact and staging rows are assigned by
    the write tasks.
    """
    key_col = table.primary_key
    max_key = highest_key(draft, table)
    totals = Totals(highest=F.max(key_col))
    if table.arranged_by:
        inserted_df = draft.append(table, rows, totals, keys_above=max_key)
    else:
        keyed_df = add_surrogate_key(
            rows, key_col, above=max_key, identity=table.unique
        )
        inserted_df = draft.append(table, keyed_df, totals)
    draft.marks[_max_key_metadata_key(table)] = totals["highest"] or max_key
    return InsertResult(inserted_df, totals["count"])


def update_rows(
    draft: Transaction,
    table: Table,
    changes: DataFrame,
    days: Collection[int] | None = None,
) -> DataFrame:
    """Update columns of existing rows and return the changes.

    `changes` holds the primary key, the new values and, for a date-keyed table, the `date_key`. For
    such tables, only files with an updated row are rewritten, including attached files. Pass the
    affected date keys as `days` if `changes` is already materialized and so is cheap to reread.
    """
    return _apply_merge(draft, table, changes, days, update_from, [table.primary_key])


def upsert_rows(draft: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Upsert full rows on the table's natural key and return them.

    For date-keyed tables, only files with a replaced row are rewritten.
    """
    return _apply_merge(draft, table, rows, None, upsert, table.unique)


def delete_rows(draft: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Delete the rows matching `rows`, keyed as in `update_rows`, and return the input rows."""

    def anti_join(
        target_df: DataFrame, deletes_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return target_df.join(deletes_df.select(*keys), list(keys), "left_anti")

    return _apply_merge(draft, table, rows, None, anti_join, [table.primary_key])


def _apply_merge(
    draft: Transaction,
    table: Table,
    rows: DataFrame,
    days: Collection[int] | None,
    merge_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    if days is None:
        totals = Totals(days=collect_set("date_key" if table.is_dated else lit(0)))
        rows, days = materialize_as_parquet(rows, totals), totals["days"]
    if days and table.is_dated:
        affected_files = _find_files_with_keys(draft, table, days, rows, keys)
        draft.rewrite(
            table, affected_files, lambda target_df: merge_fn(target_df, rows, keys)
        )
    elif days:
        draft.replace(table, merge_fn(draft.read(table), rows, keys))
    return rows


def _find_files_with_keys(
    version: Version,
    table: Table,
    days: Collection[int],
    rows: DataFrame,
    keys: Sequence[str],
) -> list[str]:
    """Return the files containing any key in `rows`, scanning only the key columns for `days`."""
    if not version.folders_of(table):
        return []
    target_keys_df = version.read_located(table, days).select(*keys, FILE)
    return collect_file_paths(
        target_keys_df.join(rows.select(*keys), list(keys), "left_semi")
    )
