"""Join helpers: skew-safe lookups, Bloom filter prefiltering, as-of joins, updates and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    last,
    octet_length,
    struct,
    to_json,
    when,
)

from marketmart.runtime import Totals, materialize_as_parquet

_BROADCAST_BYTES = 1 << 26

# The Bloom filter has at most 2^20 64-bit words, and each key sets four bits in one word. The false
# positive rate is under 0.1% with two million keys and about 3% with eight million.
_SCREEN_WORD_BITS = 20
_BLOOM_FILTER_PROBES = 4


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with possibly skewed keys to a lookup with one row per key. Null keys match.

    Spark broadcasts the lookup if its runtime size allows. Otherwise adaptive execution splits a
    skewed key across tasks, but only when both sides come directly from a shuffle, and a lookup
    that was just grouped by its key is not reshuffled. Null-safe equality hashes differently from
    the grouping, which forces dedicated shuffles and keeps skew join optimization available.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def json_size(columns: Sequence[str]) -> Column:
    """Return the columns' size in bytes as JSON, a row size estimate unaffected by compression."""
    return octet_length(to_json(struct(*columns)))


def broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if `size`, the total `json_size` of `rows`, is at most 64 MiB.

    Use this when the other side of the join is expensive to shuffle. Larger inputs are returned
    unchanged, and empty ones get `limit(0)` so that Spark can eliminate the join.
    """
    if not size:
        return rows.limit(0)
    return broadcast(rows) if size <= _BROADCAST_BYTES else rows


def materialize_join_side(rows: DataFrame) -> DataFrame:
    """Materialize a join input and pass its measured size to `broadcast_if_small`."""
    totals = Totals(size=F.sum(json_size(rows.columns)))
    return broadcast_if_small(materialize_as_parquet(rows, totals), totals["size"] or 0)


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in `wanted`, plus some false positives, without shuffling `rows`.

    This is a semi-join reduction: apply it before the exact join of a long history with one batch.
    The keys, which must have the same types on both sides, go into a blocked Bloom filter. Only
    non-zero words are stored, so the filter is small for few keys, bounded for any number, and
    always broadcast. More keys only raise the false positive rate. With none, `rows` is not read.
    """
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index_sql = f"{hash_sql} & {(1 << _SCREEN_WORD_BITS) - 1}"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {_SCREEN_WORD_BITS + 6 * probe}) & 63))"
        for probe in range(_BLOOM_FILTER_PROBES)
    )
    bloom_df = wanted.groupBy(expr(f"{word_index_sql} AS _word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    might_contain = expr(f"({word_index_sql}) = _word AND (({mask_sql}) & ~_bits) = 0")
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `existing_df`. Keys may be skewed on both sides.

    Existing keys go through `prefilter_by_keys` first, so the shuffle size scales with `rows`
    rather than `existing_df`.
    """
    candidates_df = prefilter_by_keys(existing_df.select(*keys), rows, keys)
    return lookup_join(rows, candidates_df.distinct(), keys, "left_anti")


def asof_join(
    rows: DataFrame,
    timeline_df: DataFrame,
    key: str,
    time_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest `timeline_df` entry for its key at or before its time.

    With `forward`, match the earliest entry at or after that time. Unmatched rows get nulls.
    Both sides are unioned and sorted once, avoiding a range join. All rows for a key go to one
    task, so reduce both sides to one row per key and day first.
    """
    value_cols = [name for name in timeline_df.columns if name not in (key, time_col)]
    entries_df = timeline_df.select(key, time_col, struct(*value_cols).alias("_entry"))
    time_order = desc(time_col) if forward else asc(time_col)
    running_window = (
        Window.partitionBy(key)
        .orderBy(time_order, asc_nulls_last("_entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(entries_df, allowMissingColumns=True)
        .withColumn("_match", last("_entry", ignorenulls=True).over(running_window))
        .filter(col("_entry").isNull())
        .select(*rows.columns, "_match.*")
    )


def update_from(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching `target` rows with the non-key columns of `changes`, including nulls."""
    update_cols = [name for name in changes.columns if name not in keys]
    updates_df = changes.select(*keys, struct(*update_cols).alias("_new"))
    new_row = col("_new")
    assignments = {
        name: when(new_row.isNull(), col(name)).otherwise(new_row[name])
        for name in update_cols
    }
    return (
        target.join(updates_df, list(keys), "left")
        .withColumns(assignments)
        .select(*target.columns)
    )


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `rows` into `target`, replacing rows with matching keys and inserting the rest."""
    unchanged_df = target.join(rows.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(rows.select(*target.columns))
