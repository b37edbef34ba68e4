"""Incremental reads that scan only the history affected by a set of changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from marketmart.functions.dates import date_keys_before, date_keys_from
from marketmart.operators.joins import prefilter_by_keys
from marketmart.operators.ranking import last_per_key
from marketmart.runtime import Totals, materialize_as_parquet

# Long enough to include the previous row of a daily, weekly, monthly or quarterly series.
_LOOKBACK_MONTHS = 4

# Reads a table's rows for a range of date keys, pruning other files where possible.
DateRangeReader = Callable[[range], DataFrame]


def lookback_start_key(date_key: int) -> int:
    """Return a date key a few months earlier, far enough to cover most members' previous row."""
    year, month = divmod(date_key // 100, 100)
    year, month = divmod(12 * year + month - 1 - _LOOKBACK_MONTHS, 12)
    return min(10000 * year + 100 * (month + 1), date_key)


def read_recent_with_fallback(
    reader: DateRangeReader,
    cutoff_key: int,
    key_col: str,
    find_fallback_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read rows from `cutoff_key` onward, plus older rows for keys that need more history.

    `find_fallback_keys` derives those keys from the recent rows. Older rows for a few other keys
    may be included as false positives. Filtering happens map-side in the same plan, so the rest of
    the history is never sorted or shuffled. With no fallback keys, it is not read at all.
    """
    recent_df = reader(date_keys_from(cutoff_key))
    return recent_df.union(
        prefilter_by_keys(
            reader(date_keys_before(cutoff_key)),
            find_fallback_keys(recent_df),
            [key_col],
        )
    )


def read_history_since_change(
    reader: DateRangeReader, changes_df: DataFrame, key_col: str
) -> DataFrame:
    """Read each changed key's rows from its earliest changed date onward, plus the preceding row.

    That baseline row is flagged `is_base`. The few months before the earliest change are searched
    first. Older history is read only for keys with no baseline there, and skipped if there are no
    such keys, so the cost scales with the changes rather than the table's age.

    Args:
        reader: Returns rows with `key_col` and `date_key`. Within a day, the highest `id` is last.
        changes_df: The `key_col` and `date_key` of each change.
    """
    date_key = col("date_key")
    start_key = col("start")
    start_stats = Totals(first=F.min("start"))
    starts_df = materialize_as_parquet(
        changes_df.groupBy(key_col).agg(F.min(date_key).alias("start")), start_stats
    )
    if not start_stats["count"]:
        return reader(range(0)).limit(0).withColumn("is_base", lit(False))

    cutoff_key = lookback_start_key(start_stats["first"])
    recent_df = reader(date_keys_from(cutoff_key))
    matched_df = recent_df.join(starts_df, key_col)
    baseline_stats = Totals()
    sort_key = struct(
        *(name for name in ("date_key", "id") if name in recent_df.columns)
    )
    baselines_df = materialize_as_parquet(
        last_per_key(matched_df.filter(date_key < start_key), [key_col], sort_key),
        baseline_stats,
    )
    if baseline_stats["count"] < start_stats["count"]:
        no_baseline_df = materialize_as_parquet(
            starts_df.join(baselines_df, key_col, "left_anti")
        )
        older_df = (
            reader(date_keys_before(cutoff_key))
            .join(no_baseline_df, key_col)
            .filter(date_key < start_key)
        )
        baselines_df = baselines_df.unionByName(
            last_per_key(older_df, [key_col], sort_key)
        )
    affected_df = matched_df.filter(date_key >= start_key).unionByName(baselines_df)
    return affected_df.select(
        *recent_df.columns, (date_key < start_key).alias("is_base")
    )
