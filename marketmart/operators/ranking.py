"""Deduplication, ranking and row numbering that avoid sorting a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftleft,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from marketmart.operators.joins import lookup_join

# Number of independent sequences used to number rows: one per hash bucket, or one per partition.
_HASH_BUCKETS = 1 << 16
_MAX_PARTITIONS = 1 << 21

# Each ranking bucket spans about 0.1% of its values' magnitude, so the full decimal(18,4) range
# needs fewer than 65,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the lowest `order` per key, deduplicating map-side before the shuffle."""
    return _pick_per_key(df, keys, min_by, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the highest `order` per key, deduplicating map-side before the shuffle."""
    return _pick_per_key(df, keys, max_by, order)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable, order: Column
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(non_key_struct, order).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `place`.

    Spark also pushes limits of up to 1,000 into each map task, so a skewed group shuffles `k` rows
    per task instead of all its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows overall, with a 1-based `place` computed after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("place", row_number)


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a higher decimal `value_col`."""
    ranks = _count_preceding_rows(df, group_cols, [value_col], desc).withColumn(
        output_col, col("_ahead") + 1
    )
    return lookup_join(df, ranks.drop("_ahead"), [*group_cols, value_col])


def number_ascending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    key_col: str,
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number per group, ordered by `value_col`, then by a unique integer `key_col`.

    Ties are partitioned by key range, so even a skewed value is distributed across tasks.
    """
    ranged_df = df.withColumn("_range", floor(col(key_col) / _HASH_BUCKETS))
    partition_cols = [*group_cols, value_col, "_range"]
    local_index = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(key_col)) - 1
    )
    return (
        ranged_df.withColumn(output_col, local_index)
        .join(
            _count_preceding_rows(ranged_df, group_cols, [value_col, "_range"], asc),
            partition_cols,
        )
        .select(*df.columns, (col("_ahead") + col(output_col)).alias(output_col))
    )


def _count_preceding_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    direction: Callable,
) -> DataFrame:
    """Count the rows that precede each distinct value of `order_cols` in its group, as `_ahead`.

    Ties are aggregated first. The distinct values are then ranked within logarithmic buckets of the
    first column, so the per-group running sum only covers a bounded number of bucket totals.
    """
    sort_value = col(order_cols[0]).cast("double")
    bucket = floor(
        signum(sort_value) * log1p(F.abs(sort_value)) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy(*group_cols, *order_cols)
        .agg(count("*").alias("_n"))
        .withColumn("_bucket", bucket)
    )

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        return F.sum("_n").over(window) - col("_n")

    bucket_keys = [*group_cols, "_bucket"]
    offsets = (
        value_counts.groupBy(*bucket_keys)
        .agg(F.sum("_n").alias("_n"))
        .select(*bucket_keys, sum_preceding(group_cols, ["_bucket"]).alias("_offset"))
    )
    return (
        value_counts.withColumn("_ahead", sum_preceding(bucket_keys, order_cols))
        .join(offsets, bucket_keys)
        .select(
            *group_cols, *order_cols, (col("_offset") + col("_ahead")).alias("_ahead")
        )
    )


def add_surrogate_key(
    df: DataFrame, key_col: str, *, above: int, identity: Sequence[str]
) -> DataFrame:
    """Add a surrogate key column of unique integers greater than `above`.

    Rows are hashed into buckets by their `identity` columns, and the buckets' sequences interleave.
    This avoids a global sort and is deterministic across retries, but leaves gaps in the keys.
    """
    bucket = pmod(xxhash64(*identity), lit(_HASH_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*identity))
        .cast("bigint")
        - 1
    )
    return df.withColumn(key_col, row_index * _HASH_BUCKETS + bucket + (above + 1))


def add_surrogate_key_by_partition(
    df: DataFrame, key_col: str, *, above: int
) -> DataFrame:
    """Like `add_surrogate_key`, but with one sequence per partition to avoid a shuffle.

    A retried task may assign different keys. The keys are unique only if the task that generates
    them also writes them, with no shuffle in between.
    """
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() - shiftleft(
        partition_id.cast("bigint"), 33
    )
    key = when(
        partition_id < _MAX_PARTITIONS,
        row_index * _MAX_PARTITIONS + partition_id + (above + 1),
    )
    return df.withColumn(
        key_col, key.otherwise(raise_error("too many partitions to number"))
    )
