"""Sharding by best-fit-decreasing bin packing, keeping each document group in a single shard.

Spark aggregates the groups into a size histogram, and bin packing runs on that histogram on the
driver. Spark then maps each group to a bin by its size and its row number among groups of that
size. The result matches packing the groups one by one, but the driver holds only the histogram and
the shards, both of which are bounded.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from marketmart.llm.best_fit import (
    Placement,
    best_fit_decreasing,
    find_bin_capacity,
    level,
)
from marketmart.llm.corpus import deduplicate_by_id, text_as_bytes
from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize_as_parquet

# Group sizes are rounded up to this many significant bits. Sizes below 16 KiB stay exact, the rest
# grow by 0.013% at most, and the histogram has fewer than 2^13 * 52 entries for any corpus.
_SIZE_BITS = 14
_MAX_SHARDS = 1 << 20
_NUMBERING_BUCKETS = 1 << 12
_PLACEMENT_BLOCK_SIZE = 1 << 10


def assign_shards(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Assign each document a shard and a slot within it, without splitting any group.

    Groups are placed largest first into the shard with the least free space that fits them. A group
    that exceeds the capacity gets its own shard, and groups of equal size are ordered by hash.

    A null text is treated as empty, and null is a valid `group` key. Rows with a null id are
    dropped, duplicate ids are deduplicated (see `deduplicate_by_id`), extra columns are ignored,
    and empty input returns no rows.

    Args:
        capacity: The maximum bytes per shard; as few shards as possible are created.
        shard_count: The number of shards to fill evenly, as an alternative to `capacity`. Shards
            are rebalanced after packing, so one is empty only if there are too few groups.
        group: The grouping key for documents that must share a shard. Defaults to the text.

    Returns:
        The manifest, with one row per document: `doc_id`, `size` (UTF-8 bytes plus one for a
        separator), `checksum` (CRC-32 of the text), and `shard` and `slot`, both zero-based and
        contiguous.
    """
    limits = [limit for limit in (capacity, shard_count) if limit is not None]
    if len(limits) != 1 or limits[0] < 1:
        raise ValueError("give either a positive capacity or a positive shard count")
    text = text_as_bytes()
    group_key = text if group is None else group.cast("string")
    doc_metadata = materialize_as_parquet(
        deduplicate_by_id(documents).select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("checksum"),
            unhex(sha2(group_key, 256)).alias("group"),
        )
    )
    groups = materialize_as_parquet(
        doc_metadata.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    )
    histogram = dict(groups.groupBy("size").count().collect())
    total_bytes = sum(size * count for size, count in histogram.items())
    if (
        min(sum(histogram.values()), shard_count or total_bytes // capacity)
        > _MAX_SHARDS
    ):
        raise ValueError(
            f"that would make over {_MAX_SHARDS} shards; let them be larger"
        )
    placements = best_fit_decreasing(
        histogram, capacity or find_bin_capacity(histogram, shard_count)
    )
    if shard_count:
        placements = level(placements, min(shard_count, sum(histogram.values())))
    assigned = lookup_join(
        doc_metadata, _map_groups_to_shards(groups, placements), ["group"]
    ).drop("group")
    return _add_group_row_numbers(
        materialize_as_parquet(assigned), ["shard"], "doc_id", "slot"
    )


def write_shards(documents: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write documents as Parquet to a new directory, partitioned by shard and sorted by slot.

    A large shard is written by multiple tasks. Existing `shard` and `slot` columns are replaced.
    """
    deduplicated = deduplicate_by_id(documents).drop("shard", "slot")
    assigned = deduplicated.join(manifest.select("doc_id", "shard", "slot"), "doc_id")
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _round_up_size(size: Column) -> Column:
    unit = F.pow(2.0, greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))).cast("long")
    return size + pmod(-size, unit)


def _map_groups_to_shards(
    groups: DataFrame, placements: Sequence[Placement]
) -> DataFrame:
    """Range-join groups to placements by row number, in blocks to avoid skew on common sizes."""
    columns = {
        name: pa.array(
            [getattr(placement, name) for placement in placements], pa.int64()
        )
        for name in Placement._fields
    }
    row_number = col("number")
    first = col("first")
    last = col("end") - 1

    def to_block_id(value: Column) -> Column:
        return floor(value / _PLACEMENT_BLOCK_SIZE)

    placement_blocks = groups.sparkSession.createDataFrame(
        pa.table(columns)
    ).withColumn("block", explode(sequence(to_block_id(first), to_block_id(last))))
    return (
        _add_group_row_numbers(groups, ["size"], "group", "number")
        .withColumn("block", to_block_id(row_number))
        .join(placement_blocks, ["size", "block"])
        .filter(row_number.between(first, last))
        .select("group", col("bin").cast("int").alias("shard"))
    )


def _add_group_row_numbers(
    df: DataFrame, group_cols: list[str], id_col: str, output_col: str
) -> DataFrame:
    """Add contiguous zero-based row numbers within each group, salting to avoid skew."""
    salted = df.withColumn("lane", pmod(xxhash64(id_col), lit(_NUMBERING_BUCKETS)))
    salted_keys = [*group_cols, "lane"]
    offset = F.sum("count").over(Window.partitionBy(*group_cols).orderBy("lane")) - col(
        "count"
    )
    bucket_offsets = (
        salted.groupBy(*salted_keys).count().select(*salted_keys, offset.alias("ahead"))
    )
    return (
        salted.withColumn(
            "turn",
            F.row_number().over(Window.partitionBy(*salted_keys).orderBy(id_col)),
        )
        .join(bucket_offsets, salted_keys)
        .select(*df.columns, (col("ahead") + col("turn") - 1).alias(output_col))
    )
