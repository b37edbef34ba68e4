"""Partitioning of pairwise work within groups into tiles of bounded size.

A group's members are hashed into blocks, and a tile is a pair of blocks. Each pair of members is
assigned to exactly one tile. A small group is a single tile, while a large one spans many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketmart.operators.joins import lookup_join

BLOCK_SIZE = 256
TILE_KEYS = ["low_block", "high_block"]


def with_group_size(members: DataFrame, group_col: str) -> DataFrame:
    """Add a `group_size` column with the row count of each row's group."""
    group_sizes = members.groupBy(group_col).agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, [group_col])


def replicate_to_tiles(
    members: DataFrame, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign each member a `block` and emit one row per tile it is in. Requires `group_size`."""
    num_blocks = ceil(col("group_size") / block_size)
    return (
        members.withColumn("block", pmod(xxhash64(member_col), num_blocks))
        .withColumn("_partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("low_block", least("block", "_partner"))
        .withColumn("high_block", greatest("block", "_partner"))
        .drop("_partner")
    )


def count_shared_groups(
    members: DataFrame, group_col: str, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the groups shared by each co-occurring pair of members `a` < `b`, as `weight`.

    Memberships must be distinct and include `group_size`. The output is quadratic in group size,
    so use this only when groups are bounded or the pairs themselves are needed.
    """
    tiles = replicate_to_tiles(members, member_col, block_size)

    def select_join_side(alias: str) -> DataFrame:
        return tiles.select(
            group_col,
            *TILE_KEYS,
            col(member_col).alias(alias),
            col("block").alias(f"{alias}_in"),
        )

    is_assigned_tile = (col("a_in") != col("b_in")) | (
        col("low_block") == col("high_block")
    )
    # Force a sort-merge join: size estimates miss the replication across tiles, so neither side is
    # safe to broadcast.
    return (
        select_join_side("a")
        .hint("merge")
        .join(select_join_side("b"), [group_col, *TILE_KEYS])
        .filter((col("a") < col("b")) & is_assigned_tile)
        .groupBy("a", "b")
        .agg(count("*").alias("weight"))
    )
