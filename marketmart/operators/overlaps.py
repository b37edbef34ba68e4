"""Co-occurrence links between nodes that share groups, computed without materializing node pairs.

A link's weight is the number of groups its two nodes share. Nodes are hashed into blocks, and a
tile is a pair of blocks. Each task streams a tile's groups into one weight matrix, so memory is
bounded by the matrix regardless of group size or count. Tasks emit only a summary per node.

A group of s nodes is replicated min(s, blocks) times in the shuffle and costs s^2 native operations.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    when,
    xxhash64,
)

from marketmart.operators.joins import lookup_join
from marketmart.operators.ranking import top_per_group
from marketmart.runtime import Totals, register_pickle_by_value, materialize_as_parquet

register_pickle_by_value(__name__)

BLOCK_SIZE = 2048

# A node number packs its block into the high bits and its slot in the block into this many low bits.
_SLOT_BITS = 32
_GROUPS_PER_PRODUCT = 256
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SUMMARY_SCHEMA = (
    "number long, link_count long, root long, partners array<long>, weights array<long>"
)


class Links(NamedTuple):
    """Compact representation of a co-occurrence graph.

    Attributes:
        counts: Each linked `node` with its exact degree, `link_count`.
        skeleton: Edges (`a`, `b`) with the same connected components as the full graph.
    """

    counts: DataFrame
    skeleton: DataFrame


def find_links(
    memberships_df: DataFrame, least_weight: int, block_size: int = BLOCK_SIZE
) -> Links:
    """Find links with a weight of at least `least_weight` from distinct (`node`, `group`) rows."""
    nodes_df, summaries_df = _summarise_tiles(
        memberships_df, least_weight, 0, block_size
    )
    total_links = F.sum("link_count").alias("link_count")
    forest_df = summaries_df.groupBy("number", "root").agg(total_links)
    forest_df = materialize_as_parquet(
        _resolve_node_numbers(forest_df, nodes_df, "number")
    )
    return Links(
        forest_df.groupBy(col("number").alias("node")).agg(total_links),
        _resolve_node_numbers(forest_df, nodes_df, "root")
        .select("number", "root")
        .toDF("a", "b"),
    )


def find_top_partners(
    memberships_df: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each node's top `k` partners by weight from distinct (`node`, `group`) rows.

    Returns:
        `node`, `place`, `partner`, `weight` and the node's total `partner_count`. Ties are broken
        by ascending partner.
    """
    nodes_df, summaries_df = _summarise_tiles(memberships_df, 1, k, block_size)
    summaries_df = materialize_as_parquet(summaries_df.drop("root"))
    counts_df = summaries_df.groupBy("number").agg(
        F.sum("link_count").alias("partner_count")
    )
    candidates_df = (
        summaries_df.select("number", inline(arrays_zip("partners", "weights")))
        .toDF("number", "partner", "weight")
        .filter("weight > 0")
    )
    order_by = [desc("weight"), "partner"]
    top_k_df = top_per_group(
        _resolve_node_numbers(candidates_df, nodes_df, "partner"),
        ["number"],
        order_by,
        k,
    )
    return _resolve_node_numbers(
        top_k_df.join(counts_df, "number"), nodes_df, "number"
    ).withColumnRenamed("number", "node")


def _resolve_node_numbers(
    df: DataFrame, nodes_df: DataFrame, col_name: str
) -> DataFrame:
    """Replace the node numbers in `col_name` with the original node values."""
    lookup_df = nodes_df.select(col("number").alias(col_name), "node")
    return (
        lookup_join(df, lookup_df, [col_name])
        .withColumn(col_name, col("node"))
        .drop("node")
    )


def _summarise_tiles(
    memberships_df: DataFrame, least_weight: int, k: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered nodes and a link summary per node and tile."""
    spark = memberships_df.sparkSession
    node_stats = Totals()
    slot_stats = Totals(last=F.max("slot"))
    distinct_nodes_df = materialize_as_parquet(
        memberships_df.select("node").distinct(), node_stats
    )
    n_blocks = node_stats["count"] // block_size + 1
    # Slots follow node sort order, so a tile can break ties without the original node values.
    nodes_df = materialize_as_parquet(
        distinct_nodes_df.withColumn("block", pmod(xxhash64("node"), lit(n_blocks)))
        .withColumn(
            "slot", row_number().over(Window.partitionBy("block").orderBy("node")) - 1
        )
        .withColumn("number", shiftleft("block", _SLOT_BITS) + col("slot")),
        slot_stats,
    )
    group_slots_df = materialize_as_parquet(
        lookup_join(memberships_df, nodes_df, ["node"])
        .groupBy("group", "block")
        .agg(collect_list("slot").alias("slots"))
    )
    group_blocks_df = group_slots_df.groupBy("group").agg(
        collect_list("block").alias("blocks")
    )

    def get_block_slots(block_col: str) -> Column:
        return first(
            when(col("block") == col(block_col), col("slots")), ignorenulls=True
        )

    # These partitions are CPU-heavy for their size, so Spark must not coalesce them.
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )
    n_tasks = min(parallelism, n_blocks * n_blocks)
    tiles_df = (
        lookup_join(group_slots_df, group_blocks_df, ["group"])
        .repartition(n_tasks, "group", "block")
        .withColumn("other", explode("blocks"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .filter("low < high OR size(slots) > 1")
        .repartition(n_tasks, "low", "high")
        .groupBy("low", "high", "group")
        .agg(
            get_block_slots("low").alias("left"), get_block_slots("high").alias("right")
        )
        .sortWithinPartitions("low", "high")
    )
    summarise = partial(
        _summarise_batches,
        width=(slot_stats["last"] or 0) + 1,
        least_weight=least_weight,
        k=k,
    )
    return nodes_df, tiles_df.mapInArrow(summarise, _SUMMARY_SCHEMA)


def _summarise_batches(
    batches: Iterable[pa.RecordBatch], width: int, least_weight: int, k: int
) -> Iterator[pa.RecordBatch]:
    weights = np.zeros((width, width), np.int32)
    for (low, high), chunks in groupby(_parts(batches), lambda chunk: chunk[0]):
        seen = np.zeros((2, width), bool)
        for _, groups in chunks:
            (rows, left), (columns, right) = _incidence_matrix(
                groups["left"]
            ), _incidence_matrix(groups["right"])
            weights[np.ix_(rows, columns)] += (left @ right.T).astype(np.int32)
            seen[0, rows] = seen[1, columns] = True
        rows, columns = map(np.flatnonzero, seen)
        tile, weights[np.ix_(rows, columns)] = weights[np.ix_(rows, columns)], 0

        # In a diagonal tile, a node's self-weight connects its row to its column.
        tile *= tile >= least_weight
        rows, columns = rows + (low << _SLOT_BITS), columns + (high << _SLOT_BITS)
        row_roots, column_roots = (rows[roots] for roots in _spanning_forest(tile > 0))
        if low == high:
            np.fill_diagonal(tile, 0)
        else:
            yield _build_summary_batch(tile.T, columns, column_roots, rows, k)
        yield _build_summary_batch(tile, rows, row_roots, columns, k)


def _parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield (tile, chunk) pairs, where each chunk holds a bounded number of one tile's groups."""
    for batch in batches:
        start = 0
        for tile, run in groupby(
            zip(batch["low"].to_pylist(), batch["high"].to_pylist())
        ):
            groups = batch.slice(start, len(list(run)))
            start += len(groups)
            for offset in range(0, len(groups), _GROUPS_PER_PRODUCT):
                yield tile, groups.slice(offset, _GROUPS_PER_PRODUCT)


def _incidence_matrix(groups: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots in `groups` and their slot-by-group incidence matrix."""
    slots, row_indices = np.unique(groups.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(slots), len(groups)), np.float32)
    matrix[
        row_indices,
        np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy()),
    ] = 1
    return slots, matrix


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each linked row and column with the lowest row index in its connected component."""
    row_roots, column_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            row_roots[rows] = column_roots[columns] = root
            rows = np.flatnonzero(
                adjacency.take(columns, axis=1).any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots


def _build_summary_batch(
    tile: np.ndarray,
    node_numbers: np.ndarray,
    roots: np.ndarray,
    partner_numbers: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    counts = np.count_nonzero(tile, axis=1)
    top_k_indices = np.argsort(-tile if k else tile[:, :0], axis=1, kind="stable")[
        :, :k
    ]
    offsets = np.arange(len(node_numbers) + 1) * top_k_indices.shape[1]
    weights = np.take_along_axis(tile, top_k_indices, axis=1).astype(np.int64)
    columns = {
        "number": node_numbers,
        "link_count": counts,
        "root": roots,
        "partners": pa.ListArray.from_arrays(
            offsets, partner_numbers[top_k_indices].ravel()
        ),
        "weights": pa.ListArray.from_arrays(offsets, weights.ravel()),
    }
    return pa.record_batch(columns).filter(counts > 0)
