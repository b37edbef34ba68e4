"""Hamming-distance similarity join of 64-bit fingerprints by anchor points (Afrati et al., 2014).

The anchors are the codewords of a covering code. Every point has a *home* anchor within the
covering radius, so its near neighbours lie within that radius plus the threshold of the same
anchor. Each point is replicated to all anchors in this wider ball, where it is compared (as one of
the `guests`) with the points whose home is that anchor (the `hosts`).

In 64 bits such a ball contains thousands of anchors. However, fingerprints that differ in d bits
differ in at most d // 2 bits in one of their halves, so each half is covered separately with the
Hamming(31, 26) code of radius 1. This gives 134 million anchors and, for d up to 3, at most 32
replicas per point.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    from_json,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmart.llm.corpus import map_batches
from marketmart.operators.joins import lookup_join

MAX_DISTANCE = 7

# In a Hamming code, flipping bit i XORs a word's syndrome with i + 1.
_CHECK_BITS = 5
_CODE_MASK = (1 << _CHECK_BITS) - 1
_COVERING_RADIUS = 1


def link_close_points(
    points: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    The full set of pairs is never materialized. Each anchor's points are compared in tiles of about
    `tile_size` by `tile_size`. Each tile can run in any task and emits fewer edges than it has
    points.

    Args:
        points: One `node` per distinct long `fingerprint`. Scanned twice.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    replicas = replicate_to_anchors(points, max_distance)
    grid_sizes = (
        replicas.groupBy("anchor")
        .agg(count_if("at_home").alias("hosts"), count("*").alias("guests"))
        .filter("hosts > 0 AND guests > 1")
        .select(
            "anchor",
            ceil(col("hosts") / tile_size).alias("n_rows"),
            ceil(col("guests") / tile_size).alias("n_columns"),
        )
    )

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("fingerprint"), col(count_col))

    def all_buckets(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def assign_tile(row: Column, column: Column, is_host: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_host).alias("is_host")
        )

    guest_tiles = transform(
        all_buckets("n_rows"),
        lambda row: assign_tile(row, hash_bucket("n_columns"), False),
    )
    host_tiles = transform(
        all_buckets("n_columns"),
        lambda column: assign_tile(hash_bucket("n_rows"), column, True),
    )
    assignments = when(col("at_home"), concat(guest_tiles, host_tiles)).otherwise(
        guest_tiles
    )
    point = struct("node", "fingerprint")
    is_host = col("is_host")
    # Force a sort-merge join: Spark estimates the replicas to be about as small as the input
    # points and would otherwise broadcast them.
    tiles = (
        lookup_join(replicas, grid_sizes.hint("merge"), ["anchor"])
        .select("anchor", "node", "fingerprint", inline(assignments))
        .groupBy("anchor", "row", "column")
        .agg(
            collect_list(when(is_host, point)).alias("hosts"),
            collect_list(when(~is_host, point)).alias("guests"),
        )
    )
    compare = partial(_compare_tiles, max_distance=max_distance)
    return map_batches(tiles.select("hosts", "guests"), compare, "a long, b long")


def replicate_to_anchors(points: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each row to every `anchor` near its `fingerprint`; `at_home` flags home anchors."""
    half, word = col("half"), col("word")
    halves = [
        shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << _CODE_MASK) - 1)
        for shift in (0, 32)
    ]
    masks_json = json.dumps(
        _flip_masks_by_syndrome(_COVERING_RADIUS + max_distance // 2)
    )
    flip_masks = from_json(lit(masks_json), "array<array<long>>")[_syndrome(word)]
    anchor = shiftleft(half.cast("long"), _CODE_MASK) + word.bitwiseXOR(col("flip"))
    return (
        points.select("*", posexplode(array(*halves)).alias("half", "word"))
        .select("*", posexplode(flip_masks).alias("rank", "flip"))
        .select(
            *points.columns, anchor.alias("anchor"), (col("rank") == 0).alias("at_home")
        )
    )


def _syndrome(word: Column) -> Column:
    def parity(check_bit: int) -> Column:
        parity_mask = sum(
            1 << bit for bit in range(_CODE_MASK) if (bit + 1) >> check_bit & 1
        )
        return bit_count(word.bitwiseAND(parity_mask)).bitwiseAND(1)

    return sum(
        shiftleft(parity(check_bit), check_bit) for check_bit in range(_CHECK_BITS)
    )


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """List, per syndrome, all XOR masks of up to `radius` bits giving a codeword, nearest first."""
    masks: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_CODE_MASK), weight):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for (hosts, host_bits), (guests, guest_bits) in zip(
            *map(_unpack_point_lists, batch.columns)
        ):
            distances = np.bitwise_count(host_bits[:, None] ^ guest_bits)
            host_index, guest_index = np.nonzero(distances <= max_distance)
            if (hosts[host_index] != guests[guest_index]).any():
                edges.append(
                    _reduce_to_star_edges(
                        np.append(hosts, guests), host_index, guest_index + len(hosts)
                    )
                )
        yield dict(zip("ab", np.concatenate(edges, axis=1)))


def _unpack_point_lists(
    column: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    points = column.flatten()
    ends = np.cumsum(column.value_lengths().to_numpy())[:-1]
    fingerprints = points.field("fingerprint").to_numpy().view(np.uint64)
    return zip(
        np.split(points.field("node").to_numpy(), ends), np.split(fingerprints, ends)
    )


def _reduce_to_star_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Reduce edges (index pairs into `nodes`) to one from each node to its component's minimum."""
    nodes, inverse = np.unique(nodes, return_inverse=True)
    left = inverse[left]
    right = inverse[right]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
