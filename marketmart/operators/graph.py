"""Connected components and PageRank, implemented as iterative aggregations and skew-safe joins.

Each iteration is checkpointed to shared storage, so plans stay short and a lost executor costs
at most one iteration. A node's neighbours are never collected into an adjacency list.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its component's lowest node, `root`.

    Roots have no row of their own. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which need O(log^2 n)
    iterations regardless of graph diameter.
    """
    node = col("node")
    root = col("root")
    min_root = col("lowest")
    links_df = materialize_as_parquet(
        edges_df.select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .filter(node != root)
        .distinct()
    )
    while not _is_star_forest(links_df):
        # Large star: repoint each edge to the lowest neighbour of its lower endpoint.
        min_roots_df = _min_root_per_node(links_df).withColumnRenamed("node", "root")
        links_df = lookup_join(links_df, min_roots_df, ["root"], "left")
        links_df = links_df.select(
            node, coalesce(min_root, root).alias("root")
        ).distinct()
        # Small star: connect each node and all its lower neighbours to the lowest of them.
        links_df = materialize_as_parquet(
            lookup_join(links_df, _min_root_per_node(links_df), ["node"])
            .select(
                when(root == min_root, node).otherwise(root).alias("node"),
                min_root.alias("root"),
            )
            .distinct()
        )
    return links_df


def _min_root_per_node(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check that every node points to at most one root and no root has an outgoing edge."""
    endpoints_df = links_df.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("end", "up")
    )
    out_degree = count_if("up")
    not_converged = (out_degree > 1) | ((out_degree == 1) & (count("*") > 1))
    return (
        endpoints_df.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def membership_pagerank(
    memberships_df: DataFrame, *, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank, where edge weight is the number of groups two nodes share.

    Rank propagates from nodes to groups and back, so each iteration is linear in the memberships
    and the weighted edges are never materialized. Because the weights are symmetric, the linear
    system can be solved by conjugate gradients, in far fewer iterations than the power method.
    This is the variant with one aggregation per iteration (Chronopoulos and Gear, 1989).

    Args:
        memberships_df: Distinct (`node`, `group`, `group_size`) rows for groups of two or more
            nodes. They are read in every iteration, so materialize them first.
        tolerance: Upper bound on the relative error of each rank. Iteration stops when no node's
            residual exceeds this fraction of the teleport term, which implies the bound.

    Returns:
        `node`, `total_weight` and `rank`. The ranks sum to 1.
    """
    residual = col("residual")
    weight = col("total_weight")
    # Ranks are scaled to a mean of 1 inside the loop. `heading` is the search direction, and
    # `image` and `heading_image` are the system matrix times the residual and the direction.
    nodes_df = (
        memberships_df.groupBy("node")
        .agg(F.sum(col("group_size") - 1).alias("total_weight"))
        .withColumns(dict.fromkeys(("rank", "heading", "heading_image"), lit(0.0)))
        .withColumn("residual", lit(1 - damping))
    )
    prev_sq_norm, alpha = math.inf, 1.0
    while True:
        nodes_df = materialize_as_parquet(
            _with_residual_image(nodes_df, memberships_df, damping)
        )
        n_nodes, max_residual, sq_norm, curvature = nodes_df.agg(
            count("*"),
            F.max(F.abs(residual)),
            F.sum(residual * residual / weight),
            F.sum(residual * col("image") / weight),
        ).first()
        if not n_nodes or max_residual <= tolerance * (1 - damping):
            return nodes_df.select(
                "node", weight, (col("rank") / max(n_nodes, 1)).alias("rank")
            )
        beta = sq_norm / prev_sq_norm
        prev_sq_norm = sq_norm
        alpha = sq_norm / (curvature - beta * sq_norm / alpha)
        direction = residual + beta * col("heading")
        direction_image = col("image") + beta * col("heading_image")
        nodes_df = nodes_df.select(
            "node",
            weight,
            (col("rank") + alpha * direction).alias("rank"),
            direction.alias("heading"),
            direction_image.alias("heading_image"),
            (residual - alpha * direction_image).alias("residual"),
        )


def _with_residual_image(
    nodes_df: DataFrame, memberships_df: DataFrame, damping: float
) -> DataFrame:
    """Add `image`: each node's residual minus the damped contributions of its neighbours."""
    residual = col("residual")
    contribution = residual / col("total_weight")
    members_df = lookup_join(memberships_df, nodes_df, ["node"])
    group_totals_df = members_df.groupBy("group").agg(F.sum(contribution).alias("pool"))
    return (
        lookup_join(members_df, group_totals_df, ["group"])
        .groupBy(*nodes_df.columns)
        .agg((residual - damping * F.sum(col("pool") - contribution)).alias("image"))
    )
