"""Majority-vote templates for recurring lines whose tokens may differ at any position.

A *key* is the hash of a (leaf, position, token) triple. A node's template consists of the keys that
occur in more than half of its lines, with wildcards at all other positions. Matching starts at the
leaf. Lines with no recurring template there are assigned to child nodes by their rarest frequent
keys, which separates similar lines from the rest of the leaf. Lines are only compared with
templates, never pairwise, so the cost is linear in the number of tokens regardless of leaf size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize_as_parquet

# Child nodes per line. Several are needed because its rarest keys may be recurring variable values.
_NUM_BRANCHES = 3


def find_recurring_variants(
    shapes: DataFrame, min_documents: int, sketch_bits: int
) -> DataFrame:
    """Match lines that have no template yet against recurring majority templates.

    A line matches if it agrees with the template in at least `n_fixed` positions. A template is
    recurring if its matching lines span at least `min_documents` documents.

    Args:
        shapes: One row per distinct line, with `shape` (its hash), `leaf`, `keys`, `n_fixed`,
            `n_lines`, `documents` (a theta sketch), `doc_id` (its first document) and a nullable
            `template_id`.

    Returns:
        `shape`, `template_id` and the template's `first_doc`. If several templates match, the
        earliest is chosen. A template reuses the id of its first matching line that already has
        one, falling back to the node id.
    """

    def match_recurring_templates(
        node_lines: DataFrame, key_counts: DataFrame
    ) -> DataFrame:
        """Return lines that match their node's recurring template, given counts from `_count_keys`."""
        matched = materialize_as_parquet(
            lookup_join(
                node_lines,
                materialize_as_parquet(_build_templates(node_lines, key_counts)),
                ["node"],
            )
            .filter(size(array_intersect("keys", "template")) >= col("n_fixed"))
            .select("shape", "node", "documents", "doc_id", "template_id")
        )
        n_documents = theta_sketch_estimate(theta_union_agg("documents", sketch_bits))
        has_template_id = col("template_id").isNotNull()
        existing_id = F.min(when(has_template_id, struct("doc_id", "template_id")))[
            "template_id"
        ]
        template = struct(
            F.min("doc_id").alias("first_doc"),
            coalesce(existing_id, "node").alias("template_id"),
        )
        recurring_templates = (
            matched.groupBy("node")
            .agg(n_documents.alias("n_documents"), template.alias("template"))
            .filter(col("n_documents") >= min_documents)
        )
        return lookup_join(matched, recurring_templates, ["node"]).select(
            "shape", "template_id", "template"
        )

    leaf_lines = shapes.withColumnRenamed("leaf", "node")
    # Less frequent keys cannot reach a majority among lines from `min_documents` documents.
    frequent_keys = materialize_as_parquet(
        _count_keys(leaf_lines).filter(col("count") > min_documents // 2)
    )
    leaf_matches = materialize_as_parquet(
        match_recurring_templates(leaf_lines, frequent_keys)
    )
    unmatched = shapes.join(leaf_matches, "shape", "left_anti")
    child_lines = materialize_as_parquet(
        _assign_child_nodes(unmatched, frequent_keys, min_documents)
    )
    return (
        leaf_matches.union(
            match_recurring_templates(child_lines, _count_keys(child_lines))
        )
        .filter("template_id IS NULL")
        .groupBy("shape")
        .agg(F.min("template").alias("best"))
        .select("shape", "best.template_id", "best.first_doc")
    )


def _count_keys(node_lines: DataFrame) -> DataFrame:
    keys = node_lines.select("node", explode("keys").alias("key"), "n_lines")
    return keys.groupBy("node", "key").agg(F.sum("n_lines").alias("count"))


def _build_templates(node_lines: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Build each node's `template`, dropping those with too few fixed positions to match a line."""
    node_sizes = node_lines.groupBy("node", "n_fixed").agg(
        F.sum("n_lines").alias("size")
    )
    return (
        lookup_join(key_counts, materialize_as_parquet(node_sizes), ["node"])
        .filter("2 * count > size")
        .groupBy("node", "n_fixed")
        .agg(collect_list("key").alias("template"))
        .filter(size("template") >= col("n_fixed"))
        .select("node", "template")
    )


def _assign_child_nodes(
    shapes: DataFrame, frequent_keys: DataFrame, min_count: int
) -> DataFrame:
    """Assign each line with enough frequent keys to a child `node` for each of its rarest keys.

    Only keys that occur in at least `min_count` lines become nodes.
    """
    # Prune early: most leaves contain unrelated lines and have too few frequent keys in total.
    leaf_key_counts = frequent_keys.groupBy(col("node").alias("leaf")).agg(
        count("*").alias("n_keys")
    )
    candidates = lookup_join(
        shapes, materialize_as_parquet(leaf_key_counts), ["leaf"]
    ).filter("n_keys >= n_fixed")
    keys = candidates.select(
        "shape", "n_fixed", posexplode("keys").alias("place", "key")
    )
    entry = when(col("count") >= min_count, struct("count", "place", "key"))
    rarest_keys = F.slice(sort_array(collect_list(entry))["key"], 1, _NUM_BRANCHES)
    nodes = materialize_as_parquet(
        lookup_join(keys, frequent_keys.select("key", "count"), ["key"])
        .groupBy("shape", "n_fixed")
        .agg(rarest_keys.alias("nodes"), count("*").alias("n_frequent"))
        .filter("n_frequent >= n_fixed")
        .select("shape", explode("nodes").alias("node"))
    )
    return shapes.join(nodes, "shape")
