"""Mine hard negatives for contrastive training: rows of another label that score near a positive.

Embeddings are quantised to integers first, so scores and ties are exact. Anchors are hash
partitioned into blocks and candidate rows into shards, whose sizes are bounded regardless of label
skew or duplicate vectors. Each (block, shard) pair forms one tile, in which the `length_buckets`
module prunes the search. Each tile emits only its top-k rows per anchor, which Spark then merges.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmart.llm.corpus import deduplicate_by_id, search_tiles
from marketmart.llm.length_buckets import EMPTY_BAND, BandSearch
from marketmart.operators.joins import lookup_join
from marketmart.operators.ranking import top_per_group
from marketmart.runtime import Totals, materialize_as_parquet

# Exclusive upper bound on squared norms, and therefore on scores.
_SCORE_LIMIT = 1 << 62


@dataclass(frozen=True)
class MiningConfig:
    """Selection thresholds and tile sizes for hard negative mining.

    Attributes:
        positives: Number of top-scoring other rows with the same label to pair with each anchor.
        negatives: Number of negatives per anchor-positive pair.
        min_percent: Minimum score for a hard negative, as a percentage of the positive's score.
        max_percent: Rows scoring above this percentage are excluded as likely mislabelled.
        scale: Quantisation factor that components are multiplied by before rounding down.
        shard_rows: Mean number of rows per tile. Does not affect the result.
        block_anchors: Mean number of anchors per tile. Does not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    shard_rows: int = 1 << 14
    block_anchors: int = 1 << 14

    def __post_init__(self):
        sizes = (
            self.positives,
            self.negatives,
            self.scale,
            self.shard_rows,
            self.block_anchors,
        )
        if min(sizes) < 1 or not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"invalid settings: {self}")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build (anchor, positive, negative) triplets from `vec_id`, `embedding` and `label`.

    Rows are scored by inner product with the anchor and ranked by descending score, then ascending
    id. If there are fewer positives or negatives than requested, all are used. A pair without
    negatives produces no rows, nor does a positive that scores below zero, unless `min_percent`
    equals `max_percent`.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. The
    rest are deduplicated (see `deduplicate_by_id`). Shorter vectors are zero-padded, other columns
    are ignored, and an empty input produces no rows. The job fails if a vector's scores could
    overflow 64 bits; use a smaller `scale` in that case.

    Args:
        is_anchor: Boolean column that selects the anchor rows.

    Returns:
        `anchor_id`, `positive_id`, the negative's 1-based `rank`, `negative_id`, `positive_score`
        and `negative_score`.
    """
    totals = Totals(anchors=count_if("is_anchor"))
    rows = materialize_as_parquet(
        _quantise_embeddings(embeddings, is_anchor, config.scale), totals
    )
    positives = materialize_as_parquet(_find_positives(rows, config))

    one_percent = col("positive_score").cast("decimal(24,0)") / 100
    low = ceil(one_percent * config.min_percent)
    high = floor(one_percent * config.max_percent)
    bands = (
        positives.filter(low <= high)
        .groupBy(col("anchor_id").alias("id"))
        .agg(collect_list(_band(col("positive_id"), low, high)).alias("bands"))
    )
    global_group = {
        "group": "",
        "n_rows": totals["count"],
        "n_anchors": totals["anchors"],
    }
    rows = rows.withColumns({name: lit(value) for name, value in global_group.items()})
    negatives = _search(rows.join(bands, "id"), rows, config.negatives, "label", config)
    renames = {
        "band": "positive_id",
        "row_id": "negative_id",
        "score": "negative_score",
    }
    return (
        negatives.withColumnsRenamed(renames | {"place": "rank"})
        .join(positives, ["anchor_id", "positive_id"])
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows as `id`, a string `label`, an integer `vector` and `is_anchor`."""
    valid_df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("string"),
        col("embedding").cast("array<double>").alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    ).filter(col("label").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + (x * scale) ** 2)
    quantised = when(
        2 * squared_norm < _SCORE_LIMIT, transform("vector", lambda x: floor(x * scale))
    )
    overflow_error = raise_error(
        f"an embedding is too long for exact scores at scale {scale}"
    )
    return deduplicate_by_id(valid_df, "id", "vector").withColumn(
        "vector", quantised.otherwise(overflow_error)
    )


def _find_positives(rows: DataFrame, config: MiningConfig) -> DataFrame:
    """Find each anchor's top-scoring other rows with the same label. Tiles never span labels."""
    label_counts = rows.groupBy("label").agg(
        count("*").alias("n_rows"), count_if("is_anchor").alias("n_anchors")
    )
    anchor_label_counts = materialize_as_parquet(label_counts.filter("n_anchors > 0"))
    rows = lookup_join(rows, anchor_label_counts, ["label"]).withColumn(
        "group", col("label")
    )
    unbounded_band = _band(*map(lit, (0, -_SCORE_LIMIT, _SCORE_LIMIT)))
    anchors = rows.filter("is_anchor").withColumn("bands", array(unbounded_band))
    return _search(anchors, rows, config.positives, "id", config).selectExpr(
        "anchor_id", "row_id AS positive_id", "score AS positive_score"
    )


def _band(band_id: Column, low: Column, high: Column) -> Column:
    return struct(band_id, low, high).cast("struct<name: long, low: long, high: long>")


def _search(
    anchors: DataFrame, rows: DataFrame, k: int, apart: str, config: MiningConfig
) -> DataFrame:
    """Return the top `k` rows per anchor and score band, within the anchor's `group`.

    Rows with the same value as the anchor in the column named by `apart` are excluded. Both inputs
    must include their group's `n_rows` and `n_anchors`.
    """
    n_shards = ceil(col("n_rows") / config.shard_rows)
    n_blocks = ceil(col("n_anchors") / config.block_anchors)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> DataFrame:
        return (
            df.filter("n_anchors > 0")
            .withColumn(bucket_col, pmod(xxhash64("id"), greatest(n_buckets, lit(1))))
            .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
            .drop("n_rows", "n_anchors", "is_anchor")
        )

    hits = search_tiles(
        assign_tiles(anchors, "block", n_blocks, "shard", n_shards),
        assign_tiles(rows, "shard", n_shards, "block", n_blocks),
        ["group", "block", "shard"],
        partial(_hits, k=k, apart=apart),
        ["anchor_id", "band", "row_id", "score"],
    )
    return top_per_group(hits, ["anchor_id", "band"], [desc("score"), "row_id"], k)


def _hits(block: pa.Table, shard: pa.Table, k: int, apart: str) -> np.ndarray:
    combined = pa.concat_tables(
        [shard, block.select(shard.column_names).cast(shard.schema)]
    )
    row_vectors, anchor_vectors = np.split(
        _to_exact_matrix(combined["vector"]), [len(shard)]
    )
    codes = pc.index_in(combined[apart], combined[apart].unique()).to_numpy()
    row_codes, anchor_codes = np.split(codes, [len(shard)])
    search = BandSearch(shard["id"].to_numpy(), row_vectors, row_codes)
    bands = _band_array(block["bands"])
    anchor_idx, band_idx, row_ids, scores = search.best(
        anchor_vectors, anchor_codes, bands[:, :, 1:], k
    ).T
    return np.column_stack(
        [
            block["id"].to_numpy()[anchor_idx],
            bands[anchor_idx, band_idx, 0],
            row_ids,
            scores,
        ]
    )


def _band_array(bands: pa.ChunkedArray) -> np.ndarray:
    """Return an (anchors, bands, 3) array of name, low and high, padded with empty bands."""
    band_counts = pc.list_value_length(bands).to_numpy()
    padded = np.full(
        (len(band_counts), band_counts.max(), 3), (0, *EMPTY_BAND), np.int64
    )
    flattened = pc.list_flatten(bands)
    fields = [
        pc.struct_field(flattened, name).to_numpy() for name in ("name", "low", "high")
    ]
    padded[np.arange(padded.shape[1]) < band_counts[:, None]] = np.column_stack(fields)
    return padded


def _to_exact_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors into a zero-padded matrix of the fastest dtype with exact inner products."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), max(dims.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_squared_norm = np.einsum("ij,ij->i", matrix, matrix).max()
    exact_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if max_squared_norm < 2 << np.finfo(dtype).nmant
    )
    return matrix.astype(next(exact_dtypes, np.int64))
