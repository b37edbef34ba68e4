"""Find each security's most correlated industry peers.

The result is exact, so every pair of peers is compared, but the pairs are never materialized as
rows. Each industry is split into tiles of a few hundred securities. A tile is processed with a few
matrix multiplications and emits only the top-k peers per security.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, size

from marketmart.analytics.returns import collect_return_histories
from marketmart.analytics.risk import LEAST_RETURNS
from marketmart.model.dimensions import UNKNOWN
from marketmart.operators.ranking import top_per_group
from marketmart.operators.tiles import (
    BLOCK_SIZE,
    TILE_KEYS,
    replicate_to_tiles,
    with_group_size,
)
from marketmart.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Round correlations to this many decimals for ranking, so floating-point noise cannot break ties.
_RANK_DECIMALS = 6

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
_CANCELLATION_THRESHOLD = 1e-5

_CANDIDATE_SCHEMA = "symbol string, peer_symbol string, shared_days bigint, correlation double, score double"


def peer_correlations(
    bars_df: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each security's top `k` industry peers by return correlation.

    A pair needs at least `LEAST_RETURNS` overlapping days, over which neither series is constant.
    """
    histories_df = collect_return_histories(
        bars_df.where(col("industry") != UNKNOWN), "symbol", "industry"
    )
    histories_df = materialize(histories_df.where(size("days") >= LEAST_RETURNS))
    candidates_df = (
        replicate_to_tiles(
            with_group_size(histories_df, "industry"), "symbol", block_size
        )
        .groupBy("industry", *TILE_KEYS)
        .applyInPandas(
            lambda tile_pdf: _find_top_peers_in_tile(tile_pdf, k), _CANDIDATE_SCHEMA
        )
    )
    return top_per_group(
        candidates_df, ["symbol"], [desc("score"), "peer_symbol"], k
    ).select("symbol", "place", "peer_symbol", "shared_days", "correlation")


def _find_top_peers_in_tile(tile_pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    tile_pdf = tile_pdf.sort_values("symbol")
    symbols = tile_pdf["symbol"].to_numpy()
    block_ids = tile_pdf["block"].to_numpy()
    if tile_pdf["low_block"].iat[0] == tile_pdf["high_block"].iat[0]:
        pair_mask = ~np.eye(len(tile_pdf), dtype=bool)
    else:
        pair_mask = block_ids[:, None] != block_ids[None, :]
    shared_days, correlations = _pairwise_pearson(
        *_build_return_matrix(tile_pdf), pair_mask
    )

    scores = np.round(correlations, _RANK_DECIMALS)
    # The stable sort keeps ties in symbol order. Ineligible pairs are NaN and sort last.
    top_k_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    row_idx = np.repeat(np.arange(len(tile_pdf)), top_k_idx.shape[1])
    peer_idx = top_k_idx.ravel()
    candidates_pdf = pd.DataFrame(
        {
            "symbol": symbols[row_idx],
            "peer_symbol": symbols[peer_idx],
            "shared_days": shared_days[row_idx, peer_idx].astype(np.int64),
            "correlation": correlations[row_idx, peer_idx],
            "score": scores[row_idx, peer_idx] + 0.0,
        }
    )
    return candidates_pdf[candidates_pdf["score"].notna()]


def _build_return_matrix(tile_pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled security-by-day return matrix and a mask of its observed entries."""
    days, col_idx = np.unique(
        np.concatenate(tile_pdf["days"].to_list()), return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(len(tile_pdf)),
        [len(security_days) for security_days in tile_pdf["days"]],
    )
    values = np.zeros((len(tile_pdf), len(days)))
    is_observed = np.zeros((len(tile_pdf), len(days)), dtype=bool)
    values[row_idx, col_idx], is_observed[row_idx, col_idx] = (
        np.concatenate(tile_pdf["returns"].to_list()),
        True,
    )
    return values, is_observed


def _pairwise_pearson(
    values: np.ndarray, is_observed: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count of each pair of rows and their correlation on those days.

    The correlation is NaN for pairs that are ineligible or not selected by `pair_mask`.
    """
    mask = is_observed.astype(float)
    shared_days = mask @ mask.T
    sums = values @ mask.T
    sum_squares = np.square(values) @ mask.T
    is_eligible = (
        pair_mask
        & (shared_days >= LEAST_RETURNS)
        & (sum_squares > 0)
        & (sum_squares.T > 0)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_squares = sum_squares - sums * sums / shared_days
        correlations = (values @ values.T - sums * sums.T / shared_days) / np.sqrt(
            centered_squares * centered_squares.T
        )

    is_unstable = centered_squares <= _CANCELLATION_THRESHOLD * sum_squares
    for i, j in zip(*np.nonzero(is_eligible & (is_unstable | is_unstable.T))):
        pair_values = values[[i, j]][:, is_observed[i] & is_observed[j]]
        correlations[i, j] = (
            np.corrcoef(pair_values)[0, 1]
            if np.ptp(pair_values, axis=1).all()
            else np.nan
        )
    return shared_days, np.where(is_eligible, np.clip(correlations, -1, 1), np.nan)
