"""Exact maximum inner product search with norm and coordinate pruning, based on LEMP.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product",
2015. Vectors are bucketed by norm. Within a bucket, an inner product threshold implies a maximum
angle to the anchor, which bounds each coordinate of a unit vector. The ranges for the anchor's
largest coordinates are looked up in sorted lists, and vectors within all ranges are scored exactly.

Anchors are processed in batches so that every step is vectorized.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_FOCUS_COORDINATES = 4

# Start a new bucket once the norm has dropped by 10%, subject to these bucket size limits.
_LENGTH_RATIO = 0.9
_LEAST_BUCKET, _LARGEST_BUCKET = 128, 4096

# Tolerance added to bounds so that rounding errors cannot prune a vector on the boundary.
_MARGIN = 1e-6

# Value offset between consecutive coordinates' sorted lists, so one binary search covers them all.
_LIST_SPACING = 4

# Sized so that one batch's scores against one bucket fit in a CPU core's cache.
_ANCHOR_BATCH_SIZE = 128

# Above this fraction of candidates, multiplying the whole bucket is cheaper than gathering them.
_DENSE_FRACTION = 1 / 8

# Rank the first bucket in chunks ending at these offsets, so thresholds rise before large sorts.
_INITIAL_CHUNK_SIZES = (64, 512)

# A (low, high) band that matches no score, used to pad anchors that have fewer bands than others.
EMPTY_BAND = (1 << 62, 0)


class Focus(NamedTuple):
    """Each anchor's norm, largest-magnitude coordinates and angles to those coordinates' axes."""

    lengths: np.ndarray
    coordinates: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, anchors: np.ndarray) -> "Focus":
        """Compute the norm, focus coordinates and angles for each row of `anchors`."""
        norms = _l2_norms(anchors)
        top_coordinates = np.argsort(-np.abs(anchors), kind="stable")[
            :, :_FOCUS_COORDINATES
        ]
        cosines = np.take_along_axis(
            _unit_vectors(anchors, norms), top_coordinates, axis=1
        )
        return cls(norms, top_coordinates, np.arccos(np.clip(cosines, -1, 1)))


class Bucket:
    """Vectors of similar norm, indexed by a sorted list of unit-vector values per coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        self.rows = rows
        self.longest = float(norms.max())
        self.shortest = float(norms.min())
        self._vectors = vectors
        directions = np.ascontiguousarray(_unit_vectors(vectors, norms).T)
        order = np.argsort(directions)
        offsets = _LIST_SPACING * np.arange(len(directions))
        self._values = (
            np.take_along_axis(directions, order, axis=1) + offsets[:, None]
        ).ravel()
        self._places = np.empty(order.shape, np.int16)
        np.put_along_axis(self._places, order, np.arange(len(rows)), axis=1)

    def candidates(self, focus: Focus, thresholds: np.ndarray) -> np.ndarray:
        """Return an (anchors, rows) mask of pairs whose inner product may meet the threshold."""
        # The loosest bound uses the largest norm for a positive threshold, otherwise the smallest.
        norm_products = focus.lengths * np.where(
            thresholds > 0, self.longest, self.shortest
        )
        meets_norm_bound = thresholds <= norm_products * (1 + _MARGIN)
        size = len(self.rows)
        cosines = np.divide(
            thresholds,
            norm_products,
            out=np.full(len(norm_products), -1.0),
            where=norm_products > 0,
        )
        max_angles = np.arccos(np.clip(cosines, -1, 1))[:, None]
        low = np.cos(np.minimum(focus.angles + max_angles, np.pi)) - _MARGIN
        high = np.cos(np.maximum(focus.angles - max_angles, 0)) + _MARGIN
        positions = self._values.searchsorted(
            np.stack([low, high]) + _LIST_SPACING * focus.coordinates
        )
        starts, ends = (positions - size * focus.coordinates).astype(np.int16)

        is_candidate = np.repeat(meets_norm_bound[:, None], size, axis=1)
        for coordinate, start, end in zip(focus.coordinates.T, starts.T, ends.T):
            anchor_idx = np.flatnonzero(meets_norm_bound & (end - start < size))
            ranks = self._places[coordinate[anchor_idx]]
            is_in_range = (ranks >= start[anchor_idx, None]) & (
                ranks < end[anchor_idx, None]
            )
            is_candidate[anchor_idx] &= is_in_range
        return is_candidate

    def verify(
        self, anchors: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return (anchors, rows) scores, exact for all candidates, and the inner product count."""
        counts = is_candidate.sum(axis=1, dtype=np.int16)
        size = len(self.rows)
        is_dense = counts > _DENSE_FRACTION * size
        scores = np.zeros(is_candidate.shape, anchors.dtype)
        scores[is_dense] = anchors[is_dense] @ self._vectors.T
        for anchor_idx in np.flatnonzero(~is_dense & (counts > 0)):
            vector_idx = np.flatnonzero(is_candidate[anchor_idx])
            scores[anchor_idx, vector_idx] = (
                self._vectors.take(vector_idx, axis=0) @ anchors[anchor_idx]
            )
        return scores, int(np.where(is_dense, size, counts).sum())


def bucket_by_norm(vectors: np.ndarray) -> Iterator[Bucket]:
    """Group the rows of a matrix into buckets in descending order of norm."""
    norms = _l2_norms(vectors)
    order = np.argsort(-norms, kind="stable")
    start = 0
    negated_norms = -norms[order]
    while start < len(order):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _LENGTH_RATIO, "right"
            )
            - start
        )
        rows = order[start : start + np.clip(n_similar, _LEAST_BUCKET, _LARGEST_BUCKET)]
        yield Bucket(rows, vectors[rows], norms[rows])
        start += len(rows)


class _BandTopK:
    """Tracks the running top `k` hits per anchor and score band.

    Attributes:
        floors: Score thresholds of shape (anchors, bands). Once a band has `k` hits, its threshold
            is the k-th best score.
    """

    def __init__(self, bands: np.ndarray, k: int):
        self.floors = bands[:, :, 0].copy()
        self._ceilings = bands[:, :, 1]
        self._k = k
        self._hits = np.empty((3, 0), np.int64)

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new (anchor, id) pairs into the top `k` of every band that contains their score."""
        score_column = scores[:, None]
        is_in_band = (score_column >= self.floors[anchor_idx]) & (
            score_column <= self._ceilings[anchor_idx]
        )
        pair_idx, band_idx = np.nonzero(is_in_band)
        new_hits = (
            anchor_idx[pair_idx] * self.floors.shape[1] + band_idx,
            ids[pair_idx],
            scores[pair_idx],
        )
        group_keys, ids, scores = hits = np.hstack([self._hits, np.stack(new_hits)])
        group_keys, ids, scores = hits = hits[:, np.lexsort((ids, -scores, group_keys))]
        ranks = np.arange(len(group_keys)) - group_keys.searchsorted(group_keys) + 1
        self.floors.flat[group_keys[ranks == self._k]] = scores[ranks == self._k]
        self._hits = hits[:, ranks <= self._k]

    def as_rows(self, anchor_offset: int) -> np.ndarray:
        """Return the hits as rows of (anchor index, band index, id, score)."""
        group_keys, ids, scores = self._hits
        anchor_idx, band_idx = np.divmod(group_keys, self.floors.shape[1])
        return np.column_stack([anchor_offset + anchor_idx, band_idx, ids, scores])


class BandSearch:
    """An index of integer vectors for top-k inner product search within score bands.

    Each vector has an id and a group, such as its label. Anchors never match their own group.

    Attributes:
        n_verified: Number of inner products computed so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, groups: np.ndarray):
        self._ids = ids
        self._kinds = groups
        self._buckets = list(bucket_by_norm(vectors))
        self.n_verified = 0

    def best(
        self, anchors: np.ndarray, groups: np.ndarray, bands: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top `k` vectors per anchor and band, by descending score and then by id.

        Args:
            bands: Inclusive (low, high) score bounds for each anchor and band.

        Returns:
            One row of (anchor index, band index, id, score) per hit, in sorted order.
        """
        hits = [np.empty((0, 4), np.int64)]
        for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
            batch = slice(start, start + _ANCHOR_BATCH_SIZE)
            top_k = _BandTopK(bands[batch], k)
            self._search(anchors[batch], groups[batch], top_k)
            hits.append(top_k.as_rows(start))
        return np.vstack(hits)

    def _search(
        self, anchors: np.ndarray, groups: np.ndarray, top_k: _BandTopK
    ) -> None:
        """Search all buckets for a batch of anchors, pruning with each anchor's lowest threshold."""
        focus = Focus.of(anchors)
        for bucket_idx, bucket in enumerate(self._buckets):
            is_candidate = bucket.candidates(focus, top_k.floors.min(axis=1))
            if not is_candidate.any():
                continue
            scores, n_products = bucket.verify(anchors, is_candidate)
            self.n_verified += n_products
            for start, end in pairwise(
                (0, *(() if bucket_idx else _INITIAL_CHUNK_SIZES), None)
            ):
                # Scores are exact in their dtype, so casting a threshold to it cannot drop a hit.
                thresholds = top_k.floors.min(axis=1, keepdims=True).astype(
                    scores.dtype
                )
                meets_threshold = is_candidate[:, start:end] & (
                    scores[:, start:end] >= thresholds
                )
                anchor_idx, vector_idx = np.divmod(
                    np.flatnonzero(meets_threshold), meets_threshold.shape[1]
                )
                is_eligible = (
                    self._kinds[bucket.rows[start + vector_idx]] != groups[anchor_idx]
                )
                anchor_idx = anchor_idx[is_eligible]
                vector_idx = start + vector_idx[is_eligible]
                ids = self._ids[bucket.rows[vector_idx]]
                top_k.offer(
                    anchor_idx, ids, scores[anchor_idx, vector_idx].astype(np.int64)
                )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _unit_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return vectors / np.where(norms > 0, norms, 1)[:, None]
