"""Quartile bucket digests: a 35-byte locality-sensitive hash for fuzzy text matching.

The algorithm follows TLSH (Oliver, Cheng and Chen, 2013) but uses different hash functions. Each
byte forms six triplets with two of the four preceding bytes, and the triplets are counted in 128
hash buckets. The digest layout is:

    1 byte    a checksum of the text
    1 byte    the text length on a log scale, with four steps per doubling
    1 byte    the first and second quartiles of the counts relative to the third, scaled to 0-15
    32 bytes  two bits per bucket: how many of the three quartiles its count exceeds
"""

import zlib
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from marketmart.llm.arrays import combine_hashes

NUM_BUCKETS = 128
HEADER_BYTES = 3

_BUCKET_SHIFT = 64 - (NUM_BUCKETS - 1).bit_length()
_STEPS_PER_DOUBLING = 4
_LOOKBACK_BYTES = 4
_WINDOWS_PER_STEP = 1 << 13

# Each five-byte window is read as one integer. Each mask selects one triplet from it and has its
# own multiply-shift hash function.
_MASKS = np.array(
    [
        [sum(0xFF << 8 * offset for offset in (*lookback_offsets, _LOOKBACK_BYTES))]
        for lookback_offsets in combinations(range(_LOOKBACK_BYTES), 2)
    ],
    np.uint64,
)
_MULTIPLIERS = combine_hashes(_MASKS, 1) | 1


def count_triplets(text: bytes) -> np.ndarray:
    """Count the byte triplets in each hash bucket. The text is left-padded with zero bytes."""
    padded = bytes(_LOOKBACK_BYTES) + text + bytes(8 - _LOOKBACK_BYTES)
    windows = np.ndarray(len(text), "<u8", padded, strides=1)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOWS_PER_STEP):
        buckets = windows[start : start + _WINDOWS_PER_STEP].copy() & _MASKS
        buckets *= _MULTIPLIERS
        buckets >>= _BUCKET_SHIFT
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=NUM_BUCKETS)
    return counts


def compute_digests(texts: Sequence[bytes]) -> list[str]:
    """Return the digest of each text as a 70-character lowercase hex string."""
    counts = np.array([count_triplets(text) for text in texts]).reshape(-1, NUM_BUCKETS)
    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    parts = (
        [zlib.crc32(text) & 0xFF for text in texts],
        [((len(text) + 1) ** _STEPS_PER_DOUBLING).bit_length() - 1 for text in texts],
        ratios @ [16, 1],
        codes.reshape(-1, NUM_BUCKETS // 4, 4) @ [64, 16, 4, 1],
    )
    return [row.tobytes().hex() for row in np.column_stack(parts).astype(np.uint8)]
