"""Array helpers for the operators that process Arrow batches on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes of `text`.

    Task memory then depends on `chunk_bytes` and the longest text, not on Spark's batch settings.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine hashes with integers element-wise into order-sensitive 64-bit hashes."""
    value = left * np.uint64(_GOLDEN_RATIO_64) + np.asarray(right).astype(
        np.uint64, copy=False
    )
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        value ^= value >> np.uint64(shift)
        value *= np.uint64(multiplier)
    return value ^ (value >> np.uint64(31))


class SpanHashes:
    """Constant-time Karp-Rabin fingerprints for any span of a sequence of 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * compute_powers(_GOLDEN_RATIO_64), out=self._sums[1:])
        self._inverse_powers = compute_powers(pow(_GOLDEN_RATIO_64, -1, 1 << 64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return position-independent fingerprints of the given non-empty spans."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return combine_hashes(sums * self._inverse_powers[starts], lengths)
