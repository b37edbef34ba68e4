"""Recompression (Jez, 2015): locally consistent parsing, so equal substrings share inner symbols.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the
symbols into left and right classes and merges every adjacent left-right pair. Symbol ids and
classes are derived from content hashes, so they are consistent across tasks without a shared
dictionary.

Each symbol tracks its *context*: the span of words that determines it. Wherever that span occurs,
in any text, the parse has the same symbol at the same relative position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketmart.llm.arrays import SpanHashes, mark_run_starts, combine_hashes

_INDEX_BITS = np.uint64(32)
_NO_SYMBOL = np.iinfo(np.uint64).max


class Symbols(NamedTuple):
    """One level of a parse. A symbol begins at word `start`; its context is [`low`, `high`)."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def parse(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Parse a sequence of word hashes, yielding the symbols after each round.

    The first and last words are sentinels: a context that includes either one is invalid.
    """
    start = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, start, start, start + 1)
    for round_index in range(rounds):
        symbols = _compress_pairs(_compress_runs(symbols, words), round_index)
        yield symbols


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    symbol_ids, start, low, high = symbols
    end = np.append(start[1:], np.int32(len(words)))
    # One adjacent word is usually enough to distinguish a symbol from its neighbour. Include the
    # neighbour's full context only when it is not.
    new_low = np.minimum(low, start - 1)
    new_high = np.maximum(high, end + 1)
    same_last_word = np.flatnonzero(~mark_run_starts(words[end - 1]))
    same_first_word = np.flatnonzero(~mark_run_starts(words[start]))
    for current, neighbour in (
        (same_last_word, same_last_word - 1),
        (same_first_word - 1, same_first_word),
    ):
        new_low[current] = np.minimum(new_low[current], low[neighbour])
        new_high[current] = np.maximum(new_high[current], high[neighbour])

    is_run_start = mark_run_starts(symbol_ids)
    heads = np.flatnonzero(is_run_start)
    repeats = np.flatnonzero(~is_run_start)
    runs = Symbols(symbol_ids[heads], start[heads], new_low[heads], new_high[heads])
    repeat_run_ids = repeats - np.arange(len(repeats)) - 1
    np.minimum.at(runs.low, repeat_run_ids, new_low[repeats])
    np.maximum.at(runs.high, repeat_run_ids, new_high[repeats])
    repeated_runs, repeat_counts = np.unique(repeat_run_ids, return_counts=True)
    runs.name[repeated_runs] = combine_hashes(runs.name[repeated_runs], repeat_counts)
    return runs


def _compress_pairs(symbols: Symbols, round_index: int) -> Symbols:
    symbol_ids, start, low, high = symbols
    is_left = (symbol_ids & np.uint64(1 << round_index % 64)) != 0
    # Pairing depends only on the next symbol for a left symbol, and on the previous for a right.
    neighbour = np.arange(-1, len(symbol_ids) - 1) + 2 * is_left
    low = np.minimum(low, low.take(neighbour, mode="clip"))
    high = np.maximum(high, high.take(neighbour, mode="clip"))

    is_pair_start = is_left[:-1] & ~is_left[1:]
    pair_starts = np.flatnonzero(is_pair_start)
    symbol_ids = symbol_ids.copy()
    symbol_ids[pair_starts] = combine_hashes(
        symbol_ids[pair_starts], symbol_ids[pair_starts + 1]
    )
    keep_idx = np.flatnonzero(np.append(True, ~is_pair_start))
    return Symbols(symbol_ids[keep_idx], start[keep_idx], low[keep_idx], high[keep_idx])


def select_window_anchors(
    words: np.ndarray, hashes: SpanHashes, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select an anchor symbol for each window of `width` words, based only on its content.

    A symbol is a candidate if its context lies inside the window and covers at least two fifths of
    it, which makes accidental matches rare. Narrow contexts are preferred because they are shared
    by the most neighbouring windows, with ties broken by the lowest hash. A window with no
    candidate, such as one inside a long run, falls back to its own hash.

    Returns:
        For each window, its anchor (a hash of the symbol and its context) and an occurrence id,
        which two windows share only if they selected the same occurrence of the symbol.
    """
    min_span = max(1, 2 * width // 5)
    # Each round grows symbols by a third on average, and contexts are about three symbols wide.
    rounds = max(1, round(np.log(width / 4) / np.log(4 / 3)))
    candidates = []
    for symbol_ids, _, low, high in parse(words, rounds):
        span = high - low
        eligible = np.flatnonzero((span >= min_span) & (span <= width))
        eligible = eligible[(low[eligible] > 0) & (high[eligible] < len(words))]
        candidates.append((symbol_ids[eligible], low[eligible], span[eligible]))
    symbol_ids, low, span = map(np.concatenate, zip(*candidates))
    anchor = combine_hashes(symbol_ids, hashes.of(low, span))

    scaled_span = (span.astype(np.uint64) << np.uint64(8)) // np.uint64(width + 1)
    rank = (scaled_span << np.uint64(24)) | (anchor >> np.uint64(40))
    rank = (rank << _INDEX_BITS) | np.arange(len(rank), dtype=np.uint64)
    best_rank = np.full(len(words), _NO_SYMBOL)
    for span_length in range(min_span, width + 1):
        best_rank[:-1] = np.minimum(best_rank[:-1], best_rank[1:])
        matching = np.flatnonzero(span == span_length)
        np.minimum.at(best_rank, low[matching], rank[matching])

    best_rank = best_rank[starts]
    unanchored = np.flatnonzero(best_rank == _NO_SYMBOL)
    occurrence_ids = best_rank.astype(np.uint32)
    occurrence_ids[unanchored] = len(anchor) + np.arange(len(unanchored))
    return (
        np.append(anchor, hashes.of(starts[unanchored], width))[occurrence_ids],
        occurrence_ids,
    )
