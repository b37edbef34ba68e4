"""Substring deduplication: remove every span that already occurred earlier in the corpus.

Shuffling every sliding window of words would move many times the corpus size. Instead,
recompression assigns each window an *anchor*, a high-level symbol shared by identical windows.
Adjacent windows usually have the same anchor and are shuffled together as one *segment*. Segments
are then grouped by anchor:

- a segment with a unique anchor contains no duplicates;
- a segment with the same words as an earlier one is a *copy*, and all its windows are duplicates;
- the rest, typically at the boundaries of a duplicate span, are compared window by window.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lag, size, struct, when
from xxhash import xxh3_64_intdigest

from marketmart.llm.arrays import (
    SpanHashes,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from marketmart.llm.corpus import prepare_documents, map_batches
from marketmart.llm.recompression import select_window_anchors
from marketmart.operators.joins import lookup_join

_CHUNK_BYTES = 1 << 19
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

_SEGMENTS_SCHEMA = (
    "doc_id long, start int, n_windows int, anchor long, content long, "
    "is_copy boolean, has_variants boolean, is_delegate boolean"
)
_WINDOWS_SCHEMA = "doc_id long, start int, anchor long, content long"
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long, removed array<array<int>>"
)


def remove_repeated_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a span of `window` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller `doc_id`, or starts at a lower
    offset in the same document. Windows are taken from the original input and compared by 64-bit
    hash. Each word is removed with its trailing whitespace; the rest of the text is unchanged.

    A null text is treated as empty, and a text shorter than one window is unchanged. Long texts are
    not truncated, so a task needs memory proportional to its longest text. Rows with a null id are
    dropped, duplicate ids are deduplicated (see `deduplicate_by_id`), extra columns are ignored,
    and empty input returns no rows.

    Returns:
        One row per document: `doc_id`, the remaining `text`, `n_words` before removal,
        `n_removed`, and `removed`, the [start, end) word offsets of each removed span.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    # Shuffle the texts once; all three passes below reuse that shuffle. Sorting makes batching
    # deterministic, so a retried task selects the same representative segments (`is_delegate`).
    texts = prepare_documents(documents).repartition("doc_id")
    segments = map_batches(
        texts.sortWithinPartitions("doc_id"),
        partial(_build_segments, window=window),
        _SEGMENTS_SCHEMA,
    )
    texts_with_segments = texts.join(_find_shared_segments(segments), "doc_id", "left")

    candidates = texts_with_segments.select(
        "doc_id",
        "text",
        F.filter("shared", lambda segment: ~segment.is_copy).alias("unsure"),
    ).filter(size("unsure") > 0)
    windows = map_batches(
        candidates, partial(_expand_windows, window=window), _WINDOWS_SCHEMA
    )

    copies = F.filter("shared", lambda segment: segment.is_copy)
    texts_with_spans = texts_with_segments.join(
        _find_duplicate_windows(windows), "doc_id", "left"
    ).select(
        "doc_id",
        "text",
        copies["start"].alias("copy_starts"),
        copies["n_windows"].alias("copy_windows"),
        "window_starts",
    )
    deduplicated = map_batches(
        texts_with_spans,
        partial(_remove_duplicate_spans, window=window),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Collect each document's segments that are copies or need window-level comparison."""
    # Avoid skew on hot anchors: only one representative per anchor and batch goes to the anchor's
    # shared partition. All other segments are salted by doc_id.
    salt = when(~col("is_delegate"), col("doc_id"))
    ordered_spec = Window.partitionBy("anchor", "lane").orderBy(
        "content", "doc_id", "start"
    )
    unbounded_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content_hash = col("content")
    return (
        segments.withColumn("lane", salt)
        .select(
            "doc_id",
            "start",
            "n_windows",
            "anchor",
            (
                col("is_copy")
                | content_hash.eqNullSafe(lag(content_hash).over(ordered_spec))
            ).alias("is_copy"),
            (
                F.max("has_variants").over(unbounded_spec)
                | (
                    F.min(content_hash).over(unbounded_spec)
                    != F.max(content_hash).over(unbounded_spec)
                )
            ).alias("has_variants"),
        )
        .filter("is_copy OR has_variants")
        .groupBy("doc_id")
        .agg(
            collect_list(struct("start", "n_windows", "anchor", "is_copy")).alias(
                "shared"
            )
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Collect each document's start offsets of windows that duplicate an earlier window."""
    keys = ["anchor", "content"]
    position = struct("doc_id", "start")
    first_occurrences = (
        windows.groupBy(*keys)
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return (
        lookup_join(windows, first_occurrences, keys)
        .filter(position != col("first"))
        .groupBy("doc_id")
        .agg(collect_list("start").alias("window_starts"))
    )


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def _build_segments(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[dict]:
    for batch in batches:
        parsed_chunks = [
            _parse_chunk(chunk, window)
            for chunk in iter_text_chunks([batch], _CHUNK_BYTES)
        ]
        doc_id, start, n_windows, anchor, content_hash = map(
            np.concatenate, zip(*parsed_chunks)
        )

        # Flag duplicates within the batch before the shuffle. The sort is stable, so the earliest
        # occurrence stays first.
        order = np.lexsort((content_hash, anchor))
        is_new_anchor = mark_run_starts(anchor[order])
        is_new_variant = mark_run_starts(anchor[order], content_hash[order])
        group_ids = np.cumsum(is_new_anchor) - 1
        is_representative, is_copy, has_variants = np.empty((3, len(order)), bool)
        is_representative[order], is_copy[order] = is_new_anchor, ~is_new_variant
        has_variants[order] = (np.bincount(group_ids[is_new_variant]) > 1)[group_ids]

        # Merge adjacent copies into one row, since they need no further comparison.
        keep_idx = np.flatnonzero(~is_copy | mark_run_starts(doc_id, is_copy))
        yield {
            "doc_id": doc_id[keep_idx],
            "start": start[keep_idx],
            "n_windows": np.add.reduceat(n_windows, keep_idx),
            "anchor": anchor[keep_idx].view(np.int64),
            "content": content_hash[keep_idx].view(np.int64),
            "is_copy": is_copy[keep_idx],
            "has_variants": has_variants[keep_idx],
            "is_delegate": is_representative[keep_idx],
        }


def _parse_chunk(chunk: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return the doc_id, start, window count, anchor and content hash of a chunk's segments."""
    doc_words = [text.split() for text in chunk["text"].to_pylist()]
    n_words = np.fromiter(map(len, doc_words), np.int64)
    word_hashes = _hash_words(chain([b""], *doc_words, [b""]))
    span_hashes = SpanHashes(word_hashes)
    text_starts = lengths_to_offsets(n_words)[:-1] + 1
    starts = concat_ranges(text_starts, np.maximum(n_words - window + 1, 0))
    anchor, occurrence_ids = select_window_anchors(
        word_hashes, span_hashes, starts, window
    )

    first_windows = np.flatnonzero(mark_run_starts(occurrence_ids))
    n_windows = np.diff(first_windows, append=len(starts))
    starts = starts[first_windows]
    row_idx = np.searchsorted(text_starts, starts, "right") - 1
    content_hash = span_hashes.of(starts, n_windows + window - 1)
    doc_id = chunk["doc_id"].to_numpy()[row_idx]
    return (
        doc_id,
        starts - text_starts[row_idx],
        n_windows,
        anchor[first_windows],
        content_hash,
    )


def _expand_windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        segment_counts = chunk["unsure"].value_lengths().to_numpy()
        segments = chunk["unsure"].flatten()
        start, n_windows, anchor = (
            segments.field(name).to_numpy() for name in ("start", "n_windows", "anchor")
        )
        doc_words = [text.split() for text in chunk["text"].to_pylist()]
        row_idx, n_words = (
            np.repeat(np.arange(len(chunk)), segment_counts),
            n_windows + window - 1,
        )
        segment_words = (
            doc_words[i][low:high]
            for i, low, high in zip(row_idx, start, start + n_words)
        )
        span_hashes = SpanHashes(_hash_words(chain.from_iterable(segment_words)))
        content_hash = span_hashes.of(
            concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows), window
        )
        yield {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy()[row_idx], n_windows),
            "start": concat_ranges(start, n_windows),
            "anchor": np.repeat(anchor, n_windows),
            "content": content_hash.view(np.int64),
        }


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[list[tuple]]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        yield [
            _remove_spans_from_text(window=window, **row) for row in chunk.to_pylist()
        ]


def _remove_spans_from_text(
    doc_id: int,
    text: bytes,
    copy_starts: list[int] | None,
    copy_windows: list[int] | None,
    window_starts: list[int] | None,
    window: int,
) -> tuple:
    duplicates = [(start, 1) for start in window_starts or ()]
    duplicates += zip(copy_starts or (), copy_windows or ())
    removed: list[list[int]] = []
    for start, n_windows in sorted(duplicates):
        end = start + n_windows + window - 1
        if removed and start <= removed[-1][1]:
            removed[-1][1] = end
        else:
            removed.append([start, end])

    in_word = _IS_WORD_BYTE.take(np.frombuffer(text, np.uint8))
    word_offsets = np.append(
        np.flatnonzero(in_word & mark_run_starts(in_word)), len(text)
    )
    keep_bounds = [0, *word_offsets[list(chain.from_iterable(removed))], len(text)]
    remaining = b"".join(
        text[low:high] for low, high in zip(keep_bounds[::2], keep_bounds[1::2])
    )
    return (
        doc_id,
        remaining,
        len(word_offsets) - 1,
        sum(end - start for start, end in removed),
        removed,
    )
