"""Detect benchmark contamination in a corpus, even if numbers, names and units were substituted.

Items and documents are canonicalised, and their token windows (n-grams) are joined by hash in each
of their `TokenViews`, both as templates and verbatim. Matches that place an item at the same offset
in a document form an alignment, which is valid only if it has enough non-slot words and its slot
substitutions are consistent.

Boilerplate shared by many items, such as an instruction, does not identify any of them. Items with
the same template are searched as one class, and windows shared by several classes are excluded, so
each corpus window joins only the few items that it distinguishes.

A Bloom filter of the benchmark windows prunes most corpus windows before the join. Its size is
capped, so a larger benchmark only passes more false positives to the exact join. A second filter
holds the benchmark's non-slot vocabulary, so that any other word can fill a name slot.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
    zip_with,
)

from marketmart.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from marketmart.llm.canonical import (
    KIND_MASK,
    TokenKind,
    TokenView,
    TokenViews,
    reclassify_by_vocabulary,
    canonicalise,
)
from marketmart.llm.corpus import (
    map_batches,
    deduplicate_by_id,
    sanitize_utf8,
    exclude_ids,
)
from marketmart.operators.joins import lookup_join
from marketmart.runtime import Totals, materialize_as_parquet

_CHUNK_BYTES = 1 << 18
_WINDOW_SCHEMA = (
    "id long, reading long, n_tokens long, start long, width long, hash long, "
    "edges array<long>, slots array<long>, words array<long>"
)

# The Bloom filter uses 256 bits per window, up to 16 MiB, and is probed with both halves of a hash.
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 27
_PROBE_SHIFTS = (0, 32)


class _MatchMode(IntEnum):
    """Values of the `reading` column. `BY_SENTENCE` matches whole sentences or lines verbatim."""

    VERBATIM = 0
    BY_TOKEN = 1
    BY_PHRASE = 2
    BY_SENTENCE = 3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_tokens: Minimum number of item tokens that matching windows must cover, or all of them
            for a shorter item. A phrase that matches only as a single slot counts as one token.
        min_item_tokens: Shorter items would match almost any text, so they match only verbatim and
            as a whole sentence or line. For a verbatim match, a number, name or unit counts twice,
            since it makes an item more specific.
        min_words: Minimum number of non-slot tokens across an alignment's windows, which prevents
            matching every numeric table. An item below this can still match verbatim.
        max_sharing: Windows shared by more items than this do not count towards `min_tokens`. An
            item with too little unique text matches if all its distinctive windows are present.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_words: int = 3
    max_sharing: int = 2

    def __post_init__(self):
        if (
            min(self.window, self.min_tokens, self.min_item_tokens, self.max_sharing)
            < 1
        ):
            raise ValueError(f"invalid settings: {self}")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage leak for each document.

    The leak columns are as in `find_leaks`. Ties prefer a verbatim leak, then the smallest item id.
    """
    doc_ids = (
        documents.select(col("doc_id").cast("long"))
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    leak_cols = ("item_id", "matched_tokens", "coverage", "reparameterised")
    top_leak = F.min(
        struct(-col("coverage"), col("reparameterised").cast("int"), *leak_cols)
    )
    leaks_by_doc = (
        find_leaks(documents, benchmark, matching)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), top_leak.alias("leak"))
    )
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"leak.{name}" for name in leak_cols),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents for which `find_leaks` reports no leaks, with their columns unchanged."""
    contaminated_ids = (
        find_leaks(documents, benchmark, matching).select("doc_id").distinct()
    )
    return exclude_ids(deduplicate_by_id(documents), contaminated_ids)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the `benchmark` items (`item_id`, `text`) that each document fully or partly contains.

    Null and empty texts on either side never match, and long texts are searched in full. Items with
    identical text are deduplicated to their smallest id, which may be null. The same applies to
    items with identical templates when they match with different parameters. Documents with a null
    id are dropped and the rest are deduplicated (see `deduplicate_by_id`). Other columns are
    ignored, and an empty input on either side produces no leaks.

    Returns:
        One row per leak: `doc_id`, `item_id`, `matched_tokens`, `coverage` (the fraction of the
        item's tokens matched) and `reparameterised` (whether any slot value changed).
    """
    items = materialize_as_parquet(
        benchmark.groupBy(sanitize_utf8())
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("id", xxhash64("text"))
    )
    totals = Totals(widths=collect_set(array("reading", "width")))
    item_windows = materialize_as_parquet(
        _select_distinctive_windows(items, matching), totals
    )
    word_hashes = materialize_as_parquet(
        map_batches(items, _extract_vocabulary, "hash long").distinct()
    )
    extract_fn = partial(
        _extract_document_windows,
        matching=matching,
        widths=totals["widths"],
        bloom=_build_bloom_filter(item_windows, totals["count"]),
        vocabulary=_build_bloom_filter(word_hashes, word_hashes.count()),
    )
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
    doc_windows = map_batches(
        texts.select(col("doc_id").alias("id"), sanitize_utf8()),
        extract_fn,
        _WINDOW_SCHEMA,
    )

    n_matched = col("matched_tokens")
    n_tokens = col("n_tokens")
    return (
        _compute_alignments(doc_windows, item_windows, matching)
        .filter(_is_consistent(col("fillings")))
        .select(
            "doc_id",
            "id",
            "n_tokens",
            "n_searched",
            exists("fillings", lambda slot: slot["was"] != slot["is"]).alias("changed"),
            inline(arrays_zip("covered", "counted")),
        )
        .groupBy("doc_id", "id", "n_tokens")
        .agg(
            size(collect_set("covered")).alias("matched_tokens"),
            size(collect_set("counted")).alias("n_counted"),
            F.max("changed").alias("reparameterised"),
            F.min("n_searched").alias("n_searched"),
        )
        .filter(
            (n_matched >= col("n_searched")) | (col("n_counted") >= matching.min_tokens)
        )
        .join(items.select("id", "item_id"), "id")
        .select(
            "doc_id",
            "item_id",
            n_matched,
            (n_matched / n_tokens).alias("coverage"),
            "reparameterised",
        )
    )


def find_unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """Return the `item_id` of items with no words or numbers, which `find_leaks` cannot detect."""

    def select_tokenless_items(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            token_counts = np.diff(
                canonicalise(chunk["text"].to_pylist()).verbatim.offsets
            )
            yield {"item_id": chunk["item_id"].filter(token_counts == 0)}

    items = benchmark.select(col("item_id").cast("long"), sanitize_utf8())
    return map_batches(items, select_tokenless_items, "item_id long")


def _select_distinctive_windows(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Select the windows to search for, with `n_searched`, the item tokens they jointly cover.

    Items with the same template and slot pattern form a class, represented by its first item. Keep
    the windows that it shares with few other templates or, if there are none, its rarest windows.
    """
    extract_fn = partial(_extract_item_windows, matching=matching)
    schema = f"{_WINDOW_SCHEMA}, form long, pattern long"
    windows = materialize_as_parquet(
        map_batches(items.select("id", "text"), extract_fn, schema)
    )
    item_keys = ["id", "reading"]
    window_keys = ["hash", "width", "reading"]
    classes = (
        windows.filter("start = 0")
        .join(items.select("id", "item_id"), "id")
        .groupBy("reading", "form", "pattern")
        .agg(
            F.min(struct("item_id", "id"))["id"].alias("id"),
            count("*").alias("n_items"),
        )
    )
    class_windows = windows.join(
        materialize_as_parquet(classes.select(*item_keys, "n_items")), item_keys
    )
    window_stats = (
        class_windows.select(*window_keys, "id", "form", "n_items")
        .distinct()
        .groupBy(window_keys)
    )
    window_stats = window_stats.agg(
        count_distinct("form").alias("n_forms"),
        (F.sum("n_items") <= matching.max_sharing).alias("is_specific"),
    )
    min_forms = F.min("n_forms").over(Window.partitionBy(item_keys))
    selected = materialize_as_parquet(
        lookup_join(class_windows, window_stats, window_keys)
        .withColumn("most", greatest(min_forms, lit(matching.max_sharing)))
        .filter("n_forms <= most")
    )
    tokens = selected.selectExpr(
        *item_keys, "explode(sequence(edges[0], edges[width] - 1)) AS token"
    )
    token_counts = tokens.groupBy(item_keys).agg(
        size(collect_set("token")).alias("n_searched")
    )
    return selected.join(token_counts, item_keys)


def _compute_alignments(
    doc_windows: DataFrame, item_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the `covered` tokens and slot substitutions (`fillings`) per document, item and offset.

    For a phrase in a single slot, only the first token is `counted`. An alignment has at most one
    match per item token. Windows with enough non-slot words also form a separate alignment, so that
    inconsistent numbers cannot mask matching text next to them.
    """
    edges, width = col("item.edges"), col("width")
    min_words = least(width, lit(matching.min_words))
    scopes = array_distinct(array(lit(False), size("item.words") >= min_words))
    substitutions = zip_with(
        "item.slots",
        "doc.slots",
        lambda old, new: struct(old.alias("was"), new.alias("is")),
    )

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_list(arrays)))

    return (
        doc_windows.alias("doc")
        .join(item_windows.alias("item"), ["hash", "width", "reading"])
        .withColumn("wordy_only", explode(scopes))
        .groupBy(
            col("doc.id").alias("doc_id"),
            "item.id",
            "item.n_tokens",
            "n_searched",
            "reading",
            "width",
            "wordy_only",
            col("doc.start") - col("item.start"),
        )
        .agg(
            collect_union(sequence(edges[0], edges[width] - 1)).alias("covered"),
            collect_union(
                F.slice(edges, 1, expr("int(if(is_specific, width, 0))"))
            ).alias("counted"),
            collect_union(substitutions).alias("fillings"),
            size(collect_union(col("item.words"))).alias("n_words"),
        )
        .filter(col("n_words") >= min_words)
    )


def _is_consistent(substitutions: Column) -> Column:
    """Check that each item value has a single replacement and that distinct names stay distinct."""

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    names = F.filter(
        substitutions,
        lambda slot: slot["was"].bitwiseAND(KIND_MASK) == TokenKind.NAME.value,
    )
    return all_distinct(substitutions["was"]) & all_distinct(names["is"])


def _build_bloom_filter(hashes_df: DataFrame, n_windows: int) -> Broadcast:
    n_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_WINDOW << n_windows.bit_length())
    probes = [
        shiftrightunsigned("hash", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        hashes_df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _probe_bloom_filter(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    candidates = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit = hashes[candidates] >> shift & (64 * len(words) - 1)
        candidates = candidates[words[(bit >> 6).view(np.int64)] >> (bit & 63) & 1 == 1]
    return candidates


def _extract_vocabulary(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        tokens = canonicalise(chunk["text"].to_pylist()).by_token
        yield {"hash": np.unique(tokens.symbols[~tokens.is_slot]).view(np.int64)}


def _views_by_mode(views: TokenViews) -> list[tuple[_MatchMode, TokenView]]:
    verbatim, by_token, by_phrase, *_ = views
    return list(zip(_MatchMode, (verbatim, by_token, by_phrase, verbatim)))


def _extract_item_windows(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[dict]:
    """Yield item windows with hashes of the item's template (`form`) and repeated-slot `pattern`."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        ids = chunk["id"].to_numpy()
        views = canonicalise(chunk["text"].to_pylist())
        n_slots = np.diff(
            lengths_to_offsets(views.by_token.is_slot)[views.by_token.offsets]
        )
        for mode, view in _views_by_mode(views):
            lengths = np.diff(view.offsets)
            span_hashes = SpanHashes(view.symbols)
            weighted_lengths = lengths + n_slots if view is views.verbatim else lengths
            is_eligible = (weighted_lengths < matching.min_item_tokens) == (
                mode == _MatchMode.BY_SENTENCE
            )
            widths = np.minimum(lengths, matching.window) * is_eligible
            slots = np.split(
                view.slots, lengths_to_offsets(view.is_slot)[view.offsets[1:-1]]
            )
            patterns = np.array(
                [_hash_slot_pattern(values.tolist()) for values in slots]
            )
            for rows, columns in _extract_windows(
                view, matching, {n: widths == n for n in set(widths) - {0}}
            ):
                template_hashes = span_hashes.of(
                    view.offsets[rows], lengths[rows]
                ).view(np.int64)
                columns |= {
                    "id": ids[rows],
                    "form": template_hashes,
                    "pattern": patterns[rows],
                }
                yield {"reading": np.full(len(rows), mode.value), **columns}


def _hash_slot_pattern(values: list[int]) -> int:
    index_by_value: dict[int, int] = {}
    return hash(
        tuple(index_by_value.setdefault(value, len(index_by_value)) for value in values)
    )


def _extract_document_windows(
    batches: Iterable[pa.RecordBatch],
    matching: MatchConfig,
    widths: Sequence[Sequence[int]],
    bloom: Broadcast,
    vocabulary: Broadcast,
) -> Iterator[dict]:
    """Yield document windows that pass the Bloom filter, for each (mode, width) pair in `widths`."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        ids = chunk["id"].to_numpy()
        views = canonicalise(chunk["text"].to_pylist())
        reclassified = reclassify_by_vocabulary(
            views, partial(_probe_bloom_filter, words=vocabulary.value)
        )
        templates = [
            (_MatchMode.BY_TOKEN, reclassified.by_token),
            (_MatchMode.BY_PHRASE, reclassified.by_phrase),
        ]
        for mode, view in _views_by_mode(views) + templates:
            masks_by_width = {
                n: np.diff(view.offsets) >= n
                for item_mode, n in widths
                if item_mode == mode
            }
            is_boundary = views.is_bound if mode == _MatchMode.BY_SENTENCE else None
            for rows, columns in _extract_windows(
                view, matching, masks_by_width, bloom, is_boundary
            ):
                yield {
                    "id": ids[rows],
                    "reading": np.full(len(rows), mode.value),
                    **columns,
                }


def _extract_windows(
    reading: TokenView,
    matching: MatchConfig,
    masks_by_width: dict,
    bloom: Broadcast | None = None,
    is_boundary: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, dict]]:
    """For each width, yield the source row indices and columns of the windows in one token view."""
    if not masks_by_width:
        return
    symbols, offsets, edges, is_slot, slots = reading
    lengths = np.diff(offsets)
    span_hashes = SpanHashes(symbols)
    slot_positions = np.flatnonzero(is_slot)
    for width, mask in masks_by_width.items():
        starts = concat_ranges(offsets[:-1][mask], lengths[mask] - width + 1)
        if is_boundary is not None:
            starts = starts[is_boundary[starts] & is_boundary[starts + width]]
        if bloom:
            starts = starts[
                _probe_bloom_filter(span_hashes.of(starts, width), bloom.value)
            ]
        first_slot = np.searchsorted(slot_positions, starts)
        n_slots = np.searchsorted(slot_positions, starts + width) - first_slot
        rows = np.searchsorted(offsets, starts, "right") - 1
        # Skip texts whose windows have too few non-slot words in total to form an alignment.
        has_min_words = np.bincount(rows, width - n_slots)[rows] >= min(
            width, matching.min_words
        )
        rows, starts, first_slot, n_slots = (
            arr[has_min_words] for arr in (rows, starts, first_slot, n_slots)
        )
        first_token = edges[offsets[rows]]
        n_edges = np.full_like(starts, width + 1)
        window_edges = edges[concat_ranges(starts, n_edges)] - np.repeat(
            first_token, n_edges
        )
        window_slots = slots[concat_ranges(first_slot, n_slots)].view(np.int64)
        positions = concat_ranges(starts, np.full_like(starts, width))
        word_positions = positions[~is_slot[positions]] - np.repeat(
            offsets[rows], width - n_slots
        )
        columns = {
            "n_tokens": edges[offsets[rows + 1]] - first_token,
            "start": starts - offsets[rows],
            "width": np.full_like(starts, width),
            "hash": span_hashes.of(starts, width).view(np.int64),
            "edges": pa.ListArray.from_arrays(
                lengths_to_offsets(n_edges), window_edges
            ),
            "slots": pa.ListArray.from_arrays(
                lengths_to_offsets(n_slots), window_slots
            ),
            "words": pa.ListArray.from_arrays(
                lengths_to_offsets(width - n_slots), word_positions
            ),
        }
        yield rows, columns
