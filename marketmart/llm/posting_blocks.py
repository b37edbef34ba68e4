"""Posting lists split into clustered blocks, and exact top-k search with block-level pruning.

The blocks follow Seismic (Bruch, Nardini, Rulli and Venturini, 2024): a term's documents are
clustered by vector similarity, and each block's summary is their element-wise maximum. Unlike
Seismic, no postings are dropped and no bounds are scaled down, so pruning never misses a hit.

Query terms are processed from rarest to most frequent, so a document is first visited under its
rarest term. A summary therefore only needs the block's own term and more frequent ones. It is stored
for the most frequent terms, quantized upwards to one byte each. Other terms are bounded by the maximum
of their own list. So are all terms for a single-block list, whose summary would exceed it in size.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmart.llm.arrays import mark_run_starts, lengths_to_offsets, concat_ranges

# Terms are delimited by ASCII control characters, whitespace and punctuation.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_MAX_IMPACT = 1_000_000
_IMPACT_PER_LEVEL = -(-_MAX_IMPACT // 255)
_SKETCH_SIZE = 32
_INITIAL_BATCH_SIZE = 4

# Maps each byte to its lowercase form, or to 0 if it is a delimiter.
_NORMALISATION_TABLE = re.sub(
    f"(?!{TERM_PATTERN}).".encode(), b"\0", bytes(range(256)), flags=re.DOTALL
).lower()


class Postings(NamedTuple):
    """Posting lists for a batch of texts, longest first, so a list's index is its term's rank.

    Attributes:
        offsets: The postings of list `i` span `offsets[i]` to `offsets[i + 1]`.
        docs: Text index of each posting.
        counts: Term frequency of each posting.
        lengths: Number of terms in each text, including repeats.
    """

    terms: pa.Array
    offsets: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def split_terms(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize UTF-8 texts, lowercasing A-Z. Return the terms in order and the count per text."""
    data = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE), np.uint8
    )
    starts, ends = np.flatnonzero(np.diff(data != 0)).reshape(-1, 2).T
    lengths = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    return _to_binary_array(data[data != 0], lengths_to_offsets(ends - starts)), lengths


def build_postings(texts: list[bytes]) -> Postings:
    """Tokenize the texts with `split_terms` and build their posting lists."""
    tokens, lengths = split_terms(texts)
    encoded = tokens.dictionary_encode()
    pairs = encoded.indices.to_numpy().astype(np.int64) * len(texts)
    pairs, counts = np.unique(
        pairs + np.repeat(np.arange(len(texts)), lengths), return_counts=True
    )
    doc_freqs = np.bincount(pairs // len(texts))
    term_order = np.argsort(-doc_freqs, kind="stable")
    posting_order = concat_ranges(
        lengths_to_offsets(doc_freqs)[term_order], doc_freqs[term_order]
    )
    terms = encoded.dictionary.take(term_order)
    offsets = lengths_to_offsets(doc_freqs[term_order])
    return Postings(
        terms,
        offsets,
        pairs[posting_order] % len(texts),
        counts[posting_order],
        lengths,
    )


def compute_impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Compute BM25 impacts (saturated term frequencies) in millionths. `damping` is in thousandths."""
    scaled_counts = 1000 * counts.astype(np.int64)
    return _MAX_IMPACT * scaled_counts // (scaled_counts + damping)


def build_posting_blocks(
    postings: Postings, damping: np.ndarray, block_size: int, summary_terms: int
) -> dict[str, pa.Array]:
    """Cluster posting lists into blocks and return their columns, with postings ordered by block.

    For each block, `block_sizes` holds its size, `peaks` the maximum quantized impact of its own
    term, and `summaries` the maximum quantized impacts of the top-ranked terms.
    """
    terms, offsets, docs, counts, _ = postings
    doc_freqs = np.diff(offsets)
    order = np.arange(len(docs))
    levels = (-(-compute_impacts(counts, damping[docs]) // _IMPACT_PER_LEVEL)).astype(
        np.uint8
    )
    n_dims = min(summary_terms, len(terms))
    vectors = np.zeros((len(damping), n_dims), np.uint8)
    frequent_slice = slice(offsets[n_dims])
    vectors[docs[frequent_slice], np.repeat(np.arange(n_dims), doc_freqs[:n_dims])] = (
        levels[frequent_slice]
    )
    sketches = vectors @ np.random.default_rng(0).standard_normal(
        (n_dims, _SKETCH_SIZE), np.float32
    )

    block_starts, summaries = [], []
    for rank in range(np.count_nonzero(doc_freqs > block_size)):
        term_slice = slice(offsets[rank], offsets[rank + 1])
        clusters = _assign_clusters(
            sketches[docs[term_slice]], -(-doc_freqs[rank] // block_size)
        )
        cluster_order = np.argsort(clusters, kind="stable")
        order[term_slice] = order[term_slice][cluster_order]
        cluster_starts = np.flatnonzero(mark_run_starts(clusters[cluster_order]))
        blocks = np.split(vectors[docs[order[term_slice]], :rank], cluster_starts[1:])
        block_starts.append(term_slice.start + cluster_starts)
        summaries.append(b"".join(block.max(axis=0).tobytes() for block in blocks))
    block_starts = np.concatenate([*block_starts, offsets[len(summaries) :]])
    first_blocks = np.searchsorted(block_starts, offsets)
    return {
        "term": terms,
        "rank": np.arange(len(terms), dtype=np.int32),
        "n_documents": doc_freqs,
        "docs": _to_list_array(docs[order], offsets),
        "counts": _to_list_array(counts[order], offsets),
        "block_sizes": _to_list_array(np.diff(block_starts), first_blocks),
        "peaks": _to_binary_array(
            np.maximum.reduceat(levels[order], block_starts[:-1]), first_blocks
        ),
        "summaries": pa.array(
            summaries + [b""] * (len(terms) - len(summaries)), pa.binary()
        ),
    }


class BlockSearcher:
    """Top-k searcher over a subset of the lists from `build_posting_blocks` for one document set.

    Attributes:
        n_scored: Cumulative number of documents scored across all queries.
    """

    def __init__(self, lists: pa.Table, doc_ids: np.ndarray, damping: np.ndarray):
        def flatten_column(name: str) -> np.ndarray:
            return pc.list_flatten(lists[name]).to_numpy()

        self._numbers = {
            term: list_index
            for list_index, term in enumerate(lists["term"].to_pylist())
        }
        self._ranks = lists["rank"].to_numpy()
        self._doc_ids = doc_ids
        self.n_scored = 0
        self._peaks, self._summaries = (
            lists[name].to_pylist() for name in ("peaks", "summaries")
        )
        self._highest = np.array([max(peaks) for peaks in self._peaks])
        doc_freqs = lists["n_documents"].to_numpy()
        self._docs = flatten_column("docs")
        self._block_sizes = flatten_column("block_sizes")
        self._block_starts = lengths_to_offsets(self._block_sizes)
        self._first_blocks = lengths_to_offsets([len(peaks) for peaks in self._peaks])
        # Build a forward index so a document can be fully scored from any list it appears in.
        doc_order = np.argsort(self._docs, kind="stable")
        self._vector_offsets = lengths_to_offsets(
            np.bincount(self._docs, minlength=len(doc_ids))
        )
        self._vector_lists = np.repeat(np.arange(len(doc_freqs)), doc_freqs)[doc_order]
        self._vector_impacts = compute_impacts(
            flatten_column("counts"), damping[self._docs]
        )[doc_order]

    def best(
        self, query: dict[bytes, int], k: int, min_score: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` documents that score at least `min_score`.

        `query` maps terms to weights. The weights and `min_score` must be positive. Each list's
        blocks are scanned in descending order of upper bound, in batches of increasing size, until
        the bounds fall below `min_score` or the current `k`-th score.
        """
        weights = np.zeros(len(self._ranks), np.int64)
        for term in query.keys() & self._numbers.keys():
            weights[self._numbers[term]] = query[term]
        ids, scores = np.zeros((2, 0), np.int64)
        is_scored = np.zeros(len(self._doc_ids), bool)
        for list_index, bounds, max_score in self._bounds(weights):
            if max_score < min_score:
                break
            pending = np.argsort(-bounds)
            batch_size = _INITIAL_BATCH_SIZE
            while len(pending := pending[bounds[pending] >= min_score]):
                blocks = self._first_blocks[list_index] + pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = _INITIAL_BATCH_SIZE * batch_size
                docs = self._docs[
                    concat_ranges(self._block_starts[blocks], self._block_sizes[blocks])
                ]
                docs = docs[~is_scored[docs]]
                is_scored[docs] = True
                ids = np.concatenate([ids, self._doc_ids[docs]])
                scores = np.concatenate([scores, self._scores(docs, weights)])
                top_k = np.lexsort((ids, -scores))[
                    : min(k, np.count_nonzero(scores >= min_score))
                ]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(scores) == k else min_score
        return ids, scores

    def _bounds(self, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (list index, block upper bounds, max score) for each query term, rarest first.

        A block's bound applies to documents first visited in that block. The max score is an upper
        bound over all blocks in this list and all later lists.
        """
        list_indices = np.flatnonzero(weights)
        list_indices = list_indices[np.argsort(-self._ranks[list_indices])]
        negated_ranks = -self._ranks[list_indices]
        weights = weights[list_indices]
        # Suffix sums of each term's maximum possible score contribution.
        suffix_bounds = lengths_to_offsets(
            (weights * self._highest[list_indices])[::-1]
        )[::-1]
        for position, list_index in enumerate(list_indices.tolist()):
            peaks = np.frombuffer(self._peaks[list_index], np.uint8)
            summaries = np.frombuffer(self._summaries[list_index], np.uint8).reshape(
                len(peaks), -1
            )
            summary_start = negated_ranks.searchsorted(-summaries.shape[1], "right")
            levels = (
                summaries[:, -negated_ranks[summary_start:]] @ weights[summary_start:]
            )
            levels += (
                peaks * weights[position]
                + suffix_bounds[position + 1]
                - suffix_bounds[summary_start]
            )
            yield list_index, levels * _IMPACT_PER_LEVEL, suffix_bounds[
                position
            ] * _IMPACT_PER_LEVEL

    def _scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._vector_offsets[docs]
        sizes = self._vector_offsets[docs + 1] - starts
        entries = concat_ranges(starts, sizes)
        self.n_scored += len(docs)
        products = weights[self._vector_lists[entries]] * self._vector_impacts[entries]
        return np.add.reduceat(products, lengths_to_offsets(sizes)[:-1])


def _assign_clusters(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run one k-means assignment step, using `n_clusters` evenly spaced points as centroids."""
    centroids = points[np.arange(n_clusters) * len(points) // n_clusters]
    return np.argmax(
        2 * points @ centroids.T - np.square(centroids).sum(axis=1), axis=1
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
