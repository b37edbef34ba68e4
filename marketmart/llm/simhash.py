"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from marketmart.llm.arrays import iter_text_chunks
from marketmart.llm.corpus import (
    prepare_documents,
    map_batches,
    deduplicate_by_id,
    exclude_ids,
)
from marketmart.llm.covering import link_close_points
from marketmart.operators.graph import connected_components
from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize_as_parquet

_SEED = 42
_CHUNK_BYTES = 1 << 21
_SHINGLES_PER_STEP = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, *, shingle_length: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are within Hamming distance `max_distance`, transitively.

    Fingerprints are deduplicated first, so any number of exact duplicates is a single graph node.

    A null or blank text has fingerprint 0 and is matched like any other. Long texts are not
    truncated. Rows with a null id are dropped, duplicate ids are deduplicated (see
    `deduplicate_by_id`), extra columns are ignored, and empty input returns no rows.

    Returns:
        One row per document: `doc_id`, `fingerprint` (64 bits stored as a long) and
        `component_id`, the smallest `doc_id` in its group.
    """
    if shingle_length < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle_length=shingle_length)
    fingerprints = materialize_as_parquet(
        map_batches(
            prepare_documents(documents),
            fingerprint_fn,
            "doc_id long, fingerprint long",
        )
    )
    nodes = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(link_close_points(nodes, max_distance))
    # Force sort-merge joins: each side may have a row per document, and broadcasting it would take
    # many times its Parquet size in memory.
    components = nodes.join(roots.hint("merge"), "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return lookup_join(fingerprints, components.hint("merge"), ["fingerprint"])


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id, unchanged, from each near-duplicate group."""
    groups = near_duplicate_groups(documents, **options)
    return exclude_ids(
        deduplicate_by_id(documents), groups.filter("doc_id != component_id")
    )


def fingerprint(text: bytes, shingle_length: int) -> int:
    """Compute the SimHash of a text: the bitwise majority vote of its shingles' XXH64 hashes.

    A shingle is `shingle_length` consecutive words, ASCII-lowercased and joined by spaces. A
    shorter text forms a single shingle. Every occurrence of a shingle votes, and ties give 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_length, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_length: int
) -> Iterator[dict]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        fingerprints = [
            fingerprint(text, shingle_length) for text in chunk["text"].to_pylist()
        ]
        yield {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
