"""Fuzzy document fingerprints for estimating how much two texts differ without reading them.

Fingerprints are `quartile_digest` hashes. They are computed map-side and can be stored instead of
the text, so comparing two crawls shuffles only 70 characters per document. Comparisons use native
column expressions.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    conv,
    least,
    lit,
    shiftright,
    substring,
    when,
    xxhash64,
)

from marketmart.llm.corpus import prepare_documents
from marketmart.llm.quartile_digest import NUM_BUCKETS, HEADER_BYTES, compute_digests

# Unrelated texts of equal length score about 200, and less if they share a language.
MAX_DIFFERENCE = 300

_POINTS_PER_STEP = 4
_OPPOSITE_QUARTILE_POINTS = 6

# Buckets are compared 16 at a time, as eight hex digits. The mask selects each bucket's low bit.
_WORD_DIGITS = 8
_LOW_BITS_MASK = 0x55555555


def fingerprint(text: Column) -> Column:
    """Fingerprint the full text, of any length. Null gets the fingerprint of the empty string."""

    def digest_batch(texts: pa.Array) -> pa.Array:
        return pa.array(compute_digests(texts.to_pylist()), pa.string())

    return arrow_udf(digest_batch, "string")(coalesce(text.cast("binary"), lit(b"")))


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two fingerprints, from 0 (equal) to `MAX_DIFFERENCE`, or null.

    Each bucket adds the absolute difference of its two codes, or 6 for opposite quartiles. Each
    step of difference in length or in a quartile ratio adds 4, and a checksum mismatch adds 1.
    """

    def parse_fields(offset: int, n_digits: int) -> list[Column]:
        hex_fields = (
            substring(digest, offset + 1, n_digits) for digest in (left, right)
        )
        return [conv(field, 16, 10).cast("long") for field in hex_fields]

    def field_distance(offset: int, n_digits: int) -> Column:
        left_value, right_value = parse_fields(offset, n_digits)
        return F.abs(left_value - right_value)

    body_offsets = range(
        2 * HEADER_BYTES, 2 * HEADER_BYTES + NUM_BUCKETS // 2, _WORD_DIGITS
    )
    score = (
        (field_distance(0, 2) > 0).cast("int")
        + _POINTS_PER_STEP
        * (field_distance(2, 2) + field_distance(4, 1) + field_distance(5, 1))
        + sum(
            _bucket_distance(*parse_fields(offset, _WORD_DIGITS))
            for offset in body_offsets
        )
    )
    both_non_null = left.isNotNull() & right.isNotNull()
    return least(score, when(both_non_null, MAX_DIFFERENCE)).cast("int")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Convert `difference` to a similarity from 0 (nothing in common) to 1 (equal fingerprints)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` and a `text_hash` for exact change detection, per document.

    Identical texts get identical values. Null text is treated as empty, and long texts are hashed
    in full, chunk by chunk. Rows with a null id are dropped and the rest are deduplicated (see
    `deduplicate_by_id`). Other columns are ignored, and an empty input produces no rows.
    """
    text = col("text")
    return prepare_documents(documents).select(
        "doc_id",
        fingerprint(text).alias("fingerprint"),
        xxhash64(text).alias("text_hash"),
    )


def compare_versions(
    old: DataFrame, new: DataFrame, *, max_edit_difference: int = 75
) -> DataFrame:
    """Classify how each document changed between two outputs of `fingerprint_documents`.

    Returns:
        One row per `doc_id` in either input, with `difference` (null unless it is in both) and
        `change`: 'added', 'removed', 'unchanged', 'edited' (a difference of at most
        `max_edit_difference`) or 'rewritten'.
    """
    old_fingerprint = col("old.fingerprint")
    new_fingerprint = col("new.fingerprint")
    change_type = (
        when(old_fingerprint.isNull(), "added")
        .when(new_fingerprint.isNull(), "removed")
        .when(col("old.text_hash") == col("new.text_hash"), "unchanged")
        .when(col("difference") <= max_edit_difference, "edited")
        .otherwise("rewritten")
    )
    return (
        old.alias("old")
        .join(new.alias("new"), "doc_id", "full")
        .withColumn("difference", difference(old_fingerprint, new_fingerprint))
        .select("doc_id", "difference", change_type.alias("change"))
    )


def _bucket_distance(left: Column, right: Column) -> Column:
    """Score 16 packed buckets: 1 per quartile that only one code exceeds, or 6 for all three."""

    def quartile_masks(codes: Column) -> tuple[Column, ...]:
        high = shiftright(codes, 1).bitwiseAND(_LOW_BITS_MASK)
        low = codes.bitwiseAND(_LOW_BITS_MASK)
        return high.bitwiseOR(low), high, high.bitwiseAND(low)

    diff_masks = [
        a.bitwiseXOR(b) for a, b in zip(quartile_masks(left), quartile_masks(right))
    ]
    n_opposite = bit_count(diff_masks[0].bitwiseAND(diff_masks[-1]))
    return (
        sum(map(bit_count, diff_masks))
        + (_OPPOSITE_QUARTILE_POINTS - len(diff_masks)) * n_opposite
    )
