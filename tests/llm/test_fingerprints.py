"""Tests for fingerprints, using a byte-by-byte reference and synthetic edits of sample texts."""

import random
import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketmart.llm.arrays import combine_hashes
from marketmart.llm.fingerprints import (
    MAX_DIFFERENCE,
    compare_versions,
    difference,
    fingerprint_documents,
    fingerprint_similarity,
)
from marketmart.llm.quartile_digest import compute_digests
from tests.compare import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_column,
    table,
)
from tests.measure import get_physical_plan

pytestmark = pytest.mark.side_by_side


def plain_digest(text: bytes) -> str:
    counts, padded = [0] * 128, bytes(4) + text
    for offsets in ((*pair, 4) for pair in combinations(range(4), 2)):
        mask = sum(255 << 8 * offset for offset in offsets)
        multiplier = int(combine_hashes(np.array([mask], np.uint64), 1)[0]) | 1
        for start in range(len(text)):
            triplet = sum(padded[start + offset] << 8 * offset for offset in offsets)
            counts[triplet * multiplier % 2**64 >> 57] += 1
    quartiles = [sorted(counts)[index] for index in (31, 63, 95)]
    log_length = max(
        exponent for exponent in range(256) if 2**exponent <= (len(text) + 1) ** 4
    )
    q1_ratio, q2_ratio = (
        15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]
    )
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{zlib.crc32(text) % 256:02x}{log_length:02x}{q1_ratio:x}{q2_ratio:x}{body:064x}"


def plain_difference(left: str, right: str) -> int:
    header_fields = (slice(2, 4), slice(4, 5), slice(5, 6))
    header_diff = sum(
        abs(int(left[field], 16) - int(right[field], 16)) for field in header_fields
    )
    left_body = int(left[6:], 16)
    right_body = int(right[6:], 16)
    bucket_diffs = (
        abs((left_body >> shift & 3) - (right_body >> shift & 3))
        for shift in range(0, 256, 2)
    )
    return min(
        300,
        (left[:2] != right[:2])
        + 4 * header_diff
        + sum((0, 1, 2, 6)[diff] for diff in bucket_diffs),
    )


def replace_random_words(rng: random.Random, text: str, edit_rate: float) -> str:
    return " ".join(
        random_text(rng, 1) if rng.random() < edit_rate else word
        for word in text.split(" ")
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=200), max_size=4))
def test_digests_match_reference_implementation(texts):
    assert compute_digests(texts) == list(map(plain_digest, texts))


def test_fingerprints_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(1), 4_000),
        "x" * 8_192,
        "x" * 8_193,
    ] * 2
    result_df = fingerprint_documents(documents(spark, texts))
    expected = {text: plain_digest((text or "").encode()) for text in set(texts)}
    assert sorted(to_tuples(result_df, "doc_id", "fingerprint")) == [
        *enumerate(map(expected.get, texts))
    ]


def test_difference_matches_reference_and_uses_no_python_udf(spark):
    rng = random.Random(1)
    digests = [rng.randbytes(35).hex() for _ in range(9)] + ["0" * 70, "f" * 70]
    digests += compute_digests([random_text(rng, 90).encode() for _ in range(9)])
    pairs = [
        (digest_a, digest_b) for digest_a in digests for digest_b in [*digests, None]
    ]
    pairs_df = table(spark, pairs, a=pa.string(), b=pa.string())
    left = col("a")
    right = col("b")
    scored_df = pairs_df.select(
        "*", difference(left, right), fingerprint_similarity(left, right)
    )
    assert "Python" not in get_physical_plan(scored_df)
    for digest_a, digest_b, score, similarity in scored_df.collect():
        assert score == (digest_b and plain_difference(digest_a, digest_b))
        assert similarity == (digest_b and pytest.approx(1 - score / MAX_DIFFERENCE))
        assert (similarity == 1) == (digest_a == digest_b)


def test_difference_grows_with_edit_rate_and_is_highest_for_unrelated_texts(samples):
    rng, texts = (
        random.Random(1),
        read_sample_column(samples / "sf0.01", "documents").values(),
    )
    texts = [text for text in dict.fromkeys(texts) if len(text) > 500][:300]
    versions = [
        [replace_random_words(rng, text, rate) for text in texts]
        for rate in (0.02, 0.1, 0.3)
    ]
    original_digests, *variant_digests = (
        compute_digests([text.encode() for text in corpus])
        for corpus in (texts, *versions, texts[::-1])
    )
    scores = [
        np.array(list(map(plain_difference, original_digests, digests)))
        for digests in variant_digests
    ]
    assert all(lower.mean() < higher.mean() for lower, higher in pairwise(scores))
    assert np.mean(scores[0] <= 75) > 0.99 and np.mean(scores[-1] > 75) > 0.95


def test_compare_versions_classifies_changes_between_crawls(spark):
    rng = random.Random(1)
    old = {doc_id: random_text(rng, 300) for doc_id in range(4)}
    new = {
        1: old[1],
        2: replace_random_words(rng, old[2], 0.03),
        3: random_text(rng, 300),
        4: None,
    }
    changes_df = compare_versions(
        *(fingerprint_documents(documents(spark, crawl)) for crawl in (old, new))
    )
    expected = ["removed", "unchanged", "edited", "rewritten", "added"]
    assert sorted(to_tuples(changes_df, "doc_id", "change")) == list(
        enumerate(expected)
    )
