"""Tests for substring deduplication, checked against a brute-force scan of all windows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmart.llm import queries
from marketmart.llm.arrays import SpanHashes, mark_run_starts, combine_hashes
from marketmart.llm.recompression import parse, select_window_anchors
from marketmart.llm.substrings import remove_repeated_substrings
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_column,
    write_documents,
)

pytestmark = pytest.mark.side_by_side


def brute_force_deduplicate(texts: dict, window: int = 20):
    seen = set()
    for doc_id in sorted(texts):
        words, removed_indices = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := b" ".join(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), hashlib.sha256(
            deduped_text
        ).hexdigest()


def with_text_digests(result):
    for *fields, text in to_tuples(result, "doc_id", "n_words", "n_removed", "text"):
        yield *fields, hashlib.sha256(b" ".join(text.encode().split())).hexdigest()


def generate_overlapping_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts that mix random words, runs, periodic patterns and spans of earlier texts."""
    pool, texts = random_text(rng, 60).split(), []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 5)):
            start = rng.randrange(len(pool))
            length = rng.randint(1, 45)
            new_words = random_text(rng, length).split()
            pattern = rng.choices("ab", k=rng.randint(1, 7))
            choices = (
                new_words,
                (pattern * length)[:length],
                rng.choices("ab", k=length),
            )
            words += rng.choice([*choices, pool[start : start + length]])
        pool += words
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_data_matches_brute_force(spark, samples, scale):
    result = queries.substring_dedup(spark, str(samples / scale))
    assert_same_rows(
        to_tuples(result),
        brute_force_deduplicate(read_sample_column(samples / scale, "documents")),
    )


def test_edge_case_texts_match_brute_force(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(f"{text} \n" * 25 for text in EDGE_CASE_TEXTS)] * 2
    result = queries.substring_dedup(spark, write_documents(tmp_path, texts))
    assert_same_rows(to_tuples(result), brute_force_deduplicate(dict(enumerate(texts))))


@pytest.mark.parametrize("window", [1, 2, 7, 20, 50])
def test_repetitive_and_overlapping_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = dict(
        zip(
            rng.sample(range(-(2**40), 2**40), 600),
            generate_overlapping_texts(rng, 600),
        )
    )
    result = remove_repeated_substrings(documents(spark, texts), window)
    assert_same_rows(with_text_digests(result), brute_force_deduplicate(texts, window))


def test_result_is_independent_of_arrow_batch_boundaries(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = dict(enumerate(generate_overlapping_texts(random.Random(1), 400)))
    result = remove_repeated_substrings(documents(spark, texts))
    assert_same_rows(with_text_digests(result), brute_force_deduplicate(texts))


def test_removal_requires_full_window_and_preserves_whitespace(spark):
    texts = ["a b c d", "x\ty\n\na b c\nz", "b c q"]
    result = remove_repeated_substrings(documents(spark, texts), window=3)
    assert sorted(to_tuples(result)) == [
        (0, "a b c d", 4, 0, []),
        (1, "x\ty\n\nz", 6, 3, [[2, 5]]),
        (2, "b c q", 3, 0, []),
    ]


def test_texts_are_scanned_and_shuffled_once(spark, samples, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = queries.substring_dedup(spark, str(samples / "sf0.001"))
    result.toArrow()
    final_plan = (
        result._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    )
    assert final_plan.count("FileScan") == 1


@settings(deadline=None)
@given(
    *[
        st.lists(st.integers(1, 3), min_size=min_size, max_size=40)
        for min_size in (1, 20, 1)
    ]
)
def test_window_anchor_is_independent_of_context(prefix, passage, suffix):
    def get_anchors(left, right):
        word_hashes = combine_hashes(np.array([*left, *passage, *right], np.uint64), 0)
        starts = np.arange(len(passage) - 19) + len(left)
        return select_window_anchors(word_hashes, SpanHashes(word_hashes), starts, 20)[
            0
        ].tolist()

    assert get_anchors(prefix, suffix) == get_anchors([4], [5])


def test_recompression_rounds_shrink_text_and_anchors_are_sparse():
    word_hashes = combine_hashes(np.arange(50_000, dtype=np.uint64), 0)
    sizes = np.array(
        [len(word_hashes), *(len(level.name) for level in parse(word_hashes, 6))]
    )
    assert np.allclose(sizes[1:] / sizes[:-1], 3 / 4, atol=0.02)
    _, occurrence = select_window_anchors(
        word_hashes, SpanHashes(word_hashes), np.arange(1, 49_000), 20
    )
    assert mark_run_starts(occurrence).mean() < 1 / 7
