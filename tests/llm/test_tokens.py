"""Tests for the encoder and token counts, checked against the tokenizer library's IDs and offsets."""

import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marketmart.llm import queries
from marketmart.llm.encoding import ByteLevelEncoder, create_encoder
from marketmart.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    plain_tokenizer,
    random_text,
    read_sample_column,
    table,
    tokenizer_path,
)

pytestmark = pytest.mark.side_by_side

SPANS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\xa0", "'s", "'LL", "the", "7", "<|endoftext|>"]
)


@cache
def encoder():
    return create_encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


def make_spans_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), spans=SPANS_TYPE)


@settings(deadline=None, max_examples=500)
@given(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join))
def test_fast_encoder_matches_library_ids_and_offsets(text):
    expected = plain_tokenizer().encode(text, add_special_tokens=False)
    assert isinstance(encoder(), ByteLevelEncoder)
    assert encoder().ids(text).tolist() == expected.ids
    assert list(zip(*encoder().spans(text))) == expected.offsets


def test_special_tokens_are_recognized_unless_literal_specials_is_set():
    text = "a <|endoftext|> b"
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    assert encoder().ids(text).tolist() == [64, 220, 50256, 275]
    literal_ids = (
        create_encoder(tokenizer_json, literal_specials=True).ids(text).tolist()
    )
    assert 50256 not in literal_ids and plain_tokenizer().decode(literal_ids) == text


def test_encodes_very_long_whitespace_run():
    assert len(encoder().ids(" " * 1_100_000 + "x")) == 1_100_000


def test_sample_section_counts_sum_to_document_counts(spark, samples):
    texts = read_sample_column(samples / "sf0.01", "documents")
    totals = Counter()
    counts = queries.token_counts(spark, str(samples / "sf0.01")).toArrow()
    for doc_id, n_tokens in to_tuples(counts, "doc_id", "n_tokens"):
        totals[doc_id] += n_tokens
    encodings = plain_tokenizer().encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    assert (
        totals
        == dict(to_tuples(counts, "doc_id", "doc_tokens"))
        == dict(zip(texts, map(len, encodings)))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_random_sections_match_brute_force(spark, rule, name):
    rng = random.Random(1)
    rows = []
    token_counts = Counter()
    crossing_counts = Counter()
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS[1:], *(random_text(rng, 12) for _ in range(40))]
    ):
        boundaries = sorted(rng.choices(range(len(text) + 1), k=14))
        spans = [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8]
        rows.append((doc_id, text, [("part", *span) for span in spans]))
        for token_start, token_end in (
            plain_tokenizer(name).encode(text, add_special_tokens=False).offsets
        ):
            overlaps = [
                min(token_end, end) - max(token_start, start) for start, end in spans
            ]
            candidates = [index for index, size in enumerate(overlaps) if size > 0] or [
                None
            ]
            majority = max(
                candidates, key=lambda index: index is None or overlaps[index]
            )
            section = {
                "first": candidates[0],
                "last": candidates[-1],
                "majority": majority,
            }[rule]
            token_counts[doc_id, section] += 1
            crossing_counts[doc_id, section] += (
                section is not None and overlaps[section] < token_end - token_start
            )
    result = count_section_tokens(
        make_spans_df(spark, rows),
        col("spans"),
        rule=rule,
        tokenizer_path=tokenizer_path(name),
    )
    assert_same_rows(
        to_tuples(
            result.filter("n_tokens > 0"), "doc_id", "section", "n_tokens", "n_crossing"
        ),
        [(*key, count, crossing_counts[key]) for key, count in token_counts.items()],
    )


def test_fields_are_concatenated_before_encoding(spark):
    rows = [(1, "Hello", "big world"), (2, None, "")]
    docs_df = table(spark, rows, doc_id=pa.int64(), title=pa.string(), text=pa.string())
    result = count_field_tokens(docs_df, ["title", "text"], separator=" ")
    assert_same_rows(
        to_tuples(result, "doc_id", "name", "n_tokens", "n_crossing"),
        [(1, "title", 1, 0), (1, "text", 2, 1)]
        + [(2, "title", 0, 0), (2, "text", 0, 0), (2, None, 1, 0)],
    )


def test_malformed_spans_are_sorted_and_clipped(spark):
    spans = [("b", 2, 99), None, ("lost", None, 3), ("a", -5, 3)]
    spans_df = make_spans_df(spark, [(1, "one two", spans), (2, "one", None)])
    result = count_section_tokens(spans_df, col("spans"))
    assert_same_rows(
        to_tuples(result, "doc_id", "name", "start", "end", "n_tokens"),
        [(1, "a", 0, 3, 1), (1, "b", 3, 7, 1), (2, None, None, None, 1)],
    )


def test_sections_default_to_lines(spark):
    result = count_section_tokens(documents(spark, ["Title\none two", None]))
    assert_same_rows(
        to_tuples(result, "doc_id", "name", "n_tokens"),
        [(0, "lead", 2), (0, "paragraph", 2), (1, None, 0)],
    )
