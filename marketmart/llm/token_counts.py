"""Token counts per field or section, computed from document-level token offsets.

Tokenizing each section separately would introduce token boundaries that the model never sees.
Instead, each document is tokenized once and its token spans are joined to its section spans.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from marketmart.llm.arrays import mark_run_starts, concat_ranges, iter_text_chunks
from marketmart.llm.corpus import map_batches, sanitize_utf8
from marketmart.llm.encoding import broadcast_tokenizer, create_encoder

# Matches the first line as `lead` and each later line as `paragraph`, including the line feed.
LEAD_AND_PARAGRAPHS = r"(?P<lead>\A[^\n]+\n?)|(?P<paragraph>[^\n]+\n?)"
ATTRIBUTION_RULES = ("majority", "first", "last")

_CHUNK_BYTES = 1 << 21
_SECTIONS_SCHEMA = "array<struct<name string, start long, end long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)

_Section = tuple[str | None, int, int]


def count_section_tokens(
    documents: DataFrame,
    sections: str | Column = LEAD_AND_PARAGRAPHS,
    *,
    rule: str = "majority",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count the tokens in each document section, assigning each token to at most one section.

    Requires no shuffle. Rows are processed independently regardless of `doc_id`, so duplicate input
    rows produce duplicate output. Null text is treated as empty, long texts are not truncated,
    other columns are ignored, and empty input returns no rows.

    Args:
        sections: Either a Python regular expression whose matches are the sections, named after
            the matching group, or an array column of (name, start, end) spans in code points.
            Explicit spans are sorted, then clipped to fit the text and not overlap earlier spans.
            Spans with a null bound are ignored.
        rule: How to assign a token that overlaps several sections: to the `first`, the `last`, or
            the one containing the `majority` of its characters, with ties going to the earliest.

    Returns:
        One row per section with `doc_id`, `section` (its index), `name`, `start`, `end`,
        `n_tokens`, `n_crossing` (assigned tokens that cross its boundaries) and `doc_tokens`. A row
        with a null `section` counts the tokens outside all sections, and is also emitted for a
        document with no sections. For each document, `n_tokens` sums to `doc_tokens`.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    pattern = re.compile(sections) if isinstance(sections, str) else None
    spans_col = lit(None) if pattern else sections
    input_df = documents.select(
        col("doc_id").cast("long"),
        sanitize_utf8(),
        spans_col.cast(_SECTIONS_SCHEMA).alias("sections"),
    )
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    count_fn = partial(_count_tokens, tokenizer=tokenizer, pattern=pattern, rule=rule)
    return map_batches(input_df, count_fn, _COUNTS_SCHEMA)


def count_field_tokens(
    records: DataFrame, fields: Sequence[str], *, separator: str = "\n", **options: str
) -> DataFrame:
    """Concatenate text columns and run `count_section_tokens` with one section per column.

    Null fields are treated as empty. Tokens entirely within a separator belong to no section.
    """
    field_cols = [sanitize_utf8(field) for field in fields]
    spans = []
    start = lit(0)
    for field, field_col in zip(fields, field_cols):
        spans.append(struct(lit(field), start, start + length(field_col)))
        start = start + length(field_col) + len(separator)
    documents = records.select(
        "doc_id",
        concat_ws(separator, *field_cols).alias("text"),
        array(*spans).alias("fields"),
    )
    return count_section_tokens(documents, col("fields"), **options)


def _count_tokens(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    pattern: re.Pattern | None,
    rule: str,
) -> Iterator[list[tuple]]:
    encoder = create_encoder(tokenizer.value)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        rows = []
        for doc_id, text, spans in zip(*chunk.to_pydict().values()):
            if pattern:
                sections = [
                    (match.lastgroup, *match.span()) for match in pattern.finditer(text)
                ]
            else:
                sections = _make_disjoint_sections(spans, len(text))
            token_start, token_end = encoder.spans(text)
            n_tokens, n_crossing = _assign_tokens_to_sections(
                token_start, token_end, sections, rule
            )
            total = len(token_start)
            for idx, section in enumerate(sections):
                rows.append(
                    (doc_id, idx, *section, n_tokens[idx], n_crossing[idx], total)
                )
            if total > sum(n_tokens) or not sections:
                rows.append(
                    (doc_id, None, None, None, None, total - sum(n_tokens), 0, total)
                )
        yield rows


def _make_disjoint_sections(
    spans: list[dict | None] | None, text_length: int
) -> list[_Section]:
    valid_spans = [
        span
        for span in spans or ()
        if span and None not in (span["start"], span["end"])
    ]
    sections, last_end = [], 0
    for span in sorted(valid_spans, key=lambda span: (span["start"], span["end"])):
        start = min(max(span["start"], last_end), text_length)
        last_end = min(max(span["end"], start), text_length)
        sections.append((span["name"], start, last_end))
    return sections


def _assign_tokens_to_sections(
    token_start: np.ndarray, token_end: np.ndarray, sections: list[_Section], rule: str
) -> list[list[int]]:
    """Return per-section counts of assigned tokens and of those that cross a section boundary.

    Both sides are sorted, so the interval join takes two binary searches per token.
    """
    start, end = (
        np.array([section[1:] for section in sections], np.int64).reshape(-1, 2).T
    )
    non_empty = np.flatnonzero(end > start)
    start, end = start[non_empty], end[non_empty]
    assignments = np.searchsorted(end, token_start, "right")
    n_overlaps = np.searchsorted(start, token_end, "left") - assignments

    ambiguous = np.flatnonzero(n_overlaps > 1)
    if len(ambiguous):
        token_idx = np.repeat(ambiguous, n_overlaps[ambiguous])
        section_idx = concat_ranges(assignments[ambiguous], n_overlaps[ambiguous])
        overlap = np.minimum(token_end[token_idx], end[section_idx])
        overlap -= np.maximum(token_start[token_idx], start[section_idx])
        sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[
            rule
        ]
        assignments[ambiguous] = section_idx[np.lexsort((sort_key, token_idx))][
            mark_run_starts(token_idx)
        ]

    is_assigned = n_overlaps > 0
    assignments = assignments[is_assigned]
    is_crossing = (token_start[is_assigned] < start[assignments]) | (
        token_end[is_assigned] > end[assignments]
    )
    counts = np.zeros((2, len(sections)), np.int64)
    counts[:, non_empty] = [
        np.bincount(idx, minlength=len(non_empty))
        for idx in (assignments, assignments[is_crossing])
    ]
    return counts.tolist()
