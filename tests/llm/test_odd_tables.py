"""Edge-case tests for every operator and pipeline stage.

Covers empty tables, nulls, duplicate rows, long texts and column name conflicts.
"""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES
from marketmart.llm import warc
from marketmart.llm.decontamination import flag_contaminated
from marketmart.llm.fingerprints import fingerprint_documents
from marketmart.llm.html_text import extract_text
from marketmart.llm.line_templates import remove_template_lines
from marketmart.llm.packing import pack_documents
from marketmart.llm.quality import judge_quality
from marketmart.llm.sharding import assign_shards
from marketmart.llm.simhash import near_duplicate_groups
from marketmart.llm.substrings import remove_repeated_substrings
from marketmart.llm.token_counts import count_section_tokens
from marketmart.runtime import new_work_dir
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, benchmark, labels, random_text, table

pytestmark = pytest.mark.side_by_side

CONFLICTING_COLUMN_NAMES = (
    "row count size group lane anchor start length offset fingerprint node words lines line "
    "dropped stratum kept level id hash pool piece digest original sections shard item_id "
    "quality a.b"
).split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(random.Random(1), 60),
    random_text(random.Random(2), 100_000),
    "x" * 300_000,
]
CLEAN_ROWS = [(doc_id, text, None, None, None) for doc_id, text in enumerate(TEXTS)]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    *CLEAN_ROWS,
    (None, "no id", "en", "web", 5),
    (8, None, "en", "web", 0),
]


def make_corpus_df(spark, rows, extra_columns=()):
    string_type, long_type = pa.string(), pa.int64()
    df = table(
        spark,
        rows,
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))


def as_pages(rows):
    return rows.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def archived(rows):
    spark = rows.sparkSession
    work_dir = new_work_dir(spark, "test")
    warc.write_archives(as_pages(rows), f"{work_dir}/streams")
    warc.normalise_archives(spark, f"{work_dir}/streams", f"{work_dir}/seekable")
    records_df = warc.read_records(warc.read_index(spark, f"{work_dir}/seekable"))
    return warc.resolve_revisits(records_df, size=length("payload"))


ID_KEYED_OPERATORS = {
    "substrings": remove_repeated_substrings,
    "shards": lambda rows: assign_shards(rows, shard_count=8),
    "simhash": near_duplicate_groups,
    "lines": lambda rows: remove_template_lines(rows, report="lines")[
        "doc_id", "text", "lines"
    ],
    "quality": lambda rows: judge_quality(
        rows, labels(rows.sparkSession, [(8, 1), (None, None)])
    ),
    "leaks": lambda rows: flag_contaminated(
        rows, benchmark(rows.sparkSession, TEXTS[:9])
    ),
    "archives": archived,
    "packing": pack_documents,
    "fingerprints": fingerprint_documents,
}
ROW_WISE_OPERATORS = {
    "tokens": count_section_tokens,
    "html": lambda rows: extract_text(as_pages(rows)),
}


@pytest.mark.parametrize("name", ID_KEYED_OPERATORS)
def test_keyed_operators_ignore_duplicates_null_ids_and_extra_columns(spark, name):
    expected = to_tuples(ID_KEYED_OPERATORS[name](make_corpus_df(spark, CLEAN_ROWS)))
    assert {row[0] for row in expected} == set(range(len(TEXTS)))
    assert_same_rows(
        to_tuples(
            ID_KEYED_OPERATORS[name](
                make_corpus_df(spark, DIRTY_ROWS, CONFLICTING_COLUMN_NAMES)
            )
        ),
        expected,
    )


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_preserve_duplicates(spark, name):
    rows = [*CLEAN_ROWS, (None, None, None, None, None)]
    expected = to_tuples(ROW_WISE_OPERATORS[name](make_corpus_df(spark, rows)))
    assert {row[0] for row in expected} == {row[0] for row in rows}
    assert_same_rows(
        to_tuples(
            ROW_WISE_OPERATORS[name](
                make_corpus_df(spark, rows * 2, CONFLICTING_COLUMN_NAMES)
            )
        ),
        expected * 2,
    )


@pytest.mark.parametrize("name", ID_KEYED_OPERATORS | ROW_WISE_OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        to_tuples(
            (ID_KEYED_OPERATORS | ROW_WISE_OPERATORS)[name](make_corpus_df(spark, []))
        )
        == []
    )


@pytest.mark.parametrize("name", ID_KEYED_OPERATORS | ROW_WISE_OPERATORS)
def test_operators_tolerate_invalid_utf8(spark, name):
    docs_df = make_corpus_df(spark, CLEAN_ROWS[:1]).withColumn(
        "text", lit(b"caf\xe9 \xff").cast("string")
    )
    assert len((ID_KEYED_OPERATORS | ROW_WISE_OPERATORS)[name](docs_df).collect()) == 1


@pytest.mark.parametrize("name", dict(STAGES))
def test_stages_handle_dirty_and_empty_input(spark, samples, name):
    def run_stage(rows, extra_columns=()):
        return dict(STAGES)[name](
            spark, make_corpus_df(spark, rows, extra_columns), str(samples / "sf0.001")
        )

    expected = run_stage(CLEAN_ROWS).toArrow()
    actual = run_stage(DIRTY_ROWS, CONFLICTING_COLUMN_NAMES).toArrow()
    assert (8,) in to_tuples(expected, "doc_id") and to_tuples(run_stage([])) == []
    assert_same_rows(to_tuples(actual, *expected.column_names), to_tuples(expected))
    if name != "packing":
        assert (
            actual.column_names
            == make_corpus_df(spark, [], CONFLICTING_COLUMN_NAMES).columns
        )
        assert set(to_tuples(actual, *CONFLICTING_COLUMN_NAMES)) == {
            tuple(CONFLICTING_COLUMN_NAMES)
        }
