"""Tests that the pipeline applies every stage's filtering and preserves clean documents."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.compare import to_tuples
from tests.llm.corpora import benchmark, documents, labels, plain_tokenizer, random_text


def test_drops_bad_documents_and_packs_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, rng.randint(60, 600)) for _ in range(80)]
    benchmark_item = random_text(rng, 20)
    # The footer, low-quality documents and leaked benchmark item are synthetic.
    texts = [f"{text}\nPage {i} of our archive" for i, text in enumerate(clean_texts)]
    texts += [
        random_text(rng, 20),
        random_text(rng, 90).replace(" ", "### "),
        clean_texts[0],
        clean_texts[1].replace(" a", "  A"),
        *[clean_texts[2]] * 6,
        f"{random_text(rng, 70)} {benchmark_item}",
    ]
    metadata_columns = {
        "lang": lit("en"),
        "source": lit("web"),
        "n_chars": length("text"),
    }
    tables = {
        "documents": documents(spark, texts).withColumns(metadata_columns),
        "labels": labels(spark, [(doc_id, 1) for doc_id in range(80)]),
        "benchmark": benchmark(spark, [benchmark_item]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    token_ids_by_doc = defaultdict(list)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, _, token_bytes in sorted(
        to_tuples(packed_df, "doc_id", "start", "ids")
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    decoded = {
        doc_id: plain_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == dict(enumerate(clean_texts))


def test_line_dedup_recomputes_n_chars_and_drops_short_documents(spark):
    rng = random.Random(1)
    texts = [
        f"Home | About us\n{random_text(rng, n_words)}"
        for n_words in (90, 70, 51, 50, 49, 2)
    ]
    docs_df = documents(spark, texts).withColumn("n_chars", lit(None).cast("long"))
    actual = sorted(to_tuples(corpus_pipeline.line_dedup(spark, docs_df, "unused")))
    assert actual == [
        (doc_id, text[16:], len(text) - 16) for doc_id, text in enumerate(texts[:4])
    ]
