"""Tests for the ML models: held-out quality, look-ahead leakage and degenerate input."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col, unwrap_udt

from marketmart.learning import factors, queries, sentiment, softmax
from marketmart.plans import loads
from marketmart.schema import DIM_SECURITY, FACT_NEWS, NEWS_LABELS, RAW_NEWS_ARTICLES
from marketmart.settings import DEFAULT_TEST_FROM
from tests.builders import make_bars_df, make_df, append_rows
from tests.compare import assert_same_rows, to_tuples
from tests.measure import measured

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    ("tones", "expected"),
    [
        ((None, 7, 1, -1), [0, 0, 0, 0]),
        ((1, 1, -1, -1), [1, 1, 1, 1]),
        ((1, -1, 1, -1), [1, -1, 1, -1]),
        ((1, -1, -1, 1), [1, -1, 1, -1]),
    ],
)
def test_sentiment_learns_from_training_labels_only(
    spark, warehouse, tmp_path, tones, expected
):
    # The headlines are synthetic. The first two articles form the training set.
    articles = [
        {"article_id": str(i), "date_key": key, "title": title}
        for i, (key, title) in enumerate(
            (key, title)
            for key in (20250131, 20250201)
            for title in ("strong", "far from strong")
        )
    ]
    append_rows(warehouse, FACT_NEWS, articles)
    labels = make_df(
        spark, NEWS_LABELS, (a | {"sentiment": t} for a, t in zip(articles, tones))
    )
    run = sentiment.learn_news_sentiment(
        warehouse, labels, str(tmp_path / "m"), DEFAULT_TEST_FROM
    )
    assert [
        prediction
        for _, prediction in sorted(to_tuples(run.articles, "article_id", "predicted"))
    ] == expected


def make_synthetic_articles(spark, count):
    """Build synthetic articles, each with a unique word and a word that usually predicts the label."""
    return spark.range(0, count, numPartitions=2).selectExpr(
        "int(id % 3) - 1 AS sentiment",
        "elt(int(if(id % 7 = 0, id div 21, id) % 3) + 1, 'weak', 'flat', 'strong') AS title",
        "translate(string(id), '0123456789', 'abcdefghij') AS description",
    )


@pytest.mark.parametrize("strength", [0.1, 0.003])
def test_softmax_weights_match_spark_ml_logistic_regression(spark, strength):
    words_df = make_synthetic_articles(spark, 200).select(
        (col("sentiment") + 1).alias("label"), sentiment.words().alias("words")
    )
    features_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=32, binary=True
    ).transform(words_df.union(spark.sql("SELECT 1, array()")))
    reference_model = LogisticRegression(
        regParam=strength, standardization=False, tol=1e-7
    ).fit(features_df)
    examples_df = features_df.select(
        "label", unwrap_udt("features")["indices"].alias("slots")
    )
    weights = softmax.fit_weights(
        examples_df, 32, 3, strength, tolerance=1e-4, most_passes=20
    )
    assert weights[:-1] == pytest.approx(
        reference_model.coefficientMatrix.toArray().T, abs=5e-3
    )
    assert weights[-1] == pytest.approx(
        reference_model.interceptVector.toArray(), abs=5e-3
    )
    expected_correct = sum(
        reference_model.predict(row.features) == row.label
        for row in features_df.collect()
    )
    assert softmax.count_correct(examples_df, weights) == expected_correct


def test_sentiment_training_limits_gradient_bytes_sent_to_driver(spark):
    with measured(spark) as metrics:
        assert sentiment.fit_model(make_synthetic_articles(spark, 3000)).converged
    assert metrics.result_bytes < 45e6


@pytest.mark.parametrize(
    ("histories", "rank"),
    [
        ({}, 0),
        ({"flat": [5, 5, 5]}, 0),
        ({"a": [10, 11, 10, 12], "b": [20, 22, 20, 24]}, 1),
    ],
)
def test_factor_count_does_not_exceed_matrix_rank(spark, histories, rank):
    result = factors.compute_risk_factors(make_bars_df(spark, histories))
    assert_same_rows(
        set(to_tuples(result, "factor", "explained_share")), [(1, 1.0)] * rank
    )
