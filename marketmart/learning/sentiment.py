"""News sentiment classification, trained on manually labelled articles.

The model is a logistic regression over hashed word features. Its size is independent of the
vocabulary, and both training and scoring run in the JVM. Regularisation is tuned with the
`softmax` solver, which needs far fewer passes over the data.
"""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    unwrap_udt,
    when,
    xxhash64,
)

from marketmart.functions.dates import key_of
from marketmart.learning import softmax
from marketmart.runtime import run_in_parallel, materialize, materialize_as_parquet
from marketmart.schema import FACT_NEWS
from marketmart.sources.warehouse import Version, Warehouse
from marketmart.sources.writes import update_rows

log = logging.getLogger(__name__)

SENTIMENT_LABELS = (-1, 0, 1)

# Phrases that negate the next word. The negated word becomes a separate feature.
_NEGATION_PATTERN = (
    r"\b(?:not|no|never|hardly|anything but|far from|fails? to|no longer)\s+"
)
_NUM_HASH_FEATURES = 1 << 16

# Candidate regularisation parameters, default first. One in `_VALIDATION_FOLDS` training
# articles is held out to select among them.
_REG_PARAMS = (0.01, 0.1, 0.003)
_VALIDATION_FOLDS = 5
# Training stops at this relative gradient. The iteration limit only guards against non-convergence.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1000

# Warehouse marker holding the path of the model that loads use to score new articles.
_MODEL_MARKER = "sentiment_model"


class FitResult(NamedTuple):
    """A fitted model and whether it converged. Both are None if there is no training data."""

    model: PipelineModel | None
    converged: bool | None


class SentimentRun(NamedTuple):
    """The result of a training run.

    Attributes:
        articles: Each article's split (`role`), `predicted` sentiment and stored score.
        test_accuracy: Accuracy on the test split, or None if that split is empty.
        converged: Whether training converged, or None if the training split is empty.
    """

    articles: DataFrame
    test_accuracy: float | None
    converged: bool | None


def words() -> Column:
    """Tokenize an article's full title and description into lower-case words."""
    text = lower(concat_ws(" ", "title", "description"))
    return regexp_extract_all(
        regexp_replace(text, _NEGATION_PATTERN, "not_"), lit(r"[\p{L}_]+"), 0
    )


def assign_splits(news: DataFrame, labels: DataFrame, test_from: date) -> DataFrame:
    """Add each article's `sentiment` label and its split, `role`: 'train', 'test' or 'unlabelled'."""
    valid_labels = labels.filter(col("sentiment").isin(*SENTIMENT_LABELS))
    role = (
        when(col("sentiment").isNull(), "unlabelled")
        .when(col("date_key") < key_of(test_from), "train")
        .otherwise("test")
    )
    return news.join(valid_labels, "article_id", "left").withColumn("role", role)


def fit_model(train_df: DataFrame) -> FitResult:
    """Fit a model that predicts `sentiment` from title and description.

    Regularisation is tuned on a validation split of the input, then the model is fitted on all rows.
    """
    is_validation = pmod(xxhash64("title", "description"), lit(_VALIDATION_FOLDS)) == 0
    examples = materialize(
        train_df.select(
            "sentiment", words().alias("words"), is_validation.alias("held_back")
        )
    )
    n_splits = examples.select("held_back").distinct().count()
    if not n_splits:
        return FitResult(None, None)
    indexer = StringIndexer(
        inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"
    )
    encoders = [
        indexer.fit(examples),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
    ]
    reg_param = _REG_PARAMS[0]
    if n_splits == 2:
        encoded_df = PipelineModel(encoders).transform(examples)
        reg_param = _select_reg_param(encoded_df, len(encoders[0].labels))
    classifier = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = Pipeline(stages=[*encoders, classifier]).fit(examples)
    converged = model.stages[-1].summary.totalIterations < _MAX_ITERATIONS
    # Clear the training summary: it references the session, which Spark 4.1 cannot serialize to
    # tasks once it has observed a write.
    model.stages[-1]._java_obj.setSummary(
        train_df.sparkSession._jvm.scala.Option.empty()
    )
    return FitResult(model, converged)


def _select_reg_param(encoded_df: DataFrame, n_labels: int) -> float:
    """Return the regularisation parameter with the best accuracy on the `held_back` rows."""
    feature_indices = unwrap_udt("features")["indices"].alias("slots")
    examples = materialize_as_parquet(
        encoded_df.select("label", feature_indices, "held_back")
    )
    train_df = examples.filter("NOT held_back")
    validation_df = examples.filter("held_back")
    stopping_criteria = {"tolerance": _TOLERANCE, "most_passes": _MAX_ITERATIONS}

    def evaluate(reg_param: float) -> int:
        weights = softmax.fit_weights(
            train_df, _NUM_HASH_FEATURES, n_labels, reg_param, **stopping_criteria
        )
        return softmax.count_correct(validation_df, weights)

    trials = (partial(evaluate, reg_param) for reg_param in _REG_PARAMS)
    scores = run_in_parallel(encoded_df.sparkSession, trials)
    return _REG_PARAMS[scores.index(max(scores))]


def predict_sentiment(articles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the `predicted` sentiment and its expected value, `sentiment_score`, to each article.

    Both are 0 if `model` is None.
    """
    scored_df = articles
    predicted = lit(0)
    score = lit(0)
    if model is not None:
        indexer, *stages = model.stages
        sentiments = [int(label) for label in indexer.labels]
        scored_df = PipelineModel(stages).transform(
            articles.withColumn("words", words())
        )
        probabilities = vector_to_array(col("probability"))
        predicted = get(lit(sentiments), col("prediction").cast("int"))
        score = sum(
            probabilities[i] * sentiment for i, sentiment in enumerate(sentiments)
        )
    passthrough_cols = [name for name in articles.columns if name != "sentiment_score"]
    stored_score = score.cast(FACT_NEWS.columns["sentiment_score"]).alias(
        "sentiment_score"
    )
    return scored_df.select(
        *passthrough_cols, predicted.alias("predicted"), stored_score
    )


def score_with_stored_model(articles: DataFrame, version: Version) -> DataFrame:
    """Score articles with the warehouse's saved model, or return them unchanged if it has none."""
    model_path = version.marks.get(_MODEL_MARKER)
    return (
        predict_sentiment(articles, PipelineModel.load(model_path))
        if model_path
        else articles
    )


def learn_news_sentiment(
    warehouse: Warehouse, labels: DataFrame, model_path: str, test_from: date
) -> SentimentRun:
    """Train on the labelled articles before `test_from`, save the model and score all articles.

    Only files with a changed score are rewritten. Later loads score their new articles themselves.
    """
    role = col("role")
    score = col("sentiment_score")
    examples = assign_splits(warehouse.read(FACT_NEWS), labels, test_from)
    model, converged = fit_model(examples.filter(role == "train"))
    with warehouse.transaction() as txn:
        if model is not None:
            model.save(model_path)
            txn.marks[_MODEL_MARKER] = model_path
        news = txn.read(FACT_NEWS).withColumn("old_score", score)
        scores = materialize_as_parquet(
            predict_sentiment(news, model).select(
                "article_id", "date_key", "predicted", score, "old_score"
            )
        )
        changed_df = scores.filter(~score.eqNullSafe(col("old_score")))
        update_rows(txn, FACT_NEWS, changed_df.select("article_id", "date_key", score))
    articles = assign_splits(scores, labels, test_from)

    is_correct = (col("predicted") == col("sentiment")).cast("double")
    (accuracy,) = articles.filter(role == "test").agg(avg(is_correct)).first()
    log.info(
        "sentiment model %s: converged %s, test accuracy %s",
        model_path,
        converged,
        accuracy,
    )
    results = articles.select("article_id", role, "predicted", score)
    return SentimentRun(results, accuracy, converged)
