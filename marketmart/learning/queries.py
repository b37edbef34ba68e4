"""Named ML jobs. Models are saved to `model_path`, defaulting to the shared work directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmart.learning import factors, sentiment
from marketmart.model.star import Star
from marketmart.runtime import new_work_dir
from marketmart.schema import FACT_NEWS, NEWS_LABELS
from marketmart.settings import DEFAULT_AS_OF, DEFAULT_TEST_FROM
from marketmart.sources.exports import create_working_copy


def learn_news_sentiment(
    spark: SparkSession,
    location: str,
    test_from: date = DEFAULT_TEST_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train a sentiment model on manual labels and score all articles in a working copy."""
    warehouse = create_working_copy(spark, location, (FACT_NEWS, NEWS_LABELS))
    model_path = model_path or new_work_dir(spark, "sentiment-model")
    labels = warehouse.read(NEWS_LABELS)
    return sentiment.learn_news_sentiment(
        warehouse, labels, model_path, test_from
    ).articles


def learn_risk_factors(spark: SparkSession, location: str) -> DataFrame:
    """Compute the three daily risk factors that explain most of the securities' returns."""
    return factors.compute_risk_factors(Star.at(spark, location).bars)
