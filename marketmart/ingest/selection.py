"""Apply the feed APIs' per-request filters and limits to entire tables of bulk data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
)

from marketmart.functions.dates import parse_date
from marketmart.ingest.flatten import has_value
from marketmart.model.cleaning import fetch_order
from marketmart.model.feeds import PRICES
from marketmart.operators.frames import with_column_evaluated_once
from marketmart.operators.joins import lookup_join
from marketmart.operators.ranking import last_per_key, top_per_group

# Per-request limits and defaults for each feed.
COMPACT_BARS = 100
OBSERVATION_DAYS = 730
SEARCH_DAYS = 7
SEARCH_RESULTS = 50
SEARCH_LANGUAGE = "en"

# ASCII letters, digits and dots, excluding leading and trailing dots, so "BRK.B." yields "BRK.B".
_TOKEN_PATTERN = "[A-Za-z0-9](?:[A-Za-z0-9.]*[A-Za-z0-9])?"


def recent_bars(staged: DataFrame, k: int = COMPACT_BARS) -> DataFrame:
    """Return each symbol's `k` most recent daily bars, with raw values from the latest fetch."""
    df = staged.select(struct("*").alias("staged"))
    df = with_column_evaluated_once(
        df, "full_date", parse_date(col("staged.trade_date"))
    )
    raw_cols = [f"staged.{name}" for name in ("symbol", "id", *PRICES.numbers)]
    versions = df.dropna(subset="full_date").select(
        "full_date", *raw_cols, fetch_order(df).alias("fetched")
    )
    deduplicated = last_per_key(versions, ["symbol", "full_date"], col("fetched"))
    latest_bars = top_per_group(deduplicated, ["symbol"], [desc("full_date")], k)
    return latest_bars.select("symbol", "place", "full_date", "id", *PRICES.numbers)


def filter_recent_observations(
    staged: DataFrame, as_of: date, days: int = OBSERVATION_DAYS
) -> DataFrame:
    """Return staged observations from the `days` days up to `as_of`, excluding missing values."""
    non_missing = staged.filter(has_value(col("series_value")))
    return (
        with_column_evaluated_once(
            non_missing, "full_date", parse_date(col("series_date"))
        )
        .filter(col("full_date").between(as_of - timedelta(days), as_of))
        .select("id", "series_id", "full_date", "series_value")
    )


def search_news(
    corpus: DataFrame,
    symbols: DataFrame,
    as_of: date,
    *,
    days: int = SEARCH_DAYS,
    language: str = SEARCH_LANGUAGE,
    k: int = SEARCH_RESULTS,
) -> DataFrame:
    """Return the `k` latest articles in the lookback window that mention each distinct `symbol`.

    A mention is a whole-token match in the title or description, ignoring ASCII case. Only IDs and
    timestamps go through matching and ranking; article details are joined back for the top `k`.
    """
    published_at = col("published_at")
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (as_of - timedelta(days), as_of + timedelta(1))
    )
    articles = corpus.filter(
        (col("lang") == language) & (published_at >= start) & (published_at < end)
    )

    words = regexp_extract_all(
        concat_ws(" ", "title", "description"), lit(_TOKEN_PATTERN), 0
    )
    token = explode(array_distinct(transform(words, lambda word: lower(word))))
    article_tokens = articles.select("corpus_id", "published_at", token.alias("token"))
    search_terms = symbols.filter(
        col("symbol").rlike(rf"\A{_TOKEN_PATTERN}\z")
    ).withColumn("token", lower("symbol"))
    matches = (
        lookup_join(article_tokens, search_terms, ["token"]).drop("token").distinct()
    )
    latest_matches = top_per_group(
        matches, ["symbol"], [published_at.desc(), "corpus_id"], k
    )

    details = articles.select("corpus_id", "title", "url", "source_name").distinct()
    return latest_matches.join(details, "corpus_id").select(
        "symbol", "place", "corpus_id", "title", "url", "source_name", "published_at"
    )
