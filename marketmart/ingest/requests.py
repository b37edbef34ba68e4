"""Build a run's API requests as rows of `feed`, `request_key` and URL `query` string."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    explode,
    lit,
    struct,
    url_encode,
    when,
)

from marketmart.ingest.responses import (
    HTTP_ERROR,
    MALFORMED,
    RATE_LIMITED,
    classify_responses,
)
from marketmart.ingest.selection import (
    COMPACT_BARS,
    OBSERVATION_DAYS,
    SEARCH_DAYS,
    SEARCH_LANGUAGE,
    SEARCH_RESULTS,
)
from marketmart.ingest.watchlist import get_members_or_defaults
from marketmart.model.feeds import ECON, NEWS, PRICES, SERIES_INFO
from marketmart.operators.frames import union_all

# Failures that may succeed on retry. Any other failure means the feed has no data to return.
RETRYABLE_FAILURES = (HTTP_ERROR, MALFORMED, RATE_LIMITED)


def build_feed_requests(
    watchlist: DataFrame, as_of: date, plan: DataFrame | None = None
) -> DataFrame:
    """Build price and news requests per symbol, and title and observation requests per series.

    By default, requests cover each feed's standard lookback window, which also picks up revisions.
    Given a `plan` from `watchlist.plan_fetch`, they start at its `fetch_from` instead, however far
    back that is, and news searches set `page` to 1 so that the fetcher paginates through all
    results.
    """
    feeds_by_kind = {
        PRICES.kind: [PRICES.name, NEWS.name],
        ECON.kind: ECON.response_feeds,
    }
    requests = union_all(
        get_members_or_defaults(watchlist, kind).withColumn(
            "feed", explode(lit(feed_names))
        )
        for kind, feed_names in feeds_by_kind.items()
    )
    start_date = lit(None).cast("date")
    if plan is not None:
        requests, start_date = requests.join(
            plan, ["feed", "member_code"], "left"
        ), col("fetch_from")
    code = col("member_code")
    query_strings = (
        when(col("feed") == feed, _build_query_string(params))
        for feed, params in _build_query_parameters(code, start_date, as_of).items()
    )
    return requests.select(
        "feed", code.alias("request_key"), coalesce(*query_strings).alias("query")
    )


def _build_query_parameters(
    code: Column, start_date: Column, as_of: date
) -> dict[str, dict[str, object]]:
    """Return the URL query parameters for each feed."""
    needs_full_history = datediff(lit(as_of), start_date) >= COMPACT_BARS
    return {
        PRICES.name: {
            "function": "TIME_SERIES_DAILY",
            "symbol": code,
            "outputsize": when(needs_full_history, "full").otherwise("compact"),
        },
        NEWS.name: {
            "q": code,
            "from": coalesce(start_date, lit(as_of - timedelta(SEARCH_DAYS))),
            "to": as_of,
            "language": SEARCH_LANGUAGE,
            "sortBy": "publishedAt",
            "pageSize": SEARCH_RESULTS,
            "page": when(start_date.isNotNull(), 1),
        },
        SERIES_INFO: {"series_id": code, "file_type": "json"},
        ECON.name: {
            "series_id": code,
            "file_type": "json",
            "observation_start": coalesce(
                start_date, lit(as_of - timedelta(OBSERVATION_DAYS))
            ),
            "observation_end": as_of,
        },
    }


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the feeds and request keys whose latest response was a retryable failure."""
    latest_response = F.max(struct("batch_id", "response_id", "status"))
    return (
        classify_responses(responses)
        .groupBy("feed", "request_key")
        .agg(latest_response.alias("last"), count("*").alias("attempts"))
        .select("feed", "request_key", "last.batch_id", "last.status", "attempts")
        .filter(col("status").isin(*RETRYABLE_FAILURES))
    )


def filter_retry_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter `requests` to those reported by `find_failed_requests`.

    Observations are only staged with a series title from the same batch, so if either request
    failed, both are retried.
    """
    feed = col("feed")
    series_feeds = ECON.response_feeds
    retry_feeds = when(feed.isin(series_feeds), lit(series_feeds)).otherwise(
        array(feed)
    )
    retry_keys = find_failed_requests(responses).select(
        explode(retry_feeds).alias("feed"), "request_key"
    )
    return requests.join(retry_keys, ["feed", "request_key"], "left_semi")


def _build_query_string(params: Mapping[str, object]) -> Column:
    pairs = (
        concat(lit(f"{name}="), url_encode(lit(value).cast("string")))
        for name, value in params.items()
    )
    return concat_ws("&", *pairs)
