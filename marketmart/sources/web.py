"""Fetch web feeds on the executors while respecting each feed's rate limit.

Rate limits apply per API key, so each key gets one self-throttling task, called a lane. Requests
are hash-partitioned across their service's lanes, so throughput scales with the number of keys.
Keep speculative execution disabled for this job: a duplicate task would double its key's rate.
"""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from marketmart.ingest.responses import ARTICLES_KEY
from marketmart.operators.ranking import add_surrogate_key_by_partition
from marketmart.runtime import register_pickle_by_value
from marketmart.schema import API_RESPONSES
from marketmart.sources import files
from marketmart.sources.landing import read_landed

register_pickle_by_value(__name__)

TIMEOUT_SECONDS = 30

# Takes a URL and returns the HTTP status and body, or (None, None) on a connection failure.
Transport = Callable[[str], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "request_key": pa.string(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class Service:
    """An API provider whose feeds share one rate limit.

    Attributes:
        urls: Endpoint URLs, keyed by feed name.
        key_parameter: The name of the query parameter for the API key.
        api_keys: The API keys to distribute requests across.
        pause: The minimum interval in seconds between requests using the same key.
    """

    urls: Mapping[str, str]
    key_parameter: str
    api_keys: Sequence[str] = field(repr=False)
    pause: float


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request, without raising on HTTP or network errors."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def fetch(
    requests_df: DataFrame, services: Sequence[Service], get: Transport = http_get
) -> DataFrame:
    """Return the API responses. Every evaluation resends the requests, so write the result once.

    Searches with a `page` parameter are fully paginated, with one response per page. If a page
    fails, only that failure is returned: loading just the newer pages would advance the next run's
    watermark past the older ones. If the provider's pagination limit is hit, the date range is
    split in half and each half is fetched instead. For a single day, the pages fetched so far are
    returned along with the error response. Requests for feeds that no service provides are dropped.
    """
    lanes, lane_exprs = [], []
    for service in services:
        lane_id = len(lanes) + pmod(F.hash("request_key"), lit(len(service.api_keys)))
        lane_exprs.append(when(col("feed").isin(*service.urls), lane_id))
        for api_key in service.api_keys:
            credential = urllib.parse.urlencode({service.key_parameter: api_key})
            lanes.append((dict(service.urls), credential, service.pause))
    ddl_fields = (
        f"{name} {API_RESPONSES.columns[name]}" for name in _RESPONSE_SCHEMA.names
    )
    return (
        requests_df.select(
            "feed", "request_key", "query", coalesce(*lane_exprs).alias("lane")
        )
        .dropna(subset="lane")
        .repartitionById(len(lanes), "lane")
        .mapInArrow(partial(_fetch_partition, lanes, get), ", ".join(ddl_fields))
    )


def fetch_feeds(
    requests_df: DataFrame,
    services: Sequence[Service],
    landing_dir: str,
    get: Transport = http_get,
    *,
    after_batch: int = 0,
) -> DataFrame:
    """Send the requests, land all responses as one new batch and return it, read from storage.

    The new batch id is greater than both `after_batch` and every batch id in `landing_dir`.
    """
    spark = requests_df.sparkSession
    files.make_dirs(spark, landing_dir)
    landed_df = read_landed(spark, landing_dir)
    max_id, max_batch_id = landed_df.agg(
        F.max("response_id"), F.max("batch_id")
    ).first()
    batch_id = max(max_batch_id or 0, after_batch) + 1
    responses_df = add_surrogate_key_by_partition(
        fetch(requests_df, services, get), "response_id", above=max_id or 0
    )
    batch_dir = f"{landing_dir}/batch-{batch_id:08d}"
    responses_df.withColumn("batch_id", lit(batch_id).cast("bigint")).write.parquet(
        batch_dir, "append"
    )
    return read_landed(spark, batch_dir)


def _fetch_partition(
    lanes: Sequence[tuple], get: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_request_at = 0.0

    def send_throttled(request: dict, query: str) -> dict:
        nonlocal next_request_at
        urls, credential, min_interval = lanes[request["lane"]]
        time.sleep(max(0.0, next_request_at - time.monotonic()))
        sent_at = datetime.now(timezone.utc).replace(tzinfo=None)
        next_request_at = time.monotonic() + min_interval
        status, body = get(f"{urls[request['feed']]}?{query}&{credential}")
        return {**request, "http_status": status, "fetched_at": sent_at, "body": body}

    responses = (
        response
        for batch in batches
        for request in batch.to_pylist()
        for response in _fetch_all_pages(
            partial(send_throttled, request), request["query"]
        )
    )
    while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RESPONSE_SCHEMA)


def _fetch_all_pages(send: Callable[[str], dict], query: str) -> list[dict]:
    params = dict(urllib.parse.parse_qsl(query, keep_blank_values=True))
    pages = [send(query)]
    while "page" in params:
        articles = _parse_articles(pages[-1])
        if articles is None:
            hit_page_limit = len(pages) > 1 and _is_non_retryable(pages[-1])
            return (
                (_fetch_split_date_range(send, params) or pages)
                if hit_page_limit
                else pages[-1:]
            )
        if len(articles) < int(params["pageSize"]):
            break
        next_page = send(urllib.parse.urlencode({**params, "page": len(pages) + 1}))
        # Some providers repeat the last page when asked for a page past the end.
        if next_page["body"] == pages[-1]["body"]:
            break
        pages.append(next_page)
    return pages


def _fetch_split_date_range(
    send: Callable[[str], dict], params: Mapping[str, str]
) -> list[dict]:
    """Run `_fetch_all_pages` on each half of the date range. Return no pages for a single day."""
    first, last = (date.fromisoformat(params[name]) for name in ("from", "to"))
    midpoint, pages = first + (last - first) // 2, []
    for start, end in (
        ((first, midpoint), (midpoint + timedelta(1), last)) if first < last else ()
    ):
        range_pages = _fetch_all_pages(
            send, urllib.parse.urlencode({**params, "from": start, "to": end})
        )
        if _parse_articles(range_pages[0]) is None:
            return range_pages
        pages += range_pages
    return pages


def _is_non_retryable(response: dict) -> bool:
    """Return whether the response is a client error that a retry cannot fix (4xx except 429)."""
    status = response["http_status"]
    return status in range(400, 500) and status != http.HTTPStatus.TOO_MANY_REQUESTS


def _parse_articles(response: dict) -> list | None:
    """Return the articles in a search response, or None if the search failed."""
    try:
        body = json.loads(response["body"])
        succeeded = response["http_status"] < 400 and body["status"] == "ok"
        return list(body.get(ARTICLES_KEY) or ()) if succeeded else None
    except (ValueError, TypeError, KeyError):
        return None
