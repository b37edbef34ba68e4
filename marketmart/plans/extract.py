"""The extract job: send one run's API requests and land the responses as a single batch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketmart.ingest.requests import build_feed_requests, filter_retry_requests
from marketmart.ingest.watchlist import plan_fetch
from marketmart.plans.progress import get_last_batch_id
from marketmart.schema import WATCHLIST
from marketmart.sources import web
from marketmart.sources.landing import read_landed
from marketmart.sources.warehouse import Warehouse


def fetch_batch(
    warehouse: Warehouse,
    services: Sequence[web.Service],
    landing: str,
    as_of: date,
    *,
    incremental: bool = False,
    retry: bool = False,
    get: web.Transport = web.http_get,
) -> DataFrame:
    """Fetch the feeds for the warehouse's watchlist, and return the landed responses.

    With `incremental`, requests start where the stored facts end. With `retry`, only requests whose
    last response was a transient failure are sent.
    """
    version = warehouse.current()
    watchlist = version.read(WATCHLIST)
    fetch_plan = plan_fetch(watchlist, version, as_of) if incremental else None
    requests = build_feed_requests(watchlist, as_of, fetch_plan)
    if retry:
        requests = filter_retry_requests(
            requests, read_landed(warehouse.spark, landing)
        )
    return web.fetch_feeds(
        requests, services, landing, get, after_batch=get_last_batch_id(version)
    )
