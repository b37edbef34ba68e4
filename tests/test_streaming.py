"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import os
import random
import time
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketmart.model.feeds import ECON, NEWS, PRICES
from marketmart.plans.queries import market_snapshot
from marketmart.plans.snapshot import SNAPSHOT_RECORDS, get_snapshot_warehouse
from marketmart.quality.accounts import fact_totals
from marketmart.schema import API_RESPONSES
from marketmart.sources.landing import LandedFile, PendingFileTracker, list_landed
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming import health, indicators, loading, news, queries, quotes
from tests.builders import (
    make_price_rows,
    append_rows,
    response,
    staged_article,
    write_file,
)
from tests.compare import to_tuples
from tests.measure import measured

pytestmark = pytest.mark.side_by_side

LIVE_TABLES = [
    (quotes.stream_latest_quotes, [PRICES.staging], quotes.LATEST_QUOTES),
    (indicators.stream_indicator_changes, [ECON.staging], indicators.INDICATOR_CHANGES),
    (news.stream_news_counts, [NEWS.staging], news.NEWS_COUNTS),
    (
        news.stream_news_with_prices,
        [NEWS.staging, PRICES.staging],
        news.NEWS_WITH_PRICES,
    ),
    (health.stream_feed_health, [API_RESPONSES], health.FEED_HEALTH),
]


class CrashingWarehouse(Warehouse):
    """A warehouse that simulates a job failure just before or just after its first commit."""

    def __init__(self, warehouse: Warehouse, *, after_commit: bool):
        super().__init__(warehouse.spark, warehouse.root)
        self.after_commit = after_commit

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
            if self.after_commit:
                txn.publish()
            raise ConnectionError("the cluster is gone")


def assert_query_crashes(query) -> None:
    with pytest.raises(StreamingQueryException, match="the cluster is gone"):
        query.awaitTermination()


def test_stream_with_lost_checkpoint_fails_instead_of_double_counting(
    warehouse, tmp_path
):
    write_file(
        tmp_path / "in/0.parquet",
        NEWS.staging,
        [staged_article("A", "u", "2025-03-01")],
    )
    with warehouse.transaction() as txn:
        txn.marks["merged_micro_batch.news_counts"] = 5
    with pytest.raises(StreamingQueryException, match="LostProgressError"):
        news.stream_news_counts(warehouse, str(tmp_path / "in")).awaitTermination()


def land_responses(
    landing_dir: Path, name: str, responses: list[dict], mtime: float
) -> None:
    temp_file = landing_dir.with_name("draft.parquet")
    write_file(temp_file, API_RESPONSES, responses)
    os.utime(temp_file, (mtime, mtime))
    landing_dir.mkdir(exist_ok=True)
    temp_file.rename(landing_dir / f"{name}.parquet")


def test_pending_file_is_read_once_across_micro_batches(spark, tmp_path):
    batches_by_file = {"a": [1, 5], "b [x] 100%": [4, 2], "c+\u00e9": [3], "d": []}
    for name, batches in batches_by_file.items():
        responses = [
            response("prices", "A", None, batch, response_id=batch) for batch in batches
        ]
        write_file(tmp_path / f"{name}.parquet", API_RESPONSES, responses)
    pending_files = sorted(
        map(LandedFile._make, list_landed(spark, str(tmp_path)).collect())
    )
    tracker = PendingFileTracker(spark)
    with measured(spark) as metrics:
        assert tracker.first_batch(pending_files[2:]) == 3
        assert [tracker.first_batch(pending_files[offset:]) for offset in range(5)] == [
            1,
            2,
            3,
            None,
            None,
        ]
    assert (metrics.rows_read, len(pending_files)) == (5, 4)


def test_snapshot_refreshes_on_date_change_without_new_files(warehouse, tmp_path):
    def read_snapshot_prices():
        records_df = get_snapshot_warehouse(warehouse).read(SNAPSHOT_RECORDS)
        return to_tuples(records_df.filter("record_type = 'series'"), "prices")

    append_rows(warehouse, PRICES.dimension, [{"security_key": 1, "symbol": "A"}])
    append_rows(warehouse, PRICES.fact, make_price_rows({"A": [10, 11]}))
    clock_dates = [date(2024, 1, 31)]
    query = loading.stream_snapshot(
        warehouse,
        str(tmp_path),
        clock=lambda: clock_dates[-1],
        interval=timedelta(seconds=1),
    )
    try:
        assert read_snapshot_prices() == [([10.0, 11.0],)]
        clock_dates.append(date(2024, 2, 1))
        deadline = time.monotonic() + 120
        while read_snapshot_prices() != [([11.0],)]:
            assert time.monotonic() < deadline
            time.sleep(1)
    finally:
        query.stop()
