"""Tests for refreshing the overview snapshot concurrently with a load and on a timer."""

from datetime import date, timedelta

import pytest

from marketmart.plans import queries, snapshot
from marketmart.plans.snapshot import (
    SNAPSHOT_RECORDS,
    refresh_on_timer,
    get_snapshot_warehouse,
)
from marketmart.plans.transform import transform_staging
from tests.builders import make_price_rows, write_export
from tests.compare import assert_same_rows, to_tuples

pytestmark = pytest.mark.side_by_side


def test_date_windows_advance_on_each_refresh(spark, tmp_path):
    export_dir = write_export(
        tmp_path,
        dim_security=[{"security_key": 1, "symbol": "A"}],
        fact_prices=make_price_rows({"A": [10, 11]}, date(2025, 2, 12)),
        fact_news=[{"security_key": 1, "date_key": 20250308}],
    )
    result_df = queries.refresh_on_timer(spark, export_dir)
    assert_same_rows(
        to_tuples(result_df, "as_of", "prices", "gainers", "news_count"),
        [
            (date(2025, 3, 14), [10.0, 11.0], None, None),
            (date(2025, 3, 14), None, 1, 1),
            (date(2025, 3, 15), [11.0], None, None),
            (date(2025, 3, 15), None, 1, 1),
            (date(2025, 3, 19), None, 1, 0),
        ],
    )


def test_failed_refresh_keeps_last_snapshot_and_timer_continues(warehouse, monkeypatch):
    version, delays = warehouse.current().number, []
    timer = refresh_on_timer(warehouse, wait=delays.append)
    published_rows = to_tuples(next(timer).records)
    with monkeypatch.context() as patch:
        patch.setattr(snapshot, "snapshot_records", None)
        assert isinstance(next(timer).error, TypeError)
    assert (
        to_tuples(get_snapshot_warehouse(warehouse).read(SNAPSHOT_RECORDS))
        == published_rows
    )
    assert next(timer).error is None
    assert (
        get_snapshot_warehouse(warehouse).current().number,
        warehouse.current().number,
    ) == (2, version)
    assert len(delays) == 2 and all(
        0 < delay < timedelta(minutes=5).seconds for delay in delays
    )
