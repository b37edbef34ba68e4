"""Tests that strict loads and quarantining reuse one validation result unless it is stale."""

import pytest

from marketmart.model.feeds import ECON, NEWS, PRICES
from marketmart.plans import loads, queries, transform
from marketmart.runtime import scratch_space
from tests.builders import (
    with_sequential_ids,
    append_rows,
    staged_article,
    staged_bar,
    staged_observation,
    write_export,
)
from tests.compare import assert_same_rows, to_tuples

DAY = "2025-03-13"


def test_each_feed_is_validated_once_across_attempts_and_invalid_rows_are_counted(
    spark, tmp_path, monkeypatch
):
    # The unparseable dates and numbers are synthetic test values.
    closes = {"2025-03-10": "1", "2025-03-11": None, "2025-03-12": "much"}
    bars = with_sequential_ids(
        staged_bar("A", day, close) for day, close in closes.items()
    )
    export_dir = write_export(
        tmp_path,
        raw_stock_prices=bars * 2,
        raw_news_articles=with_sequential_ids(
            staged_article("A", "u", day) for day in (DAY, None, "soon")
        ),
        raw_econ_data=with_sequential_ids(
            staged_observation("S", DAY, value) for value in ("1", "2", None)
        ),
    )
    assessed_feeds, original_assess = [], loads.assess

    def assess_spy(txn, feed, batches):
        assessed_feeds.append(feed.name)
        return original_assess(txn, feed, batches)

    monkeypatch.setattr(loads, "assess", assess_spy)
    assert_same_rows(
        to_tuples(queries.transform_all_or_nothing(spark, export_dir)),
        [
            (1, "fact_prices", 2, 0, False, 0, 0),
            (1, "fact_news", 1, 0, False, 0, 0),
            (1, "fact_economics", 0, 1, False, 0, 0),
            (2, "fact_prices", 0, 0, True, 0, 1),
            (2, "fact_news", 0, 0, True, 0, 1),
            (2, "fact_economics", 0, 0, True, 0, 1),
        ],
    )
    assert sorted(assessed_feeds) == ["econ", "news", "prices"]


def test_validation_result_is_not_reused_after_more_rows_are_staged(spark, warehouse):
    append_rows(warehouse, ECON.staging, [staged_observation("S", DAY, "1", id=1)])
    with scratch_space(spark):
        validation = transform.validate_staging(warehouse)
        assert validation.holds_for(warehouse.current())
        assert not validation.holds_for(warehouse.current(), [2])
        append_rows(warehouse, ECON.staging, [staged_observation("S", DAY, "2", id=2)])
        with pytest.raises(
            transform.DirtyStagingError, match="0 bad rows, 1 conflicts"
        ):
            transform.transform_staging(warehouse, strict=True, inspection=validation)
        quarantine_counts = transform.quarantine_staging_rows(
            warehouse, conflicts=True, inspection=validation
        )
    assert quarantine_counts == {
        PRICES.fact.name: (0, 0),
        NEWS.fact.name: (0, 0),
        ECON.fact.name: (0, 1),
    }
