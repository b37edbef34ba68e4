"""Tests that cost on a materialized warehouse scales with the load or report, not the history."""

import os
import re
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from marketmart.model.feeds import ECON, NEWS, PRICES
from marketmart.model.star import Star
from marketmart.operators.incremental import read_history_since_change
from marketmart.plans import loads, maintenance
from marketmart.plans.queries import run_elt
from marketmart.plans.transform import DirtyStagingError, transform_staging
from marketmart.reports import moves, panels, queries
from marketmart.schema import API_RESPONSES
from marketmart.sources.exports import create_working_copy
from marketmart.sources.layout import pruned
from marketmart.streaming.indicators import merge_observations
from tests.builders import (
    make_df,
    with_sequential_ids,
    make_price_rows,
    append_rows,
    staged_article,
    staged_bar,
    staged_observation,
    write_export,
    write_file,
)
from tests.compare import assert_same_rows, to_tuples
from tests.measure import (
    get_active_files,
    measured,
    get_physical_plan,
    count_rows_written,
)

pytestmark = pytest.mark.side_by_side

AS_OF = date(2025, 3, 14)
MEMBER_CODES = [f"M{i}" for i in range(40)]


@pytest.mark.parametrize(
    ("report", "bound"),
    [(queries.price_history, 20250212), (queries.latest_news, 20250307)],
)
def test_reports_prune_partitions(spark, warehouse, settings, report, bound):
    settings({"spark.sql.maxMetadataStringLength": "999"})
    append_rows(warehouse, PRICES.dimension, [{"security_key": 1, "symbol": "A"}])
    facts = [{"security_key": 1, "date_key": key} for key in (20250211, 20250310)]
    for table in (PRICES.fact, NEWS.fact):
        append_rows(warehouse, table, facts)
    result = report(spark, warehouse.root)
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ >= 2025", get_physical_plan(result)
    )
    assert f"GreaterThanOrEqual(date_key,{bound})" in get_physical_plan(result)
    assert to_tuples(result, "full_date") == [(date(2025, 3, 10),)]


def test_price_upsert_rewrites_only_affected_file(warehouse):
    append_rows(warehouse, PRICES.dimension, [{"security_key": 1, "symbol": "A"}])
    append_rows(warehouse, PRICES.fact, make_price_rows({"A": range(1, 1000)}))
    append_rows(warehouse, PRICES.staging, [staged_bar("A", "2025-01-05", "99", id=1)])
    files_before = get_active_files(warehouse, PRICES.fact)
    maintenance.upsert_price_revisions(warehouse)
    changed_files = files_before ^ get_active_files(warehouse, PRICES.fact)
    assert (
        len(files_before) == 3
        and len(changed_files) == 2
        and all("/year=2025/" in path for path in changed_files)
    )


def test_price_upsert_on_export_rewrites_only_affected_part_file(spark, tmp_path):
    bars = make_price_rows(dict.fromkeys(MEMBER_CODES, range(1, 11)))
    for part in range(8):
        part_bars = [bar for bar in bars if bar["security_key"] % 8 == part]
        write_file(
            tmp_path / f"fact_prices.parquet/{part}.parquet", PRICES.fact, part_bars
        )
    warehouse = create_working_copy(spark, str(tmp_path), [PRICES.fact])
    append_rows(warehouse, PRICES.dimension, [{"security_key": 1, "symbol": "A"}])
    append_rows(warehouse, PRICES.staging, [staged_bar("A", "2024-01-05", "99", id=1)])
    maintenance.upsert_price_revisions(warehouse)
    assert count_rows_written(warehouse, PRICES.fact) == len(bars) / 8
    expected = {bar["id"]: bar["close_price"] for bar in bars} | {5: 99}
    assert_same_rows(
        to_tuples(warehouse.read(PRICES.fact), "id", "close_price"), expected.items()
    )


def test_load_writes_each_new_observation_once(warehouse):
    for batch, months in enumerate((range(0, 24, 2), range(24, 26))):
        stage_months(warehouse, months, batch)
        transform_staging(warehouse)
    assert count_rows_written(warehouse, ECON.fact) == 14 * len(MEMBER_CODES)
    doubled_df = warehouse.read(ECON.fact).filter("change_percent != 0")
    assert set(to_tuples(doubled_df, "date_key", "change_percent")) == {(20220101, 100)}

    # A late-arriving observation is also written once, and the file holding the next one is rewritten.
    append_rows(
        warehouse, ECON.staging, [staged_observation("M0", "2021-12-01", "4", 9, id=-1)]
    )
    transform_staging(warehouse)
    assert count_rows_written(warehouse, ECON.fact) == (14 + 2) * len(MEMBER_CODES) + 1
    affected_df = warehouse.read(ECON.fact).filter("change_percent NOT IN (0, 100)")
    assert dict(to_tuples(affected_df, "date_key", "change_percent")) == {
        20211201: 300,
        20220101: -50,
    }


def test_news_load_shuffle_is_independent_of_history_size(spark, warehouse):
    shuffle_counts = []
    for size in (3_000, 30_000):
        sized_warehouse = warehouse.annex(f"articles-{size}")
        urls = (f"u{i}" if i % 3 else "" for i in range(size))
        append_rows(
            sized_warehouse,
            NEWS.fact,
            ({"date_key": 20240101, "url": url} for url in urls),
        )
        append_rows(
            sized_warehouse, NEWS.dimension, [{"security_key": 1, "symbol": "A"}]
        )
        urls = ["", "u1", "u2", *(f"new{i}" for i in range(20))]
        append_rows(
            sized_warehouse,
            NEWS.staging,
            with_sequential_ids(staged_article("A", url, "2025-03-01") for url in urls),
        )
        with measured(spark) as metrics, sized_warehouse.transaction() as txn:
            assert loads.load_news(txn, [1]).added.count == 20
        shuffle_counts.append(metrics.rows_shuffled)
    assert shuffle_counts[0] == shuffle_counts[1] < 100


def test_latest_prices_on_export_rank_only_recent_bars_and_stale_histories(
    spark, tmp_path
):
    history = list(range(1, 301))
    histories = dict.fromkeys(MEMBER_CODES, history)
    histories |= {
        "DELISTED": history[:100],
        "RESUMED": [*history[:50], *[None] * 249, 7],
    }
    securities = with_sequential_ids(
        ({"symbol": symbol} for symbol in histories), "security_key"
    )
    bars = make_price_rows(histories, AS_OF - timedelta(299))
    star = Star.at(
        spark, write_export(tmp_path, fact_prices=bars, dim_security=securities)
    )
    assert star.newest_prices(AS_OF).count() == 15 * len(MEMBER_CODES) + 100 + 51
    expected = to_tuples(moves.latest_moves(star.prices, star.securities))
    for as_of in (AS_OF, date(2020, 1, 1), date(2030, 1, 1)):
        result = moves.latest_moves(star.newest_prices(as_of), star.securities)
        assert_same_rows(to_tuples(result), expected)


def stage_months(warehouse, months: range, batch: int) -> None:
    days = [f"{2020 + month // 12}-{month % 12 + 1}-01" for month in months]
    for feed, make_row in ((PRICES, staged_bar), (ECON, staged_observation)):
        rows = (
            make_row(code, day, str(batch + 1), batch)
            for code in MEMBER_CODES
            for day in days
        )
        append_rows(
            warehouse, feed.staging, with_sequential_ids(rows, first=10_000 * batch)
        )


def run_incremental_steps(warehouse, batch: int) -> None:
    with warehouse.transaction() as txn:
        loads.load_securities(txn, [batch])
        loads.load_daily_facts(txn, PRICES, [batch])
        merge_observations(txn, txn.read(ECON.staging, [batch]))
    maintenance.upsert_indicator_revisions(warehouse, [batch])
    maintenance.refresh_breadth_history(warehouse)


def test_incremental_load_cost_is_independent_of_history_size(spark, warehouse):
    costs = []
    for years in (1, 5):
        sized_warehouse = warehouse.annex(f"years-{years}")
        stage_months(sized_warehouse, range(60 - 12 * years, 60), batch=1)
        run_incremental_steps(sized_warehouse, 1)
        stage_months(sized_warehouse, range(60, 61), batch=2)
        with measured(spark) as metrics:
            run_incremental_steps(sized_warehouse, 2)
        costs.append(metrics)
    one_year, five_years = costs
    assert (
        five_years.rows_shuffled < 1.1 * one_year.rows_shuffled
        and five_years.rows_read < 1.1 * one_year.rows_read
    )


def test_finds_previous_observation_regardless_of_age(spark):
    days_by_key = {
        1: [20200101, 20200102, 20250105],
        2: [20250101, 20250102, 20250109],
        3: [20250301],
    }
    facts = [
        {"indicator_key": key, "date_key": day}
        for key, days in days_by_key.items()
        for day in days
    ]
    facts_df = make_df(
        spark, ECON.fact, [*facts, {"indicator_key": 4, "date_key": 20250101}]
    )
    changed_df = facts_df.filter("date_key > 20250102")
    result = read_history_since_change(
        partial(pruned, facts_df, ECON.fact), changed_df, "indicator_key"
    )
    assert sorted(to_tuples(result, "indicator_key", "date_key", "is_base")) == [
        (1, 20200102, True),
        (1, 20250105, False),
        (2, 20250102, True),
        (2, 20250109, False),
        (3, 20250301, False),
    ]


def test_recent_changes_are_correct_without_reading_full_history(spark, warehouse):
    facts = (
        {"indicator_key": key, "date_key": day, "value": value}
        for key, base_day in ((1, 20200201), (2, 20241101))
        for day, value in zip(
            (20200101, base_day, 20241099, 20250101), (7, 100, 1, 110)
        )
    )
    append_rows(
        warehouse,
        ECON.dimension,
        [{"indicator_key": key, "series_id": "S"} for key in (1, 2)],
    )
    append_rows(warehouse, ECON.fact, with_sequential_ids(facts))
    recent_df = Star(warehouse.current()).recent_economics(AS_OF, panels.INDICATOR_DAYS)
    assert to_tuples(recent_df.filter("date_key = 20200101"), "indicator_key") == [(1,)]
    assert (
        to_tuples(queries.indicator_history(spark, warehouse.root), "change_percent")
        == [(10,)] * 2
    )


def test_latest_prices_stay_current_after_loads_and_upserts(warehouse):
    runs = [
        (
            transform_staging,
            [("A", 10, "10"), ("A", 11, "11"), ("A", 14, "12"), ("B", 3, "5")],
        ),
        (transform_staging, [("A", 13, "13"), ("A", 1, "1"), ("B", 2, "6")]),
        (
            maintenance.upsert_price_revisions,
            [("A", 14, "20"), ("A", 10, "9"), ("C", 1, "1")],
        ),
    ]
    for batch, (job, bars) in enumerate(runs):
        rows = (
            staged_bar(symbol, f"2025-03-{day}", close, batch)
            for symbol, day, close in bars
        )
        append_rows(
            warehouse, PRICES.staging, with_sequential_ids(rows, first=10 * batch)
        )
        job(warehouse)
        star = Star(warehouse.current())
        moves_df = moves.latest_moves(star.newest_prices(AS_OF), star.securities)
        assert not any("fact_prices" in path for path in moves_df.inputFiles())
        assert_same_rows(
            to_tuples(moves_df),
            to_tuples(moves.latest_moves(star.prices, star.securities)),
        )
    append_rows(
        warehouse, PRICES.fact, [{"id": -1, "security_key": 1, "date_key": 20250320}]
    )
    latest_df = Star(warehouse.current()).newest_prices(AS_OF)
    assert latest_df.agg(F.max("date_key")).first() == (20250320,)


def test_strict_load_fails_before_writing_facts(warehouse):
    bars = (staged_bar("A", day, "1") for day in ("2025-03-13", "someday"))
    append_rows(warehouse, PRICES.staging, with_sequential_ids(bars))
    with pytest.raises(DirtyStagingError):
        transform_staging(warehouse, strict=True)
    assert not any(
        "/analytics/" in path for path in maintenance.find_unused_paths(warehouse)
    )
