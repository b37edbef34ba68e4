"""Tests that new (member, date) keys are detected exactly, without shuffling the fact history."""

from datetime import date, timedelta

import pytest

from marketmart.functions.dates import key_of
from marketmart.model.facts import classify_staged_days
from marketmart.model.feeds import ECON
from marketmart.plans import loads
from tests.builders import make_df
from tests.compare import assert_same_rows, to_tuples
from tests.measure import measured

pytestmark = pytest.mark.side_by_side

DAYS = [date(2024, 7, 1) + timedelta(days=offset) for offset in range(250)]


def assessed(spark, staged, existing_keys, codes, is_large=True):
    staging_rows = (
        {
            "id": row_id,
            "batch_id": 1,
            "series_id": code,
            "series_date": str(day),
            "series_value": value,
        }
        for row_id, (code, day, value) in enumerate(staged)
    )
    fact_rows = (
        {"indicator_key": member_key, "date_key": date_key}
        for member_key, date_key in existing_keys
    )
    dim_rows = (
        {"indicator_key": member_key, "series_id": code}
        for member_key, code in enumerate(codes)
    )
    rows_by_table = {
        ECON.staging: staging_rows,
        ECON.fact: fact_rows,
        ECON.dimension: dim_rows,
    }
    dfs = (make_df(spark, table, rows) for table, rows in rows_by_table.items())
    classified_df = classify_staged_days(*dfs, ECON, is_large=is_large)
    return to_tuples(classified_df, "series_id", "date_key", "is_new", "has_rejects")


def test_existing_fact_rows_are_not_shuffled_individually(spark):
    codes = [f"S{member_key}" for member_key in range(80)]
    existing_keys = [
        (member_key, key_of(day))
        for member_key in range(len(codes))
        for day in DAYS[:-1]
    ]
    with measured(spark) as metrics:
        actual = assessed(
            spark, [("S0", day, "1") for day in DAYS], existing_keys, codes
        )
    assert actual == [("S0", key_of(DAYS[-1]), True, False)]
    assert metrics.rows_shuffled < len(existing_keys) / 4


@pytest.mark.parametrize("is_large", [False, True])
def test_only_missing_days_are_new_and_invalid_rows_for_existing_days_are_rejected(
    spark, is_large
):
    # Two members share the code A, some facts are duplicated, and some date keys are invalid.
    existing_keys = [
        (member_key, key_of(day))
        for member_key in (0, 0, 1)
        for day in DAYS[member_key::3]
    ]
    existing_keys += [(0, 20240700 + invalid_day) for invalid_day in range(32, 100)]
    existing_keys += [(2, key_of(day)) for day in DAYS]
    staged = [
        *(("A", day, "1") for day in DAYS),
        ("A", DAYS[0], "x"),
        ("A", DAYS[1], "2"),
    ]
    expected = [("A", key_of(day), True, False) for day in DAYS[2::3]]
    expected += [("A", key_of(DAYS[0]), False, True), ("A", None, False, True)]
    actual = assessed(
        spark, [*staged, ("A", "soon", "1")], existing_keys, "AAB", is_large
    )
    assert_same_rows(actual, expected)
