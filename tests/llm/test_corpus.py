"""Tests for excluding documents by ID."""

import pytest

from marketmart.llm import corpus
from tests.compare import to_tuples
from tests.llm.corpora import documents
from tests.measure import get_physical_plan


@pytest.mark.parametrize(("limit", "is_shuffled"), [(3, False), (2, True)])
def test_exclude_ids_shuffles_only_above_broadcast_limit(
    spark, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_IDS", limit)
    excluded_df = documents(spark, dict.fromkeys([1, 3, 9]))
    result_df = corpus.exclude_ids(documents(spark, ["a", "b", None, "d"]), excluded_df)
    plan = get_physical_plan(result_df)
    assert ("hashpartitioning" in plan, "Broadcast" in plan) == (
        is_shuffled,
        not is_shuffled,
    )
    assert sorted(to_tuples(result_df)) == [(0, "a"), (2, None)]
