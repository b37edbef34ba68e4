"""Tests that physical plans are suitable for large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, nullif, when

from marketmart.catalog import discover_queries
from marketmart.operators import joins
from marketmart.operators.joins import lookup_join
from marketmart.reports.moves import latest_moves
from tests.compare import assert_same_rows, to_tuples
from tests.measure import measured, get_physical_plan

pytestmark = pytest.mark.side_by_side

QUERIES = discover_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "analytics", "quality", "ingest")
]
PYTHON_UDF_QUERIES = {"exponential_trend_signals", "peer_correlations"}

# Disable automatic broadcast joins and avoid truncating metadata in printed plans.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_joins_or_unexpected_python_udfs(spark, samples, name):
    plan = get_physical_plan(QUERIES[name](spark, str(samples / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert bool(re.search("InPandas|InArrow", plan)) == (name in PYTHON_UDF_QUERIES)


def test_prefilter_avoids_false_negatives_and_input_shuffle_even_when_saturated(
    spark, settings, monkeypatch
):
    settings(LARGE_SCALE_CONF)
    df = spark.range(100_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.where("key IS NULL OR key % 100 = 0")
    assert_same_rows(
        to_tuples(joins.prefilter_by_keys(df, keys_df, ["key"])), to_tuples(keys_df)
    )
    monkeypatch.setattr(joins, "_SCREEN_WORD_BITS", 6)
    with measured(spark) as metrics:
        candidates = set(to_tuples(joins.prefilter_by_keys(df, keys_df, ["key"])))
    assert set(to_tuples(keys_df)) < candidates and metrics.rows_shuffled <= 1_000
    unmatched_df = joins.anti_join(
        keys_df, df.where("key IS NULL OR key > 200"), ["key"]
    )
    assert sorted(to_tuples(unmatched_df)) == [(100,), (200,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_partition_is_split_even_with_aggregated_lookup(spark, settings, how):
    settings(LARGE_SCALE_CONF)
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), md5(F.hex("id"))
    )
    joined_df = lookup_join(
        df, df.where("key < 9").groupBy("key").count(), ["key"], how
    )
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)
