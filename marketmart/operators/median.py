"""Exact medians for a small number of very large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, floor

from marketmart.operators.frames import union_all
from marketmart.runtime import materialize_as_parquet


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *, bins: int = 1 << 14
) -> DataFrame:
    """Compute each group's `median` of a finite double column, averaging the two middle values.

    Spark's built-in `median` collects a group's distinct values in one task. This instead narrows
    a range around each middle rank. Each pass builds a histogram of the range with `bins` bins and
    keeps the bin containing the rank, until one value remains. Only counts are shuffled, and a
    trillion rows take about four passes. Each pass reads `df`, so materialize it first. Two ranges
    per group are broadcast, so the number of groups must be bounded.
    """
    value = col(value_col)
    low = col("low")
    high = col("high")
    rank = col("rank")
    df = df.select(*group_cols, value_col).dropna(subset=value_col)
    range_aggs = (
        count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    middle_ranks = expr("posexplode(array((size + 1) div 2, size div 2 + 1))").alias(
        "middle", "rank"
    )
    ranges_df = (
        df.groupBy(*group_cols)
        .agg(*range_aggs)
        .select(*group_cols, middle_ranks, "low", "high")
    )

    range_keys = [*group_cols, "middle"]
    count_below = F.sum("size").over(
        Window.partitionBy(*range_keys).orderBy("bin")
    ) - col("size")
    converged_dfs = []
    while True:
        ranges_df = materialize_as_parquet(ranges_df)
        converged_dfs.append(ranges_df.filter(low == high))
        pending_df = ranges_df.filter(low < high)
        if pending_df.isEmpty():
            return (
                union_all(converged_dfs)
                .groupBy(*group_cols)
                .agg(avg(low).alias("median"))
            )
        ranges_df = (
            df.join(broadcast(pending_df), list(group_cols))
            .filter(value.between(low, high))
            .groupBy(
                *range_keys,
                "rank",
                floor((value - low) / (high - low) * bins).alias("bin")
            )
            .agg(*range_aggs)
            .withColumn("rank", rank - count_below)
            .filter(rank.between(1, col("size")))
            .select(*range_keys, "rank", "low", "high")
        )
