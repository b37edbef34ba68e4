"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct

# Limits filter expression depth. Values outside the longest runs go into an equivalent IN list.
_MAX_RANGE_PREDICATES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select only the given columns, in order, and cast them to their types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in column_types.items())
    )


def is_one_of(col_name: str, values: Iterable[int]) -> Column:
    """Like `isin` for ranges and long integer lists, but without a JVM call per value."""
    if isinstance(values, range):
        return F.expr(
            f"`{col_name}` >= {values.start} AND `{col_name}` <= {values.stop - 1}"
        )
    in_list = ", ".join(str(int(value)) for value in values)
    return F.expr(f"`{col_name}` IN ({in_list})" if in_list else "false")


def is_none_of(col_name: str, values: Iterable[int]) -> Column:
    """Negate `is_one_of`, expressing runs of consecutive values as range predicates.

    Parquet statistics can prune on ranges but not on long IN lists, so this lets Spark skip files
    that fall entirely within a run.
    """
    run_groups = groupby(enumerate(sorted(set(values))), lambda pair: pair[1] - pair[0])
    runs = sorted(
        ([value for _, value in run] for _, run in run_groups), key=len, reverse=True
    )
    range_runs = [run for run in runs[:_MAX_RANGE_PREDICATES] if len(run) > 1]
    range_sql = " AND ".join(
        f"`{col_name}` NOT BETWEEN {run[0]} AND {run[-1]}" for run in range_runs
    )
    return F.expr(range_sql or "true") & ~is_one_of(
        col_name, chain(*runs[len(range_runs) :])
    )


def literal_frame(
    spark: SparkSession, column_types: Mapping[str, str], rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame whose size is known to the optimizer."""
    if not rows:
        nulls_df = spark.range(1).selectExpr(
            *(f"NULL `{name}`" for name in column_types)
        )
        return cast_columns(nulls_df, column_types).limit(0)
    table = pa.table(dict(zip(column_types, map(list, zip(*rows)))))
    return cast_columns(spark.createDataFrame(table), column_types)


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a plain column's expression into every downstream filter that uses it, which
    would repeat a JSON parse or regex match. Wrapping it in a generator prevents the inlining.
    """
    return df.withColumn(col_name, explode(array(expr)))


def explode_cases(
    df: DataFrame, key_col: str, value_col: str, cases: Mapping
) -> DataFrame:
    """Repeat each row once per case, with the case's key in `key_col` and value in `value_col`."""
    case_structs = [
        struct(lit(key).alias(key_col), lit(value).alias(value_col))
        for key, value in cases.items()
    ]
    return df.select("*", inline(array(*case_structs)))
