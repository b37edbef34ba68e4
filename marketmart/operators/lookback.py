"""Rolling maxima over long trailing windows, at a cost independent of the window length."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    pmod,
    when,
)


def with_lookback_maxima(
    df: DataFrame,
    key_col: str,
    time_col: str,
    length: int,
    max_cols: Mapping[str, str],
    count_col: str,
) -> DataFrame:
    """Add per-key rolling maxima and a row count over the preceding 1 to `length` time units.

    Spark recomputes a sliding frame for every row. Here time is split into blocks of `length`,
    so each lookback is a prefix of the current block plus a suffix of the previous one, and both
    are running aggregates. They share a single shuffle on `key_col`.

    Args:
        time_col: An integer column, such as a day number.
        max_cols: Maps each output column to the source column to take the maximum of.
    """
    block = floor(col(time_col) / length)
    # `_odd_pair` groups an odd block with the previous block; `_even_pair` does so for an even one.
    temp_cols = {
        "_block": block,
        "_offset": pmod(col(time_col), lit(length)),
        "_odd_pair": floor(block / 2),
        "_even_pair": ceil(block / 2),
    }
    is_odd = pmod(col("_block"), lit(2)) == 1
    block_window = Window.partitionBy(key_col, "_block").orderBy("_offset")

    def aggregate_prefix_and_suffix(
        agg_fn: Callable[[Column], Column], col_name: str
    ) -> tuple[Column, Column]:
        def aggregate_suffix(pair_col: str, is_previous_block: Column) -> Column:
            reverse_window = Window.partitionBy(key_col, pair_col).orderBy(
                desc("_offset")
            )
            return agg_fn(when(is_previous_block, col(col_name))).over(reverse_window)

        prefix = agg_fn(col(col_name)).over(
            block_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        suffix = when(is_odd, aggregate_suffix("_odd_pair", ~is_odd))
        return prefix, suffix.otherwise(aggregate_suffix("_even_pair", is_odd))

    output_cols = {
        name: greatest(*aggregate_prefix_and_suffix(F.max, source))
        for name, source in max_cols.items()
    }
    output_cols[count_col] = sum(aggregate_prefix_and_suffix(count, time_col))
    return (
        df.repartition(key_col)
        .withColumns(temp_cols)
        .withColumns(output_cols)
        .drop(*temp_cols)
    )
