"""Period-over-period changes in economic observations.

A series has at most one observation per calendar day, which bounds the window partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag

from marketmart.functions.numbers import change_percent


def previous_value() -> Column:
    """Return the value of the previous observation in the series, regardless of date gaps."""
    return lag("value").over(
        Window.partitionBy("indicator_key").orderBy("date_key", "id")
    )


def with_change_percent(observations: DataFrame) -> DataFrame:
    """Compute `change_percent` for every observation, replacing any existing value."""
    return observations.withColumn(
        "change_percent", change_percent(col("value"), previous_value())
    )


def recompute_changes(
    observations: DataFrame, update_condition: Column | bool = True
) -> DataFrame:
    """Return the observations to upsert, with `change_percent` recomputed.

    Includes new rows (null `id`) and rows matching `update_condition` whose stored change is stale.
    """
    is_stale = ~col("stored").eqNullSafe(col("change_percent"))
    return (
        with_change_percent(observations.withColumnRenamed("change_percent", "stored"))
        .filter(col("id").isNull() | (is_stale & update_condition))
        .select(
            "id", "date_key", "indicator_key", "value", "change_percent", "source_batch"
        )
    )


def compute_pending_changes(observations: DataFrame) -> DataFrame:
    """Run `recompute_changes` on only the observations whose `change_percent` is zero.

    This reproduces loaders that use zero as a sentinel for "not computed yet". Each observation is
    compared with the previous one whose change is also zero, so a rerun overwrites legitimate zero
    changes. Use it only for parity with such a system during a migration.
    """
    return recompute_changes(observations.filter(col("change_percent") == 0))
