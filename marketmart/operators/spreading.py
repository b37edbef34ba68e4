"""Repartitioning to increase parallelism for rows that are expensive to parse.

Spark splits files by compressed size and never within a row group, while parsing cost depends on
the uncompressed text. A highly compressed input can therefore run on one core while the rest idle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, size


def count_occupied_cores(spark: SparkSession, partition_id: Column) -> Column:
    """Return an aggregate that counts the cores in use, given each row's `spark_partition_id`."""
    return size(collect_set(partition_id % spark.sparkContext.defaultParallelism))


def spread(
    df: DataFrame,
    keys: Sequence[str],
    busy_cores: int,
    estimate_tasks: Callable[[], int],
) -> DataFrame:
    """Hash-repartition by `keys` if that would at least double the number of busy cores.

    `estimate_tasks` returns the number of tasks that the data justifies. It is called only if cores
    are idle, so data that already has many partitions is neither measured nor shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = 2 * max(busy_cores, 1)
    if cores < min_tasks or (num_tasks := min(cores, estimate_tasks())) < min_tasks:
        return df
    return df.repartition(num_tasks, *keys)
