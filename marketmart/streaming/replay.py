"""Replay archived tables through a stream to backfill its output tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketmart.operators.frames import union_all
from marketmart.runtime import new_work_dir


def replay(
    archives: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Write archived rows unchanged to landing directories, in ascending chunks of whole batches.

    After each chunk, the stream resumes from its checkpoint and runs until it has caught up.
    More chunks mean smaller micro-batches.

    Args:
        archives: DataFrames with a `batch_id` column.
        start_query: Starts a self-terminating stream, given one landing directory per archive.
    """
    spark = archives[0].sparkSession
    landing_dirs = [new_work_dir(spark, "landing") for _ in archives]
    batch_ids_df = union_all(
        archive.select("batch_id") for archive in archives
    ).distinct()
    batch_ids = sorted(batch_id for (batch_id,) in batch_ids_df.collect())
    chunk_size = max(1, math.ceil(len(batch_ids) / num_chunks))
    # Write one empty chunk if the archives are empty, so that the stream still runs.
    for offset in range(0, max(1, len(batch_ids)), chunk_size):
        in_chunk = col("batch_id").isin(batch_ids[offset : offset + chunk_size])
        for archive, landing_dir in zip(archives, landing_dirs):
            archive.filter(in_chunk).write.parquet(
                f"{landing_dir}/delivery-{offset // chunk_size}"
            )
        start_query(*landing_dirs).awaitTermination()
