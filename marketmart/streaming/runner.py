"""Helpers for starting checkpointed streams that write to a warehouse."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketmart.runtime import scratch_space
from marketmart.sources.warehouse import Transaction, Warehouse


class LostProgressError(RuntimeError):
    """Raised when a stream's checkpoint is behind its tables and would double-count rows."""


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a stream that calls `process_batch` with each micro-batch and its ID.

    The stream triggers once per `interval`. Without an interval, it processes the available data
    and stops. The checkpoint is stored under `name` in the warehouse. After a crash, the last
    micro-batch may be reprocessed. Scratch data is deleted after each micro-batch so that it does
    not accumulate.
    """

    def process_with_cleanup(batch_df: DataFrame, micro_batch_id: int) -> None:
        with scratch_space(warehouse.spark):
            process_batch(batch_df, micro_batch_id)

    if interval is None:
        trigger = {"availableNow": True}
    else:
        trigger = {
            "processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"
        }
    return (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge_batch: Callable[[Transaction, DataFrame], None],
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a stream that applies `merge_batch` to each micro-batch exactly once.

    The micro-batch ID is committed atomically with the writes, so replays are detected and skipped.
    """
    progress_key = f"merged_micro_batch.{name}"

    def merge_once(batch_df: DataFrame, micro_batch_id: int) -> None:
        with warehouse.transaction() as txn:
            last_merged_id = txn.marks.get(progress_key, -1)
            if micro_batch_id < last_merged_id:
                raise LostProgressError(
                    f"{name} is at micro-batch {micro_batch_id}, its tables at {last_merged_id}"
                )
            if micro_batch_id == last_merged_id:
                # Upstream stateful operators commit their state only if the rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            merge_batch(txn, batch_df)
            txn.marks[progress_key] = micro_batch_id

    return start_stream(stream_df, warehouse, name, merge_once, interval)
