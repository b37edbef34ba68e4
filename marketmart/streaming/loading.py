"""Streaming ELT that loads responses into the warehouse and refreshes the snapshot."""

from collections import deque
from collections.abc import Callable
from contextlib import suppress
from datetime import date, timedelta
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.dates import today
from marketmart.plans.merging import compact_if_due
from marketmart.plans.progress import get_open_batches
from marketmart.plans.snapshot import (
    REFRESH_INTERVAL,
    is_snapshot_current,
    publish_snapshot,
    refresh_on_timer,
)
from marketmart.plans.staging import stage_files, unstaged_files
from marketmart.plans.transform import transform_staging
from marketmart.runtime import Totals
from marketmart.sources.landing import (
    MAX_BYTES_PER_TRIGGER,
    UNLIMITED_FILE_AGE,
    LandedFile,
    PendingFileTracker,
    select_file_metadata,
    stream_landed,
)
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.runner import start_stream

LOAD_INTERVAL = timedelta(hours=1)

# How long a running stream tracks a file. The warehouse's log of staged files never expires.
_MAX_FILE_AGE = timedelta(days=7)


def stream_elt(
    warehouse: Warehouse,
    landing: str,
    *,
    interval: timedelta | None = LOAD_INTERVAL,
    most_bytes: int = MAX_BYTES_PER_TRIGGER,
    after_load: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Stage and transform newly landed responses, calling `after_load` after each batch.

    A backlog is staged in micro-batches of `most_bytes`. Batches are transformed one at a time in
    ascending order, each only once no pending file contains rows from it or an earlier batch.
    The result is therefore independent of micro-batch boundaries. Replays are idempotent.

    While the stream is running, a file moved in with a modification time more than a week old is
    not loaded until the next new file arrives.
    """
    pending_tracker = PendingFileTracker(warehouse.spark)

    def load_micro_batch(file_metadata: DataFrame, _: int) -> None:
        ready, pending = _split_ready_and_pending(
            file_metadata, unstaged_files(warehouse.current(), landing)
        )
        stage_files(warehouse, ready, most_bytes=most_bytes)
        batch_ids = _get_complete_batches(
            warehouse, pending_tracker.first_batch(pending)
        )
        for batch_id in batch_ids:
            transform_staging(warehouse, [batch_id])
            after_load()
        if not batch_ids:
            # This may be a retry of a micro-batch that failed between the load and the callback.
            after_load()
        compact_if_due(warehouse)

    # Predicate pushdown and column pruning do not reach a micro-batch's files, so every staging
    # pass would read all response bodies. Stream only the file metadata and let staging read the
    # files as a batch source.
    max_file_age = _MAX_FILE_AGE if interval else UNLIMITED_FILE_AGE
    responses = stream_landed(
        warehouse.spark, landing, most_bytes=most_bytes, memory=max_file_age
    )
    return start_stream(
        select_file_metadata(responses), warehouse, "elt", load_micro_batch, interval
    )


def stream_snapshot(
    warehouse: Warehouse,
    landing: str,
    *,
    clock: Callable[[], date] = today,
    interval: timedelta | None = REFRESH_INTERVAL,
    most_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Run `stream_elt` and publish the snapshot at startup, after each batch and every `interval`.

    Each snapshot takes its as-of date from `clock`, so trailing windows advance even when no data
    arrives. The timer stops with the stream. A restart reuses the snapshot if it is still current.
    """

    def refresh_snapshot() -> None:
        publish_snapshot(warehouse, clock())

    def run_refresh_timer() -> None:
        # Stream failures are already raised to the caller that awaits the query.
        with suppress(StreamingQueryException):
            if not query.awaitTermination(interval.total_seconds()):
                refreshes = refresh_on_timer(
                    warehouse, interval, clock, query.awaitTermination
                )
                deque(refreshes, maxlen=0)

    if not is_snapshot_current(warehouse, clock()):
        refresh_snapshot()
    query = stream_elt(
        warehouse,
        landing,
        interval=interval,
        most_bytes=most_bytes,
        after_load=refresh_snapshot,
    )
    if interval:
        Thread(target=run_refresh_timer, name="snapshot-timer", daemon=True).start()
    return query


def _split_ready_and_pending(
    file_metadata: DataFrame, unstaged: list[LandedFile]
) -> tuple[list[LandedFile], list[LandedFile]]:
    """Split unstaged files into those to stage now and those left for later micro-batches.

    Spark processes the oldest files first. A file older than the newest one in this micro-batch
    but missing from it was skipped, either because of its age or because it overwrote a known
    path. Spark will never pick it up, so it is staged now.
    """
    stats = Totals(paths=collect_set("path"), newest=F.max("modified_millis")).gather(
        file_metadata
    )
    paths = set(stats["paths"])
    max_modified_millis = stats["newest"] or 0
    ready, pending = [], []
    for file in unstaged:
        (
            ready
            if file.path in paths or file.modified_millis < max_modified_millis
            else pending
        ).append(file)
    return ready, pending


def _get_complete_batches(
    warehouse: Warehouse, first_pending_id: int | None
) -> list[int]:
    """Return the open batch IDs below `first_pending_id`, or all of them if it is None."""
    batch_ids = get_open_batches(warehouse.current())
    return [
        batch_id
        for batch_id in batch_ids
        if first_pending_id is None or batch_id < first_pending_id
    ]
