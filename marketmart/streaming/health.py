"""Streaming error and rate-limit counts per feed, in five-minute tumbling windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.dates import date_key
from marketmart.ingest.responses import STATUSES, with_status
from marketmart.schema import Table
from marketmart.sources.landing import stream_landed
from marketmart.sources.layout import collect_layout_values
from marketmart.sources.warehouse import Transaction, Warehouse
from marketmart.sources.writes import upsert_rows
from marketmart.streaming.runner import start_merge_stream

WINDOW_DURATION = "5 minutes"

_FEED_WINDOW_COLUMNS = {"feed": "string", "window_start": "timestamp_ntz"}

FEED_HEALTH = Table(
    "feed_health",
    "live",
    {
        **_FEED_WINDOW_COLUMNS,
        "responses": "bigint",
        **dict.fromkeys(STATUSES, "bigint"),
    },
    unique=tuple(_FEED_WINDOW_COLUMNS),
    bookkeeping={"date_key": "int"},
    arranged_by="date_key",
)

_BLOCK_COUNTS = Table(
    "feed_health_blocks",
    "operations",
    {
        **_FEED_WINDOW_COLUMNS,
        "status": "string",
        "block": "bigint",
        "responses": "bigint",
        "date_key": "int",
    },
    unique=(*_FEED_WINDOW_COLUMNS, "status", "block"),
    arranged_by="date_key",
)


def count_responses_by_block(responses: DataFrame) -> DataFrame:
    """Count distinct responses per feed, window, status and block of 32,768 response IDs.

    Each block's state is a bitmap of the IDs seen. This deduplicates responses however far apart
    they arrive and, unlike streaming `dropDuplicates`, does so before the shuffle.
    """
    id_bitmap = bitmap_construct_agg(bitmap_bit_position("response_id"))
    block = bitmap_bucket_number("response_id").alias("block")
    return (
        with_status(responses)
        .groupBy("feed", window("fetched_at", WINDOW_DURATION), "status", block)
        .agg(bitmap_count(id_bitmap).alias("responses"))
        .withColumns(
            {
                "window_start": col("window.start"),
                "date_key": date_key(col("window.start")),
            }
        )
        .drop("window")
    )


def stream_feed_health(
    warehouse: Warehouse, landing: str, *, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that updates `FEED_HEALTH` as responses arrive."""
    counts = count_responses_by_block(stream_landed(warehouse.spark, landing))
    return start_merge_stream(
        counts, warehouse, FEED_HEALTH.name, _merge_block_counts, interval
    )


def _merge_block_counts(draft: Transaction, counts: DataFrame) -> None:
    changed_blocks = upsert_rows(draft, _BLOCK_COUNTS, counts)
    window_keys = [*_FEED_WINDOW_COLUMNS, "date_key"]
    responses = col("responses")
    status_counts = (
        F.sum(when(col("status") == status, responses).otherwise(0)).alias(status)
        for status in STATUSES
    )
    window_counts = (
        draft.read(_BLOCK_COUNTS, collect_layout_values(changed_blocks, _BLOCK_COUNTS))
        .groupBy(window_keys)
        .agg(F.sum(responses).alias("responses"), *status_counts)
        .join(changed_blocks.select(window_keys).distinct(), window_keys, "left_semi")
    )
    upsert_rows(draft, FEED_HEALTH, window_counts)
