"""Streaming indicator changes, with support for late and out-of-order observations."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct
from pyspark.sql.streaming import StreamingQuery

from marketmart.functions.dates import date_from_key
from marketmart.functions.numbers import change_percent
from marketmart.model.cleaning import get_loadable_rows
from marketmart.model.facts import get_first_versions
from marketmart.model.feeds import ECON
from marketmart.operators.incremental import read_history_since_change
from marketmart.operators.ranking import first_per_key
from marketmart.runtime import materialize_as_parquet
from marketmart.schema import CHANGE_TYPE, INDICATOR_VALUE_TYPE, Table
from marketmart.sources.landing import stream_landed
from marketmart.sources.warehouse import Transaction, Warehouse
from marketmart.sources.writes import upsert_rows
from marketmart.streaming.runner import start_merge_stream

INDICATOR_CHANGES = Table(
    "indicator_changes",
    "live",
    {
        "series_id": "string",
        "full_date": "date",
        "value": INDICATOR_VALUE_TYPE,
        "change_percent": CHANGE_TYPE,
    },
    unique=("series_id", "date_key"),
    bookkeeping={"date_key": "int", "batch_id": "bigint"},
    arranged_by="date_key",
)


def stream_indicator_changes(
    warehouse: Warehouse, landing: str, *, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that updates `INDICATOR_CHANGES` as staged observation files arrive."""
    staged = stream_landed(warehouse.spark, landing, ECON.staging)
    return start_merge_stream(
        staged, warehouse, INDICATOR_CHANGES.name, merge_observations, interval
    )


def merge_observations(draft: Transaction, staged: DataFrame) -> None:
    """Upsert new observations and update existing rows whose value or percent change they affect.

    Duplicates for a series and day resolve to the earliest batch, then the lowest value,
    regardless of arrival order.
    """
    incoming = materialize_as_parquet(
        get_first_versions(get_loadable_rows(staged, ECON), ECON)
    )
    existing = read_history_since_change(
        partial(draft.read, INDICATOR_CHANGES), incoming, "series_id"
    ).select(*incoming.columns, struct("change_percent", "is_base").alias("stored"))
    is_new = col("stored").isNull()
    is_stale = ~col("stored.change_percent").eqNullSafe(col("change_percent"))
    # Both inputs have one row per series and day, so a single shuffle by series covers both the
    # deduplication and the lag window.
    candidates = incoming.unionByName(existing, allowMissingColumns=True).repartition(
        "series_id"
    )
    deduplicated = first_per_key(
        candidates, ECON.member_day, struct("batch_id", "value", is_new)
    )
    previous_value = lag("value").over(
        Window.partitionBy("series_id").orderBy("date_key")
    )
    updates = (
        deduplicated.withColumn(
            "change_percent", change_percent(col("value"), previous_value)
        )
        .filter(is_new | (is_stale & ~col("stored.is_base")))
        .withColumn("full_date", date_from_key(col("date_key")))
    )
    upsert_rows(draft, INDICATOR_CHANGES, updates)
