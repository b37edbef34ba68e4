"""Maintenance jobs: upserting revisions, compacting staging and refreshing derived tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketmart.analytics import breadth
from marketmart.functions.dates import today
from marketmart.model import adjustments, facts, history
from marketmart.model.cleaning import get_loadable_rows, profile_staged_rows
from marketmart.model.feeds import ECON, PRICES, Feed
from marketmart.model.star import (
    Star,
    deduplicate_daily_bars,
    filter_valid_prices,
    with_security,
)
from marketmart.operators.incremental import read_history_since_change
from marketmart.plans import loads
from marketmart.plans.progress import Batches
from marketmart.runtime import materialize, materialize_as_parquet
from marketmart.schema import (
    CORPORATE_ACTIONS,
    FACT_PRICES,
    INDICATOR_VALUE_TYPE,
    Table,
)
from marketmart.sources import files
from marketmart.sources.layout import WRITE_PREFIX
from marketmart.sources.warehouse import VERSIONS_DIR, Transaction, Warehouse
from marketmart.sources.writes import highest_key, update_rows, upsert_rows

INDICATOR_VINTAGES = Table(
    "indicator_vintages",
    "derived",
    {
        "series_id": "string",
        "full_date": "date",
        "version": "int",
        "value": INDICATOR_VALUE_TYPE,
        "from_batch": "bigint",
        "to_batch": "bigint",
        "revision": "decimal(16,4)",
    },
    bookkeeping={"date_key": "int"},
    arranged_by="date_key",
)

BREADTH_HISTORY = Table(
    "breadth_history",
    "derived",
    {
        "full_date": "date",
        "gainers": "bigint",
        "losers": "bigint",
        "unchanged": "bigint",
        "avg_gain": "double",
        "avg_loss": "double",
        "advance_decline": "bigint",
    },
    unique=("full_date",),
    bookkeeping={
        "gain_total": breadth.RETURN_SUM_TYPE,
        "loss_total": breadth.RETURN_SUM_TYPE,
    },
)

# High-water mark: the highest price fact id included in the breadth history.
BREADTH_MARK = "breadth_covers_id"


def upsert_price_revisions(warehouse: Warehouse, batches: Batches = None) -> DataFrame:
    """Upsert the latest fetched version of each bar into the price facts.

    Regular loads never update a stored bar, so this is how final and corrected bars replace
    provisional ones. Returns the applied revisions; see `facts.find_revisions`.
    """
    with warehouse.transaction() as txn:
        loads.load_securities(txn, batches)
        previous_stamp = txn.stamp(FACT_PRICES)
        revisions_df, updated_df = _update_stored_facts(txn, PRICES, batches)
        loads.keep_newest_bars(txn, previous_stamp, updated_df)
        loads.insert_daily_facts(txn, PRICES, revisions_df.filter("stored IS NULL"))
        if BREADTH_MARK in txn.marks and not updated_df.isEmpty():
            del txn.marks[BREADTH_MARK]
        return revisions_df


def upsert_indicator_revisions(
    warehouse: Warehouse, batches: Batches = None
) -> DataFrame:
    """Upsert the latest fetched value of each observation into the indicator facts.

    Dependent `change_percent` values are recomputed. Returns the applied revisions; see
    `facts.find_revisions`.
    """
    with warehouse.transaction() as txn:
        loads.load_indicators(txn, batches)
        revisions_df, updated_df = _update_stored_facts(txn, ECON, batches)
        loads.store_changes(
            txn, new=revisions_df.filter("stored IS NULL"), revised=updated_df
        )
        return revisions_df


def _update_stored_facts(
    txn: Transaction, feed: Feed, batches: Batches
) -> tuple[DataFrame, DataFrame]:
    """Update the stored facts; return all revisions (including new rows) and the applied updates."""
    staged_df, date_keys, _ = profile_staged_rows(txn.read(feed.staging, batches), feed)
    stored_df = txn.read(feed.fact, date_keys)
    dim_df = txn.read(feed.dimension)
    revisions_df = materialize(
        facts.find_revisions(
            get_loadable_rows(staged_df, feed), stored_df, dim_df, feed
        )
    )
    updates_df = revisions_df.select(
        "stored.id", *feed.fact.unique, *feed.measures, "source_batch"
    )
    return revisions_df, update_rows(txn, feed.fact, updates_df.dropna(subset="id"))


def compact_price_staging(warehouse: Warehouse) -> DataFrame:
    """Deduplicate price staging rows with identical raw values, and return the rewritten table."""
    with warehouse.transaction() as txn:
        return txn.replace(
            PRICES.staging, history.deduplicate_staged_prices(txn.read(PRICES.staging))
        )


def find_unused_paths(warehouse: Warehouse) -> list[str]:
    """Return the write folders and files that the latest version does not reference.

    Nested warehouses are included. The paths can be expired once no job is writing and no reader
    or working copy needs them.
    """
    spark = warehouse.spark
    root = warehouse.root
    version = warehouse.current()
    write_folders = set(files.glob_paths(spark, f"{root}/*/*{WRITE_PREFIX}*"))
    unused_paths = write_folders.difference(*version.folders.values())
    unused_paths.update(
        path for folder in write_folders for path in version.superseded.get(folder, [])
    )
    for versions_dir in files.glob_paths(spark, f"{root}/*/{VERSIONS_DIR}"):
        unused_paths.update(
            find_unused_paths(Warehouse(spark, versions_dir.rpartition("/")[0]))
        )
    return sorted(unused_paths)


def record_vintages(warehouse: Warehouse) -> DataFrame:
    """Rebuild the revision history of all staged observations, and return the rewritten table."""
    with warehouse.transaction() as txn:
        return txn.replace(INDICATOR_VINTAGES, history.vintages(txn.read(ECON.staging)))


def refresh_breadth_history(warehouse: Warehouse) -> DataFrame:
    """Refresh the daily market breadth table from the price facts, and return it.

    After regular loads, each security is recomputed only from its earliest new bar onward. The
    first refresh, and any refresh after stored bars were revised, recomputes the full history.
    """

    def read_closes(date_keys: range | None) -> DataFrame:
        return filter_valid_prices(
            txn.read(FACT_PRICES, date_keys)["id", *FACT_PRICES.unique, "close_price"]
        )

    with warehouse.transaction() as txn:
        watermark = txn.marks.get(BREADTH_MARK)
        max_id = highest_key(txn, FACT_PRICES)
        star = Star(txn)
        if watermark is None:
            txn.replace(
                BREADTH_HISTORY,
                breadth.compute_market_breadth(
                    breadth.aggregate_daily_breadth(star.bars)
                ),
            )
        elif max_id > watermark:
            stored_df = txn.read(BREADTH_HISTORY)
            is_new = col("id") > watermark
            affected_df = read_history_since_change(
                read_closes, read_closes(None).filter(is_new), "security_key"
            )
            bars_df = deduplicate_daily_bars(
                with_security(affected_df, star.securities)
            )
            deltas_df = breadth.compute_breadth_deltas(bars_df, is_new)
            merged_df = breadth.compute_market_breadth(
                deltas_df.unionByName(stored_df.select(deltas_df.columns))
            )
            upsert_rows(
                txn,
                BREADTH_HISTORY,
                merged_df.select(stored_df.columns).subtract(stored_df),
            )
        txn.marks[BREADTH_MARK] = max_id
    return txn.read(BREADTH_HISTORY)


def backfill_adjusted_close(
    warehouse: Warehouse,
    reports: DataFrame | None = None,
    *,
    as_of: date | None = None,
    infer: bool | None = None,
) -> DataFrame:
    """Backfill `adjusted_close` on all price facts; return the `adjustments.compute_adjusted_closes` result.

    Args:
        reports: Reported splits and dividends. Defaults to the warehouse's corporate actions.
        as_of: Actions dated after this day are ignored. Defaults to today.
        infer: Whether to infer unreported splits from prices. By default, splits are inferred only
            if `reports` is omitted and the warehouse has no corporate actions table.
    """
    with warehouse.transaction() as txn:
        if infer is None:
            infer = reports is None and not txn.folders_of(CORPORATE_ACTIONS)
        prices_df = txn.read(FACT_PRICES)
        previous_stamp = txn.stamp(FACT_PRICES)
        reports = txn.read(CORPORATE_ACTIONS) if reports is None else reports
        actions_df = adjustments.get_latest_actions(reports, as_of or today())
        if infer:
            actions_df = actions_df.union(
                adjustments.infer_splits(prices_df, actions_df)
            )
        adjusted_df = materialize_as_parquet(
            adjustments.compute_adjusted_closes(prices_df, actions_df)
        )
        updates_df = adjusted_df.filter("differs").select(
            "id", "date_key", "adjusted_close"
        )
        update_rows(txn, FACT_PRICES, updates_df)
        loads.keep_newest_bars(txn, previous_stamp)
        return adjusted_df
