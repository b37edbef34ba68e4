"""Named entry points for the batch jobs.

Each function runs its job on a working copy of the tables at `location` and returns the output,
read back from storage. The source tables are not modified, so this serves as a dry run of the job.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from marketmart import schema
from marketmart.model.facts import with_member_codes
from marketmart.model.feeds import ECON, NEWS, PRICES, Feed
from marketmart.model.star import filter_valid_prices, with_security
from marketmart.operators.frames import literal_frame, union_all
from marketmart.plans import (
    backlog,
    elt,
    loads,
    maintenance,
    retraction,
    setup,
    snapshot,
    transform,
)
from marketmart.plans.progress import finished_batches
from marketmart.quality.accounts import (
    column_counts,
    count_tables,
    diff_facts,
    fact_totals,
)
from marketmart.quality.constraints import deferred_constraints
from marketmart.runtime import run_in_parallel, new_work_dir, scratch_space
from marketmart.schema import FACT_TABLES, IMPORTED_TABLES, STAGING_TABLES, STAR_TABLES
from marketmart.settings import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF
from marketmart.sources.exports import Export, open_tables, create_working_copy
from marketmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _create_feed_working_copy(
    spark: SparkSession, location: str, feed: Feed
) -> Warehouse:
    return create_working_copy(
        spark, location, (feed.staging, feed.dimension, feed.fact)
    )


def _facts_with_codes(
    warehouse: Warehouse, facts_df: DataFrame, feed: Feed
) -> DataFrame:
    return with_member_codes(facts_df, warehouse.read(feed.dimension), feed)


def create_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Create the nine tables and import existing data, twice; return non-null counts by column."""
    source = open_tables(spark, location)
    root = new_work_dir(spark, "warehouse")
    for _ in range(2):
        warehouse = setup.create_warehouse(spark, root)
        setup.import_tables(
            warehouse, {table: source.read(table) for table in IMPORTED_TABLES}
        )
    return column_counts(warehouse.current(), schema.WAREHOUSE_TABLES)


def _run_elt(
    spark: SparkSession, location: str, seed_tables: Sequence[schema.Table]
) -> DataFrame:
    landing_paths = open_tables(spark, location).folders_of(schema.API_RESPONSES)
    warehouse = create_working_copy(spark, location, seed_tables)
    elt.run_elt(spark, landing_paths, warehouse.root)
    return fact_totals(warehouse.current())


def run_elt(spark: SparkSession, location: str) -> DataFrame:
    """Load the landed API responses through staging into the star schema; return control totals."""
    return _run_elt(spark, location, IMPORTED_TABLES)


def first_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the landed API responses into an empty warehouse; return control totals."""
    return _run_elt(spark, location, ())


def transform_staging(spark: SparkSession, location: str) -> DataFrame:
    """Load all staged rows into the star schema in one run; return control totals."""
    warehouse = create_working_copy(spark, location, IMPORTED_TABLES)
    transform.transform_staging(warehouse)
    return fact_totals(warehouse.current())


def transform_all_or_nothing(spark: SparkSession, location: str) -> DataFrame:
    """Attempt a strict transform before and after quarantining invalid and conflicting rows."""
    result_rows, validation = [], None
    with scratch_space(spark):
        for attempt, should_quarantine in ((1, False), (2, True)):
            warehouse = create_working_copy(spark, location, IMPORTED_TABLES)
            # Reuse the validation result across attempts that start from the same table state.
            if not (validation and validation.holds_for(warehouse.current())):
                counts_before = count_tables(warehouse.current(), FACT_TABLES)
                validation = transform.validate_staging(warehouse)
            if should_quarantine:
                transform.quarantine_staging_rows(
                    warehouse, conflicts=True, inspection=validation
                )
            try:
                report = transform.transform_staging(
                    warehouse, strict=True, inspection=validation
                )
                reject_counts, committed = report.rejected, True
            except transform.DirtyStagingError as error:
                log.warning("attempt %d: %s", attempt, error)
                reject_counts, committed = error.rejected, False
            counts_after = count_tables(warehouse.current(), FACT_TABLES)
            result_rows += [
                (
                    attempt,
                    name,
                    *reject_counts[name],
                    committed,
                    counts_before[name],
                    counts_after[name],
                )
                for name in counts_after
            ]
    columns = {
        "attempt": "int",
        "table_name": "string",
        "bad_rows": "bigint",
        "conflicts": "bigint",
        "committed": "boolean",
        "facts_before": "bigint",
        "facts_after": "bigint",
    }
    return literal_frame(spark, columns, result_rows)


def resume_scheduled_loads(spark: SparkSession, location: str) -> DataFrame:
    """Load the backlog, stopping and resuming after the first price facts; return the load log."""
    warehouse = create_working_copy(spark, location, IMPORTED_TABLES)
    for progress in backlog.run_backlog_phases(warehouse):
        if progress.phase == backlog.PRICE_FACTS:
            break
    resumed_warehouse = Warehouse(spark, warehouse.root)
    backlog.load_backlog(resumed_warehouse)
    return resumed_warehouse.read(schema.LOAD_LOG)


def retract_batch(
    spark: SparkSession, location: str, batch: int | None = None
) -> DataFrame:
    """Load all batches, retract one (the first by default), and return the days that changed."""
    warehouse = create_working_copy(spark, location, IMPORTED_TABLES)
    transform.transform_staging(warehouse)
    version_before = warehouse.current()
    for batch_id in finished_batches(version_before)[:1] if batch is None else [batch]:
        retraction.retract_batch(warehouse, batch_id)
    return diff_facts(version_before, warehouse.current())


def load_dim_date(
    spark: SparkSession,
    location: str,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Populate the date dimension; return it with the fact row count for each date."""
    with create_working_copy(spark, location, FACT_TABLES).transaction() as txn:
        loads.load_calendar(txn, start_date, end_date)
    date_keys_df = union_all(
        txn.read(table).select("date_key") for table in FACT_TABLES
    )
    counts_df = date_keys_df.groupBy("date_key").agg(count("*").alias("fact_rows"))
    return (
        txn.read(schema.DIM_DATE)
        .join(counts_df, "date_key", "left")
        .fillna({"fact_rows": 0})
    )


def load_dim_security(spark: SparkSession, location: str) -> DataFrame:
    """Insert newly staged symbols into the security dimension; return the inserted rows."""
    with _create_feed_working_copy(spark, location, PRICES).transaction() as txn:
        inserted_df = loads.load_securities(txn).rows
    return inserted_df.select(
        "symbol", "security_key", "company_name", "sector", "industry", "market_cap"
    )


def load_dim_indicator(spark: SparkSession, location: str) -> DataFrame:
    """Insert newly staged series into the indicator dimension; return the inserted rows."""
    with _create_feed_working_copy(spark, location, ECON).transaction() as txn:
        inserted_df = loads.load_indicators(txn).rows
    return inserted_df.select(
        "series_id",
        "indicator_key",
        "indicator_name",
        "description",
        "units",
        "frequency",
    )


def load_fact_prices(spark: SparkSession, location: str) -> DataFrame:
    """Cast and deduplicate the staged price bars, then append and return the new ones."""
    warehouse = _create_feed_working_copy(spark, location, PRICES)
    with warehouse.transaction() as txn:
        loads.load_securities(txn)
        inserted_df = loads.load_daily_facts(txn, PRICES).added.rows
    return _facts_with_codes(warehouse, inserted_df, PRICES).select(
        *PRICES.member_day, "id", *PRICES.measures
    )


def load_fact_economics(spark: SparkSession, location: str) -> DataFrame:
    """Cast and deduplicate the staged observations, then append and return the new ones."""
    warehouse = _create_feed_working_copy(spark, location, ECON)
    with warehouse.transaction() as txn:
        loads.load_indicators(txn)
        inserted_df = loads.load_daily_facts(txn, ECON).added.rows
    with_codes_df = _facts_with_codes(warehouse, inserted_df, ECON)
    return with_codes_df.select(*ECON.member_day, "id", "value", "change_percent")


def _load_news(spark: SparkSession, location: str, *, dedupe: bool) -> DataFrame:
    tables = (PRICES.staging, NEWS.staging, NEWS.dimension, NEWS.fact)
    warehouse = create_working_copy(spark, location, tables)
    with warehouse.transaction() as txn, deferred_constraints():
        tasks = (partial(loads.load_securities, txn), partial(loads.assess, txn, NEWS))
        _, classified = run_in_parallel(spark, tasks)
        inserted_df = loads.load_classified_rows(
            txn, NEWS, classified, dedupe=dedupe
        ).added.rows
    return with_member_codes(inserted_df, txn.read(NEWS.dimension), NEWS).select(
        col(NEWS.code).alias("symbol"),
        "url",
        "date_key",
        "title",
        "description",
        "source_name",
        "sentiment_score",
        "article_id",
    )


def load_fact_news(spark: SparkSession, location: str) -> DataFrame:
    """Append and return the staged articles whose URL is not yet in the fact table."""
    return _load_news(spark, location, dedupe=False)


def load_fact_news_deduped(spark: SparkSession, location: str) -> DataFrame:
    """Append and return the new staged articles, deduplicated by URL and symbol."""
    return _load_news(spark, location, dedupe=True)


def update_change_percent(spark: SparkSession, location: str) -> DataFrame:
    """Update each observation's percent change from the previous one; return all observations."""
    with create_working_copy(spark, location, [ECON.fact]).transaction() as txn:
        loads.store_changes(txn)
    return txn.read(ECON.fact).select(
        "id", *ECON.fact.unique, "value", "change_percent"
    )


def update_change_pending_only(spark: SparkSession, location: str) -> DataFrame:
    """Update `change_percent` only where it is zero, twice; return its value after each pass."""
    warehouse = create_working_copy(spark, location, [ECON.fact])
    pass_dfs = []
    join_keys = ["id", *ECON.fact.unique]
    for column_name in ("after_first", "after_second"):
        with warehouse.transaction() as txn:
            loads.store_pending_changes(txn)
        pass_dfs.append(
            warehouse.read(ECON.fact).select(
                *join_keys, col("change_percent").alias(column_name)
            )
        )
    return pass_dfs[0].join(pass_dfs[1], join_keys)


def quarantine_staged_rows(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine staged rows whose date or numbers cannot be cast; return them with reasons."""
    warehouse = create_working_copy(spark, location, STAGING_TABLES)
    transform.quarantine_staging_rows(warehouse)
    return warehouse.read(schema.REJECTS).select(
        "table_name", "id", "batch_id", "column_name", "bad_text", "reason"
    )


def market_snapshot(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the overview page's snapshot; return the series and summary records."""
    return snapshot.publish_snapshot(
        create_working_copy(spark, location, STAR_TABLES), as_of
    )


def refresh_during_load(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the overview snapshot during and after a load; return both sets of records."""
    warehouse = create_working_copy(spark, location, IMPORTED_TABLES)
    phase_dfs = []

    def refresh(phase: str) -> None:
        records_df = snapshot.publish_snapshot(warehouse, as_of)
        phase_dfs.append(records_df.select(lit(phase).alias("phase"), "*"))

    def refresh_after_prices(written_table: schema.Table) -> None:
        if written_table is PRICES.fact:
            refresh("during")

    transform.transform_staging(warehouse, on_written=refresh_after_prices)
    refresh("after")
    return union_all(phase_dfs)


def refresh_on_timer(
    spark: SparkSession,
    location: str,
    as_of: date = DEFAULT_AS_OF,
    day_offsets: Sequence[int] = (0, 1, 5),
) -> DataFrame:
    """Simulate a scheduled refresh at each day offset from `as_of`; return each one's records."""
    refresh_dates = iter([as_of + timedelta(offset) for offset in day_offsets])
    warehouse = create_working_copy(spark, location, STAR_TABLES)
    snapshot_dfs = []
    refreshes = snapshot.refresh_on_timer(
        warehouse, timedelta(0), clock=lambda: next(refresh_dates)
    )
    for result in islice(refreshes, len(day_offsets)):
        if result.error:
            raise result.error
        snapshot_dfs.append(
            result.records.select(lit(result.as_of).alias("as_of"), "*")
        )
    return union_all(snapshot_dfs)


def compact_price_staging(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate bars refetched by overlapping batches; return the compacted staging table."""
    compacted_df = maintenance.compact_price_staging(
        create_working_copy(spark, location, [PRICES.staging])
    )
    raw_columns = (PRICES.code, PRICES.day, *PRICES.numbers)
    return compacted_df.select(
        "id", "batch_id", *raw_columns, "copies", "last_batch_id"
    )


def _label_upsert_actions(revisions_df: DataFrame, feed: Feed) -> DataFrame:
    action = when(col("stored").isNull(), "insert").otherwise("update")
    return revisions_df.select(*feed.fact.unique, action.alias("action"), "stored")


def upsert_price_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the latest fetched version of each bar; return the inserted and updated facts."""
    warehouse = _create_feed_working_copy(spark, location, PRICES)
    actions_df = _label_upsert_actions(
        maintenance.upsert_price_revisions(warehouse), PRICES
    )
    changed_df = warehouse.read(PRICES.fact).join(actions_df, list(PRICES.fact.unique))
    return _facts_with_codes(warehouse, changed_df, PRICES).select(
        *PRICES.member_day,
        "action",
        *PRICES.measures,
        col("stored.close_price").alias("old_close"),
    )


def upsert_indicator_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Upsert revised and late-arriving observations, recompute percent changes; return all rows."""
    warehouse = _create_feed_working_copy(spark, location, ECON)
    actions_df = _label_upsert_actions(
        maintenance.upsert_indicator_revisions(warehouse), ECON
    )
    observations_df = warehouse.read(ECON.fact).join(
        actions_df, list(ECON.fact.unique), "left"
    )
    return (
        _facts_with_codes(warehouse, observations_df, ECON)
        .select(*ECON.member_day, "value", "change_percent", "action")
        .fillna({"action": "keep"})
    )


def indicator_vintages(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the revision history of every staged observation."""
    history_df = maintenance.record_vintages(
        create_working_copy(spark, location, [ECON.staging])
    )
    return history_df.select(*maintenance.INDICATOR_VINTAGES.columns)


def refresh_breadth_history(spark: SparkSession, location: str) -> DataFrame:
    """Build the daily market breadth history, load the staged bars, then refresh and return it."""
    warehouse = _create_feed_working_copy(spark, location, PRICES)
    before_df = maintenance.refresh_breadth_history(warehouse)
    with warehouse.transaction() as txn:
        loads.load_securities(txn)
        loads.load_daily_facts(txn, PRICES)
    return (
        maintenance.refresh_breadth_history(warehouse)
        .select(*maintenance.BREADTH_HISTORY.columns)
        .join(
            before_df.select("full_date", lit(False).alias("is_new")),
            "full_date",
            "left",
        )
        .fillna({"is_new": True})
    )


def backfill_adjusted_close(
    spark: SparkSession, location: str, as_of: date = DEFAULT_AS_OF, infer: bool = False
) -> DataFrame:
    """Backfill adjusted closes from corporate actions; return bars with adjustment factors."""
    source = open_tables(spark, location)
    tables = [PRICES.dimension, PRICES.fact]
    if not isinstance(source, Export) or source.has(schema.CORPORATE_ACTIONS):
        tables.append(schema.CORPORATE_ACTIONS)
    warehouse = create_working_copy(spark, location, tables)
    adjusted_df = maintenance.backfill_adjusted_close(
        warehouse, as_of=as_of, infer=infer
    )
    bars_df = with_security(
        filter_valid_prices(warehouse.read(PRICES.fact)),
        warehouse.read(PRICES.dimension),
    )
    factors_df = adjusted_df.select("id", "factor", *(["inferred"] if infer else []))
    return bars_df["id", "symbol", "full_date", "close_price", "adjusted_close"].join(
        factors_df, "id"
    )
