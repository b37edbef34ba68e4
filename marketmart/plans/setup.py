"""Create a warehouse and import existing data into it."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmart.plans.progress import reopen_batches
from marketmart.quality.accounts import count_tables
from marketmart.quality.constraints import describe_violations
from marketmart.runtime import run_in_parallel
from marketmart.schema import IMPORTED_TABLES, STAGING_TABLES, WAREHOUSE_TABLES, Table
from marketmart.sources import files
from marketmart.sources.jdbc import Database, read_jdbc
from marketmart.sources.layout import collect_layout_values
from marketmart.sources.warehouse import Transaction, Warehouse
from marketmart.sources.writes import insert_rows

log = logging.getLogger(__name__)


class ImportCountError(RuntimeError):
    """Raised when an imported table's row count does not match its source."""


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at `root`, creating any of its nine tables that do not exist."""
    warehouse = Warehouse(spark, root)
    with warehouse.transaction() as txn:
        for table in WAREHOUSE_TABLES:
            txn.create(table)
    return warehouse


def register_external_table(warehouse: Warehouse, table: Table, path: str) -> None:
    """Point an input table, such as the watchlist, at externally managed files."""
    with warehouse.transaction() as txn:
        txn.folders[table.name] = [files.qualify_path(warehouse.spark, path)]


def import_tables(
    warehouse: Warehouse, sources: Mapping[Table, DataFrame]
) -> dict[str, int]:
    """Copy source rows unchanged into empty tables and return each table's row count.

    Tables that already contain data are skipped, so the import is idempotent.
    Dimensions and facts that violate their constraints are still imported, with a warning.
    """
    with warehouse.transaction() as txn:
        empty_tables = [table for table in sources if not txn.folders_of(table)]
        run_in_parallel(
            txn.spark,
            (
                partial(_copy_and_verify, txn, table, sources[table])
                for table in empty_tables
            ),
        )
        for table in set(empty_tables).intersection(STAGING_TABLES):
            reopen_batches(txn, collect_layout_values(txn.read(table), table))
        non_staging_tables = set(empty_tables).difference(STAGING_TABLES)
        run_in_parallel(
            txn.spark,
            (
                partial(_warn_on_constraint_violations, txn, table)
                for table in non_staging_tables
            ),
        )
    return count_tables(txn, sources)


def import_database(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Run `import_tables` over JDBC on matching tables in the `staging` and `analytics` schemas."""
    sources = {
        table: read_jdbc(
            warehouse.spark, database, f"{table.layer}.{table.name}", table.columns
        )
        for table in IMPORTED_TABLES
    }
    return import_tables(warehouse, sources)


def _copy_and_verify(draft: Transaction, table: Table, rows: DataFrame) -> None:
    written = insert_rows(draft, table, rows).count
    expected = rows.count()
    if written != expected:
        raise ImportCountError(f"{table.name}: wrote {written} rows of {expected}")


def _warn_on_constraint_violations(draft: Transaction, table: Table) -> None:
    if violations := describe_violations(draft.read(table), table, draft):
        log.warning(
            "imported rows of %s break constraints (%s)", table.name, violations
        )
