"""Table exports: directories with one `<table>.parquet` file or subdirectory per table."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from marketmart.runtime import new_work_dir
from marketmart.schema import Table
from marketmart.sources import files
from marketmart.sources.layout import pruned
from marketmart.sources.warehouse import Version, Warehouse


class Export:
    """A read-only directory of exported tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._opened: dict[Table, DataFrame] = {}

    def path(self, table: Table) -> str:
        """Return the path to the table's data."""
        return f"{self.folder}/{table.name}.parquet"

    def folders_of(self, table: Table) -> list[str]:
        """Return the table's fully qualified paths, for attaching to a warehouse."""
        return [files.qualify_path(self.spark, self.path(table))]

    def has(self, table: Table) -> bool:
        """Return whether the export contains the table."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table, only: Collection[int] | None = None) -> DataFrame:
        """Read a table with its declared schema, filtered to any dates or batches in `only`."""
        if table not in self._opened:
            self._opened[table] = self.spark.read.schema(table.ddl).parquet(
                self.path(table)
            )
        return pruned(self._opened[table], table, only)


TableSource = Export | Version


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open the tables at `location`, which is either a warehouse root or an export directory."""
    warehouse = Warehouse(spark, location)
    return warehouse.current() if warehouse.exists() else Export(spark, location)


def create_working_copy(
    spark: SparkSession, location: str, tables: Iterable[Table] = ()
) -> Warehouse:
    """Create a warehouse in the shared work directory, seeded with `tables` from `location`.

    This is a shallow clone: source files are attached, not copied, and jobs never modify them.
    """
    source = open_tables(spark, location)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    with warehouse.transaction() as txn:
        if isinstance(source, Version):
            txn.superseded.update(source.superseded)
        for table in tables:
            txn.attach(table, source.folders_of(table))
    return warehouse
