"""Partitioning and clustering of Parquet files. The same layout applies to tables of any size.

Date-keyed tables are partitioned by year and range-clustered on `date_key`. Spark sizes the ranges
by bytes, so a file covers a year of a small table or part of one day of a large one. Date filters
use partition pruning for the year and file statistics within it. Staging and load log tables are
partitioned by batch. Compaction moves their small files to the archive layer, where batches share
files that are range-clustered on `batch_id` and pruned using file statistics.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from marketmart.operators.frames import cast_columns, is_one_of
from marketmart.operators.ranking import add_surrogate_key_by_partition
from marketmart.runtime import Totals
from marketmart.schema import INPUT_TABLES, Table
from marketmart.settings import CALENDAR_END, CALENDAR_START

# Each write creates a directory with this prefix under the table path, containing its partitions.
WRITE_PREFIX = "/write="

# Source file metadata for each row. Filters on these columns skip files without opening them.
FILE, FILE_BYTES = "_file", "_file_bytes"
FILE_COLUMNS = (
    f"_metadata.file_path AS {FILE}",
    f"_metadata.file_size AS {FILE_BYTES}",
)

# Clamp keys outside the calendar to the year before or after it, for at most 13 partitions.
_FIRST_YEAR = CALENDAR_START.year - 1
_LAST_YEAR = CALENDAR_END.year + 1
_YEAR = f"int(greatest(least(date_key div 10000, {_LAST_YEAR}), {_FIRST_YEAR}))"

# Caps file size, and thus the cost of updating one row, even with too few shuffle partitions.
_ROWS_PER_FILE = 1 << 21

_ARCHIVE = "archive"


def as_archive_table(table: Table) -> Table:
    """Return a variant of the table that is written without batch partitions but read as usual."""
    return replace(table, layer=_ARCHIVE)


def write_table(
    df: DataFrame,
    table: Table,
    folder: str,
    totals: Totals,
    keys_above: int | None = None,
) -> None:
    """Write `df` to a new directory using the table's layout, collecting metrics in `totals`.

    Missing bookkeeping columns are filled with nulls. If `keys_above` is set, the write tasks
    assign primary keys above that value, which needs no extra shuffle.
    """
    optional_cols = [
        *table.bookkeeping,
        *([table.primary_key] if keys_above is not None else []),
    ]
    if null_exprs := [
        f"NULL AS {name}" for name in optional_cols if name not in df.columns
    ]:
        df = df.selectExpr("*", *null_exprs)
    df, partition_col = cast_columns(df, table.stored_columns), table.arranged_by
    if table.is_dated:
        # The extra key columns let a high-volume date be split across several range partitions.
        sort_cols = list(
            dict.fromkeys(["date_key", *(table.unique or [table.primary_key])])
        )
        clustered_df = df.repartitionByRange(*sort_cols).withColumn("year", expr(_YEAR))
        df, partition_col = (
            clustered_df.sortWithinPartitions("year", *sort_cols),
            "year",
        )
    elif table.layer == _ARCHIVE:
        sort_cols = ["batch_id", table.primary_key]
        df, partition_col = (
            df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
            None,
        )
    elif table.is_sparse:
        df = df.hint("rebalance", partition_col)
    if keys_above is not None:
        df = add_surrogate_key_by_partition(df, table.primary_key, above=keys_above)
    writer = totals.watch(df).write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.save(folder, table.format, partitionBy=partition_col)


def scan_folders(
    spark: SparkSession, table: Table, folders: list[str]
) -> Iterator[DataFrame]:
    """Yield scans of a table's directories, including any partition columns Spark discovers.

    Write directories from the same warehouse share one scan. Each attached directory gets its own.
    """
    writes_by_base_path = defaultdict(list)
    for folder in folders:
        base_path, is_write, _ = folder.rpartition(WRITE_PREFIX)
        if is_write:
            writes_by_base_path[base_path].append(folder)
        else:
            # Input files can land in arbitrarily named and nested subdirectories.
            is_input = table in INPUT_TABLES
            yield spark.read.load(
                folder, table.format, table.ddl, recursiveFileLookup=is_input
            )
    for base_path, paths in writes_by_base_path.items():
        yield spark.read.load(paths, table.format, table.ddl, basePath=base_path)


def pruned(scan: DataFrame, table: Table, only: Collection[int] | None) -> DataFrame:
    """Filter a scan to the dates or batches in `only`, which may be a `range`, or None for all."""
    if only is None:
        return scan
    predicate = is_one_of(table.arranged_by, only)
    if table.is_dated and "year" in scan.columns:
        predicate &= is_one_of("year", _distinct_years(only))
    return scan.filter(predicate)


def _distinct_years(date_keys: Collection[int]) -> Collection[int]:
    def to_partition_year(date_key: int) -> int:
        return max(min(date_key // 10000, _LAST_YEAR), _FIRST_YEAR)

    if isinstance(date_keys, range):
        return range(
            to_partition_year(date_keys.start),
            to_partition_year(date_keys.stop - 1) + 1,
        )
    return set(map(to_partition_year, date_keys))


def collect_layout_values(df: DataFrame, table: Table) -> list[int]:
    """Return the sorted distinct values of the table's `arranged_by` column in `df`."""
    column = table.arranged_by
    return sorted(
        Totals(values=collect_set(column)).gather(df.select(column))["values"]
    )


def collect_file_paths(df: DataFrame) -> list[str]:
    """Return the distinct source file paths of rows read with `Version.read_located`."""
    return Totals(files=collect_set(FILE)).gather(df.select(FILE))["files"]
