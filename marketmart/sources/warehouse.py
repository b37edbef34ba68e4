"""A versioned warehouse of plain Parquet directories with atomic commits.

Each write goes to a new directory, `<layer>/<table>/write=<id>`. A job commits by publishing a
manifest: a small JSON file listing each table's current write directories and the files in them
that later writes have superseded. Readers never see uncommitted data, so a job or cluster failure
leaves the warehouse unchanged. Files are never overwritten or deleted, and a DataFrame keeps
reading the snapshot it was opened on. Only one job may write at a time.

The manifest does not track partitions. Spark discovers and prunes them in each write directory.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmart.operators.frames import literal_frame, union_all
from marketmart.runtime import Totals
from marketmart.schema import Table
from marketmart.sources import files, layout
from marketmart.sources.layout import FILE, FILE_BYTES, FILE_COLUMNS, WRITE_PREFIX

VERSIONS_DIR = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Another job committed a version while this one was running."""


class Version:
    """A consistent snapshot of all tables.

    Attributes:
        number: The version number, starting at 1 for the first commit.
        folders: Each table's write directories and attached directories, keyed by table name.
        superseded: Logically deleted files, keyed by the directory that contains them.
        marks: Small JSON metadata values that jobs commit with their data to track progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        manifest_path = files.get_last_glob_match(
            spark, f"{root}/{VERSIONS_DIR}/*.json"
        )
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.number = int(PurePosixPath(manifest_path).stem) if manifest_path else 0
        self.folders: dict[str, list[str]] = manifest.get("tables", {})
        self.superseded: dict[str, list[str]] = manifest.get("superseded", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._opened: dict[tuple[str, ...], list[DataFrame]] = {}

    def read(self, table: Table, only: Collection[int] | None = None) -> DataFrame:
        """Read a table, filtered to any dates or batches in `only`, which may be a `range`."""
        return self._read(table, self.folders_of(table), only)

    def read_located(
        self, table: Table, only: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but include each row's source file path (`FILE`) and size (`FILE_BYTES`)."""
        return self._read(table, self.folders_of(table), only, located=True)

    def folders_of(self, table: Table) -> list[str]:
        """Return the table's current data directories."""
        return list(self.folders.get(table.name, []))

    def stamp(self, table: Table) -> str:
        """Return a fingerprint that changes with the table, used to detect stale derived tables."""
        folders = self.folders_of(table)
        return hashlib.sha256(
            json.dumps([folders, self._dead(folders)]).encode()
        ).hexdigest()

    def _dead(self, folders: list[str]) -> list[str]:
        return [path for folder in folders for path in self.superseded.get(folder, [])]

    def _open(self, table: Table, folders: list[str]) -> list[DataFrame]:
        """Return cached scans of the directories so that Spark lists their files only once."""
        cache_key = (table.name, *folders)
        if cache_key not in self._opened:
            self._opened[cache_key] = list(
                layout.scan_folders(self.spark, table, folders)
            )
        return self._opened[cache_key]

    def _read(
        self,
        table: Table,
        folders: list[str],
        only: Collection[int] | None,
        located: bool = False,
    ) -> DataFrame:
        if not folders:
            file_metadata_cols = (
                {FILE: "string", FILE_BYTES: "bigint"} if located else {}
            )
            return literal_frame(self.spark, table.stored_columns | file_metadata_cols)
        scans = [
            layout.pruned(scan, table, only) for scan in self._open(table, folders)
        ]
        if superseded := self._dead(folders):
            scans = [
                scan.filter(~col("_metadata.file_path").isin(superseded))
                for scan in scans
            ]
        columns = [*table.stored_columns, *(FILE_COLUMNS if located else ())]
        return union_all(scan.selectExpr(columns) for scan in scans)


class Transaction(Version):
    """The uncommitted next version of the warehouse, with read-your-writes semantics.

    Threads may concurrently write to different tables or append to the same table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        if "partitioned_by_day" in self.marks:
            raise ValueError(
                f"{root} has an earlier layout; import it into a new warehouse"
            )
        self._published = self._as_json()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist and record its schema for external readers."""
        files.make_dirs(self.spark, self._home(table))
        self.marks.setdefault(f"schema.{table.name}", table.ddl)
        self.folders.setdefault(table.name, [])

    def attach(self, table: Table, folders: list[str]) -> None:
        """Register existing files with a table without copying them. They are never modified."""
        self.folders.setdefault(table.name, []).extend(folders)

    def append(
        self,
        table: Table,
        df: DataFrame,
        totals: Totals | None = None,
        keys_above: int | None = None,
    ) -> DataFrame:
        """Append `df` using `layout.write_table` and return the new rows, read from storage."""
        new_folders = self._write(table, df, totals or Totals(), keys_above)
        self.attach(table, new_folders)
        return self._read(table, new_folders, None)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the new rows, read from storage."""
        self.folders[table.name] = self._write(table, df, Totals())
        return self.read(table)

    def rewrite(
        self,
        table: Table,
        file_paths: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to the rows in `file_paths` by copy-on-write, keeping other files."""
        folders = self.folders_of(table)
        old_df = (
            self.read_located(table)
            .filter(col(FILE).isin(file_paths))
            .drop(FILE, FILE_BYTES)
        )
        self.attach(table, self._write(table, transform(old_df), Totals()))
        input_files = (
            path for scan in self._open(table, folders) for path in scan.inputFiles()
        )
        files_by_folder = files.group_by_folder(input_files, folders)
        for folder, paths in files.group_by_folder(file_paths, folders).items():
            superseded = self.superseded[folder] = sorted(self._dead([folder]) + paths)
            if set(map(files.plain, superseded)).issuperset(
                map(files.plain, files_by_folder[folder])
            ):
                self.folders[table.name].remove(folder)

    def publish(self) -> None:
        """Commit all pending changes as a new version. Do nothing if there are none."""
        manifest_json = self._as_json()
        if manifest_json == self._published:
            return
        manifest_path = f"{self.root}/{VERSIONS_DIR}/{self.number + 1:012d}.json"
        try:
            files.write_text_atomically(self.spark, manifest_path, manifest_json)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another job"
            ) from exc
        self.number, self._published = self.number + 1, manifest_json

    def _as_json(self) -> str:
        active = {folder for folders in self.folders.values() for folder in folders}
        superseded = {
            folder: self.superseded[folder]
            for folder in active & self.superseded.keys()
        }
        manifest = {
            "tables": self.folders,
            "superseded": superseded,
            "marks": self.marks,
        }
        return json.dumps(manifest, sort_keys=True)

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _write(
        self, table: Table, df: DataFrame, totals: Totals, keys_above: int | None = None
    ) -> list[str]:
        write_dir = f"{self._home(table)}{WRITE_PREFIX}v{self.number + 1}-{uuid.uuid4().hex[:12]}"
        layout.write_table(df, table, write_dir, totals, keys_above)
        return [write_dir] if totals["count"] else []


class Warehouse:
    """A set of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return files.exists(self.spark, f"{self.root}/{VERSIONS_DIR}")

    def annex(self, name: str) -> "Warehouse":
        """Return a nested warehouse for results whose commits must not conflict with a load's."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def current(self) -> Version:
        """Return the latest committed version, for consistent reads across tables."""
        return Version(self.spark, self.root)

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.current().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on exit and is discarded if the block raises."""
        txn = Transaction(self.spark, self.root)
        yield txn
        txn.publish()
