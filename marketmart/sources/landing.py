"""Readers for the landing zone, where files of API responses or staged rows arrive."""

import re
from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.schema import API_RESPONSES, Table
from marketmart.sources.files import plain

# Maximum input bytes per micro-batch or staging commit. A single larger file may exceed this.
MAX_BYTES_PER_TRIGGER = 1 << 33

UNLIMITED_FILE_AGE = timedelta(days=36500)


class LandedFile(NamedTuple):
    """Identifies a landed file. A file overwritten at the same path counts as a new file."""

    path: str
    size: int
    modified_millis: int


def read_landed(
    spark: SparkSession, paths: str | list[str], table: Table = API_RESPONSES
) -> DataFrame:
    """Recursively read all files under `paths` with the table's declared schema."""
    return spark.read.load(paths, table.format, table.ddl, recursiveFileLookup=True)


def read_files(
    spark: SparkSession,
    landed_files: Iterable[LandedFile],
    table: Table = API_RESPONSES,
) -> DataFrame:
    """Read only the given files with `read_landed`, escaping glob characters in their paths."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.path)) for file in landed_files
    ]
    return read_landed(spark, paths, table)


def select_file_metadata(scan: DataFrame) -> DataFrame:
    """Select `LandedFile` fields for each row of a file scan or stream, reading no data columns."""
    return scan.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "unix_millis(_metadata.file_modification_time) AS modified_millis",
    )


def list_landed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return one `LandedFile` row per file under `paths`, without opening the files."""
    return select_file_metadata(
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    )


def chunk_files_by_size(
    landed_files: Iterable[LandedFile], most_bytes: int
) -> Iterator[list[LandedFile]]:
    """Yield files in order, in chunks of up to `most_bytes`. A larger file gets its own chunk."""
    chunk, chunk_bytes = [], 0
    for file in landed_files:
        if chunk and chunk_bytes + file.size > most_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(file)
        chunk_bytes += file.size
    if chunk:
        yield chunk


class PendingFileTracker:
    """Tracks the minimum batch id in a changing backlog of response files.

    Each file is read once. Its minimum batch id is cached until the file is no longer pending.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._first_batches: dict[LandedFile, int | None] = {}

    def first_batch(self, pending_files: list[LandedFile]) -> int | None:
        """Return the minimum batch id in `pending_files`, or None if they contain no rows."""
        cache = self._first_batches
        if new_files := [file for file in pending_files if file not in cache]:
            by_file = read_files(self._spark, new_files).groupBy("_metadata.file_path")
            min_ids = {
                plain(path): min_id
                for path, min_id in by_file.agg(F.min("batch_id")).collect()
            }
            cache |= {file: min_ids.get(plain(file.path)) for file in new_files}
        self._first_batches = {file: cache[file] for file in pending_files}
        return min(set(self._first_batches.values()) - {None}, default=None)


def stream_landed(
    spark: SparkSession,
    folder: str,
    table: Table = API_RESPONSES,
    *,
    most_bytes: int = MAX_BYTES_PER_TRIGGER,
    memory: timedelta = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream new files from `folder` and its subdirectories with the table's declared schema.

    Args:
        most_bytes: Maximum bytes per micro-batch. A backlog is processed oldest file first.
        memory: Maximum file age, relative to the newest file. Older files are no longer tracked,
            and are skipped if they arrive late.
    """
    options = {"maxBytesPerTrigger": most_bytes, "maxFileAge": f"{memory.days}d"}
    return spark.readStream.load(
        folder, table.format, table.ddl, recursiveFileLookup=True, **options
    )
