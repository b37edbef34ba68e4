"""Hadoop file system utilities for operations that DataFrame readers and writers lack."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under `parent` and delete it recursively on exit."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def plain(uri: str) -> PurePosixPath:
    """Normalize a file URI so that the different forms Spark uses compare equal."""
    return PurePosixPath(unquote(uri).split(":/", 1)[-1].lstrip("/"))


def group_by_folder(
    uris: Iterable[str], folders: Iterable[str]
) -> dict[str, list[str]]:
    """Group file URIs by the entry in `folders` that contains or equals each one."""
    by_path = {plain(quote(folder)): folder for folder in folders}
    grouped = defaultdict(list)
    for uri in uris:
        path = plain(uri)
        grouped[next(by_path[p] for p in (path, *path.parents) if p in by_path)].append(
            uri
        )
    return grouped


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sorted order, fetching only that path from the JVM."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a hidden temporary file and renaming it.

    Raises:
        FileExistsError: The path already exists.
    """
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
