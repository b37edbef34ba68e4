"""Session settings, shared scratch space and concurrent job submission."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from marketmart.sources import files

T = TypeVar("T")

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No stream has a watermark, so keep the unbounded state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tables have one directory per load; by default Spark would run a listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # One load compiles several hundred classes, which would thrash the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("marketmart").config(map=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks as threads in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    This is `spark.checkpoint.dir`. It may be unset only in local mode, which falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="marketmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Send `materialize_as_parquet` output to a temporary directory that is deleted on exit.

    The directory is created under the shared directory and is inherited by tasks started through
    `run_in_parallel`. DataFrames that read from it must not be used after the block ends.
    """
    with files.temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
        token = _SCRATCH_DIR.set(scratch_dir)
        try:
            yield
        finally:
            _SCRATCH_DIR.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class Totals:
    """Aggregate metrics observed during a write, without running a separate job.

    Read them by name after the write completes. `count` is always included.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = {"count": count("*"), **aggregates}
        self._observation = Observation()
        self._values: dict[str, Any] = {}

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to `df`.

        Write the result directly: with a downstream shuffle, a retry would double-count some rows.
        """
        metrics = (expr.alias(name) for name, expr in self._aggregates.items())
        return df.observe(self._observation, *metrics)

    def gather(self, df: DataFrame) -> "Totals":
        """Compute the metrics for `df` with a no-op write. Unlike `agg`, this needs no shuffle."""
        self.watch(df).write.format("noop").mode("append").save()
        return self

    def __getitem__(self, name: str) -> Any:
        self._values = self._values or self._observation.get
        return self._values[name]


def materialize_as_parquet(df: DataFrame, totals: Totals | None = None) -> DataFrame:
    """Write `df` as Parquet under the shared directory, observing `totals`, and read it back.

    A checkpoint inherits the size estimate of its plan, while a Parquet table reports its actual
    size. This matters in loops, where estimates compound, and for join inputs that are usually
    small: Spark can broadcast them when they are, without first shuffling the other side.
    """
    path = f"{_SCRATCH_DIR.get() or get_shared_dir(df.sparkSession)}/step-{uuid.uuid4().hex}"
    (totals.watch(df) if totals else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Submit independent Spark jobs concurrently and return their results in order.

    All tasks finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        wrapped_tasks = (inheritable_thread_target(spark)(task) for task in tasks)
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
