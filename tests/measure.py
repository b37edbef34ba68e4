"""Helpers for inspecting Spark query plans and collecting job metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketmart.schema import Table
from marketmart.sources.layout import collect_file_paths
from marketmart.sources.warehouse import Warehouse


@dataclass
class JobMetrics:
    """Job count, input, shuffle and output row counts, and task result size for a block of code."""

    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    largest_stage_output: int = 0
    result_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield `JobMetrics` for this thread and its child threads, populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    metrics.jobs = len(jobs)
    for stage_id in {sid for job in jobs for sid in job.stageIds}:
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.result_bytes += stage.resultSize()
        output_rows = stage.shuffleWriteRecords() + stage.outputRecords()
        metrics.largest_stage_output = max(metrics.largest_stage_output, output_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df: DataFrame) -> int:
    """Count the files scanned after partition pruning. Every plan leaf must be a file scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def get_active_files(warehouse: Warehouse, table: Table) -> set[str]:
    """Return the paths of the data files that hold the table's current rows."""
    return set(collect_file_paths(warehouse.current().read_located(table)))


def count_rows_written(warehouse: Warehouse, table: Table) -> int:
    """Count the rows in all data files written for the table, including inactive files."""
    return warehouse.spark.read.parquet(
        f"{warehouse.root}/{table.layer}/{table.name}"
    ).count()
