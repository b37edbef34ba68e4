"""The main ELT job: stage landed responses and transform them into the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from marketmart.plans.merging import compact_if_due
from marketmart.plans.setup import create_warehouse
from marketmart.plans.staging import stage_files, stage_responses, unstaged_files
from marketmart.plans.transform import TransformReport, transform_staging
from marketmart.schema import API_RESPONSES
from marketmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """A run's staged row counts per table and its transform report."""

    staged: Mapping[str, int]
    transform: TransformReport


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    *,
    strict: bool = False,
    dedupe_news: bool = False,
) -> RunReport:
    """Stage responses, then transform everything that is staged but not yet loaded.

    Each phase commits atomically or raises. If the transform fails, the staged rows remain and the
    next run picks them up. Small files are compacted at the end, once enough have accumulated.
    """
    return _finish_run(
        warehouse, stage_responses(warehouse, responses), strict, dedupe_news
    )


def run_elt(
    spark: SparkSession,
    landing: str | list[str],
    root: str,
    *,
    landing_format: str = "parquet",
    strict: bool = False,
    dedupe_news: bool = False,
) -> RunReport:
    """Load one or more landing folders into the warehouse at `root`, creating it if needed.

    Responses may be in any file format that Spark supports, such as JSON Lines. Files staged by an
    earlier run are skipped without being opened. Otherwise this behaves like `load_responses`.
    """
    warehouse = create_warehouse(spark, root)
    landing_table = replace(API_RESPONSES, format=landing_format)
    staged_counts = stage_files(
        warehouse, unstaged_files(warehouse.current(), landing), landing_table
    )
    return _finish_run(warehouse, staged_counts, strict, dedupe_news)


def _finish_run(
    warehouse: Warehouse,
    staged_counts: Mapping[str, int],
    strict: bool,
    dedupe_news: bool,
) -> RunReport:
    transform_report = transform_staging(
        warehouse, strict=strict, dedupe_news=dedupe_news
    )
    compact_if_due(warehouse)
    return RunReport(staged_counts, transform_report)
