"""Checkpointed corpus pipelines: an interrupted run resumes after its last completed stage."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketmart.llm.corpus import read_table
from marketmart.sources import files

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    location: str,
    work_dir: str,
) -> DataFrame:
    """Run named stages in order on the `documents` at `location`, checkpointing each to Parquet.

    A completed stage writes a commit marker `<number>.json` to `work_dir`, recording its output
    `folder` and its number of `rows`, and is skipped on rerun. Output from an incomplete attempt is
    left in place and ignored; nothing is overwritten or deleted. The input tables and stage
    settings must not change between retries.

    Raises:
        ValueError: `work_dir` belongs to a run with a different location or different stages.
    """
    docs = read_table(spark, location, "documents")
    work_dir = work_dir.rstrip("/")
    lineage = [files.qualify_path(spark, location)]
    for stage_number, (name, stage) in enumerate(stages, 1):
        lineage.append(name)
        marker_path = f"{work_dir}/{stage_number}.json"
        if not files.exists(spark, marker_path):
            output_dir = f"{stage_number}-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, location).write.parquet(f"{work_dir}/{output_dir}")
            n_rows = spark.read.parquet(f"{work_dir}/{output_dir}").count()
            metadata = {"lineage": lineage, "folder": output_dir, "rows": n_rows}
            files.write_text_atomically(spark, marker_path, json.dumps(metadata))
        marker = json.loads(files.read_text(spark, marker_path))
        if marker["lineage"] != lineage:
            raise ValueError(
                f"{marker_path} is of another run: {' > '.join(marker['lineage'])}"
            )
        log.info("%s: %d rows", name, marker["rows"])
        docs = spark.read.parquet(f"{work_dir}/{marker['folder']}")
    return docs
