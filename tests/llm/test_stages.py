"""Tests for resuming a multi-stage pipeline after a failure."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, upper

from marketmart.llm.stages import run_stages
from tests.compare import to_tuples
from tests.llm.corpora import write_documents

pytestmark = pytest.mark.side_by_side


def filled(spark, docs, location):
    return docs.filter("text != ''")


def shouted(spark, docs, location):
    return docs.withColumn("text", upper("text"))


def stopping(spark, docs, location):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    location = write_documents(tmp_path, ["a", None, "", "b"])
    work_dir = tmp_path / "work"
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark, [("fill", filled), ("shout", stopping)], location, str(work_dir)
        )
    resumed_df = run_stages(
        spark, [("fill", stopping), ("shout", shouted)], location, str(work_dir)
    )
    assert sorted(to_tuples(resumed_df)) == [(0, "A"), (3, "B")]
    assert json.loads((work_dir / "2.json").read_text())["rows"] == 2


def test_rejects_work_dir_from_different_run(spark, tmp_path):
    location = write_documents(tmp_path, [])
    work_dir = str(tmp_path / "work")
    assert (
        to_tuples(
            run_stages(
                spark, [("fill", filled), ("shout", shouted)], location, work_dir
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="another run"):
        run_stages(spark, [("shout", shouted)], location, work_dir)
    (other_dir := tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="another run"):
        run_stages(
            spark, [("fill", filled)], write_documents(other_dir, ["a"]), work_dir
        )
