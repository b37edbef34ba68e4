"""Tests for scratch space and parallel job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from marketmart.runtime import (
    run_in_parallel,
    materialize,
    scratch_space,
    get_shared_dir,
    materialize_as_parquet,
)
from marketmart.sources import files


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    """Return a mock SparkSession with no checkpoint directory set."""
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_shared_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_shared_dir_defaults_to_temp_dir_in_local_mode():
    assert Path(get_shared_dir(make_mock_session("local[2]", {}))).is_dir()


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_scratch_space_deletes_only_its_own_files_on_exit(spark):
    def write_scratch_file() -> str:
        return materialize_as_parquet(spark.range(1).coalesce(1)).inputFiles()[0]

    existing_path = write_scratch_file()
    with scratch_space(spark):
        outer_path = write_scratch_file()
        with pytest.raises(KeyError), scratch_space(spark):
            (inner_path,) = run_in_parallel(spark, [write_scratch_file])
            raise KeyError
        assert files.exists(spark, outer_path) and not files.exists(spark, inner_path)
    assert files.exists(spark, existing_path) and not files.exists(spark, outer_path)


def test_run_in_parallel_preserves_order_and_waits_for_all_jobs_before_raising(spark):
    assert run_in_parallel(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
