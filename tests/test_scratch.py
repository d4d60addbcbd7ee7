from __future__ import annotations

from itertools import islice
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tidegauge.scratch import (
    materialize_with_cleanup,
    iterate,
    new_scratch_path,
    scratch_scope,
    stored,
)
from tidegauge.session import setting


def make_mock_session(master: str, scratch_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = scratch_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_directory():
    session = make_mock_session("yarn", "hdfs:///scratch/")
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path != second_path and first_path.startswith("hdfs:///scratch/job-")


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn", None), "job")


def test_iterate_retains_only_latest_snapshot(spark):
    steps = iterate(
        spark.range(3), lambda df: df.selectExpr("id * 2 AS id"), top=F.max("id")
    )
    snapshots = [
        (step.stats["top"], step.rows.inputFiles()[0]) for step in islice(steps, 3)
    ]
    assert [
        (max_id, Path(urlparse(file).path).exists()) for max_id, file in snapshots
    ] == [
        (4, False),
        (8, False),
        (16, True),
    ]


def test_scratch_scope_deletes_data_materialized_within_it(spark):
    def input_file_exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    def build_df():
        intermediate_dfs.append(stored(spark.range(3)))
        return intermediate_dfs[0].selectExpr("id + 1 AS id")

    intermediate_dfs = []
    preexisting_df = stored(spark.range(1))
    with scratch_scope():
        result_df = materialize_with_cleanup(build_df)
        assert result_df.count() == 3 and not input_file_exists(intermediate_dfs[0])
    assert input_file_exists(preexisting_df) and not input_file_exists(result_df)


def test_setting_is_restored_after_error(spark):
    with pytest.raises(KeyError), setting(spark, "spark.sql.shuffle.partitions", "3"):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
