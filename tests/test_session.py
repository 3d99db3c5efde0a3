"""Tests for SparkSession configuration and scratch directories."""

from pathlib import Path
from unittest import mock

import pytest

from wagemill.session import (
    LOCAL_SETTINGS,
    default_settings,
    run_concurrently,
    new_scratch_dir,
    get_shared_dir,
)


def make_cluster_session(settings):
    session = mock.Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize(
    "master", [None, "yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_local_settings_are_not_applied_in_cluster_mode(master):
    assert LOCAL_SETTINGS.items() <= default_settings("local[2]").items()
    assert not LOCAL_SETTINGS.keys() & default_settings(master).keys()


def test_cluster_mode_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_dir(session, "job")
    second = new_scratch_dir(session, "job")
    assert first != second and first.startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
