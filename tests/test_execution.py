from pathlib import Path
from unittest import mock

import pytest

from gridflow.execution import (
    checkpoint_to_scratch,
    run_concurrently,
    new_scratch_path,
    shared_folder,
)


def make_mock_session(master: str, conf: dict):
    return mock.Mock(
        conf=conf, sparkContext=mock.Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    first = new_scratch_path(session, "job")
    second = new_scratch_path(session, "job")
    assert first.startswith("hdfs://cluster/shared/job-") and first != second


def test_local_session_defaults_to_temporary_checkpoint_dir():
    df = mock.Mock(sparkSession=make_mock_session("local[2]", {}))
    checkpoint_to_scratch(df)
    checkpoint_dir = shared_folder(df.sparkSession)
    df.sparkSession.sparkContext.setCheckpointDir.assert_called_once_with(
        checkpoint_dir
    )
    assert Path(checkpoint_dir).is_dir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session(master, {}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
