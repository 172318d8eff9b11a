"""Tests for step execution and scratch directory selection."""

import time
from unittest.mock import Mock

import pytest

from filinghouse.scratch import CHECKPOINT_SETTING, get_shared_folder
from filinghouse.steps import InputError, retry_once, run_concurrently


def make_mock_session(master, conf):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf=conf)


def test_failure_is_raised_only_after_other_steps_complete(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(OSError):
        run_concurrently(
            spark, [Mock(side_effect=OSError, __name__="failing"), slow_step]
        )
    assert completed


def test_step_is_retried_once_except_on_input_error():
    assert retry_once("step", Mock(side_effect=[OSError, "done"])) == "done"
    with pytest.raises(OSError):
        retry_once("step", Mock(side_effect=[OSError, OSError, "done"]))
    with pytest.raises(InputError):
        retry_once("step", Mock(side_effect=[InputError, "done"]))


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(InputError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_mock_session(master, {}))
