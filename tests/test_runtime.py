"""Tests for scratch directories, session tuning and concurrent step execution."""

from types import SimpleNamespace

import pytest

from lotwise import runtime


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folders_are_unique_paths_under_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared/")
    first_path = runtime.scratch_folder(session)
    second_path = runtime.scratch_folder(session)
    assert first_path.startswith("hdfs:///shared/lotwise-")
    assert first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_fake_session(master, None))


def test_tuning_respects_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "9m")
    assert runtime.tune(session).conf.get("spark.sql.files.openCostInBytes") == "9m"


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
