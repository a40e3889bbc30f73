"""Tests for the shared directory, concurrent actions and recovery from executor loss."""

from types import SimpleNamespace

import pytest

from kinoptic.plans import activity, features
from kinoptic.session import run_concurrently, new_scratch_path, get_shared_dir
from tests.support import assert_same_rows


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "windows").startswith(
        "hdfs:///shared/kinoptic/windows-"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    "job", [activity.zscore, features.repeat_epochs], ids=lambda job: job.__name__
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, tiny_dir, as_if_large, job
):
    result_df = job(spark, tiny_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)
