"""Tests for scratch paths, checkpointing and concurrent execution."""

from types import SimpleNamespace

import pytest

from tablewise.session import checkpoint, run_concurrently, scratch_path, get_shared_dir


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(cluster_session, "report").startswith("hdfs:///shared/report_")
    assert scratch_path(cluster_session, "report") != scratch_path(
        cluster_session, "report"
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_checkpoint_is_computed_once(spark):
    uuid_df = checkpoint(
        spark.range(5).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert sorted(uuid_df.select("token").collect()) == sorted(
        uuid_df.select("token").collect()
    )
    assert checkpoint(uuid_df) is uuid_df


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
