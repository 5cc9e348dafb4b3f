"""Workspaces write intermediate tables to a shared directory and clean up only their own files."""

from types import SimpleNamespace

import pytest

from courtledger.scratch import Workspace, new_folder
from tests.support import settings


def test_workspace_cleanup_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "other.txt").write_text("keep")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with Workspace(spark, "test") as workspace:
            assert workspace.save(spark.range(5)).count() == 5
            assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "other.txt"
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
