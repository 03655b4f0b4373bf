"""Tests for selecting the checkpoint directory used for intermediate results."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from yieldloom.session import CHECKPOINT_DIR_SETTING, get_shared_dir


def make_stub_session(master: str, conf: dict[str, str]):
    """Return a minimal SparkSession stub and a list that records the paths passed to ``setCheckpointDir``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(make_stub_session(master, {})[0])


def test_local_mode_uses_temp_dir_and_removes_it_on_exit(tmp_path, monkeypatch):
    exit_stack = ExitStack()
    monkeypatch.setattr("atexit.register", exit_stack.callback)
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert (
        [get_shared_dir(session)]
        == checkpoint_dirs
        == [str(path) for path in tmp_path.iterdir()]
    )
    exit_stack.close()
    assert not list(tmp_path.iterdir())
