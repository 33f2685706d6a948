"""Choice of the shared checkpoint folder: the session's setting, never a local folder on a cluster."""

from __future__ import annotations

import pytest

from kerfline.session import checkpoint_root, scratch_folder


class _Context:
    def __init__(self, master: str, current: str | None = None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, folder: str):
        self.current = f"file:{folder}"


class _Conf:
    def __init__(self, values: dict[str, str]):
        self.values = values

    def get(self, key: str, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in with only what the checkpoint choice reads (made up for the test)."""

    def __init__(self, master: str, conf: dict[str, str] | None = None, current: str | None = None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_session_setting_is_used():
    session = _Session("yarn", {"spark.checkpoint.dir": "/shared/ckpt"})
    assert checkpoint_root(session) == "file:/shared/ckpt"


def test_existing_folder_wins():
    session = _Session("yarn", {"spark.checkpoint.dir": "/other"}, current="hdfs:///shared/ckpt")
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"
    assert scratch_folder(session, "burns").startswith("hdfs:///shared/ckpt/burns-")


def test_local_mode_gets_a_fresh_folder():
    session = _Session("local[2]")
    assert checkpoint_root(session).startswith("file:")
