"""Work-folder rules: use the shared checkpoint folder, never a private one on a cluster."""

import pytest

from daypulse import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn"))


def test_configured_folder_is_used():
    fake = _Session("yarn", {session.CHECKPOINT_DIR_CONF: "hdfs://nn/ckpt"})
    assert session.checkpoint_root(fake) == "hdfs://nn/ckpt"
    assert session.work_folder(fake, "job").startswith("hdfs://nn/ckpt/daypulse/job/")


def test_local_session_gets_its_own_folder(spark):
    root = session.checkpoint_root(spark)
    assert root and session.checkpoint_root(spark) == root
