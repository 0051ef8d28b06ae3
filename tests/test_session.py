"""Where jobs keep their checkpoints and stored tables."""

import pytest

from fieldlens.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None, settings=None):
        self.master = master
        self.current = current
        self.settings = settings or {}

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path

    def getConf(self):
        return _Conf(self.settings)


class _Session:
    # A stand-in exposing only what checkpoint_root reads.
    def __init__(self, context, runtime=None):
        self.sparkContext = context
        self.conf = _Conf(runtime or {})


def test_existing_folder_is_used():
    session = _Session(_Context("yarn", current="hdfs:///shared/ckpt/abc"))
    assert checkpoint_root(session) == "hdfs:///shared/ckpt/abc"


def test_configured_folder_is_applied_to_the_context():
    context = _Context("yarn", settings={"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_root(_Session(context)) == "hdfs:///shared/ckpt"
    assert context.current == "hdfs:///shared/ckpt"


def test_cluster_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(_Context("yarn")))


def test_local_session_without_folder_gets_a_private_one():
    context = _Context("local[2]")
    root = checkpoint_root(_Session(context))
    assert root and context.current == root
