"""Where jobs keep their intermediate output: the session's checkpoint setting."""

from __future__ import annotations

import pytest

from corpusflow.workspace import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf, checkpoint_dir=None):
        self.master = master
        self._conf = _Conf(conf)
        self._dir = checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, d):
        self._dir = d


class _Session:
    # a stand-in for a SparkSession, made up for the test
    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, conf or {}, checkpoint_dir)


def test_the_session_setting_is_used_and_made_the_checkpoint_directory():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert checkpoint_root(s) == "hdfs:///shared/ckpt"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///shared/ckpt/"


def test_a_cluster_without_a_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_a_local_session_without_a_setting_gets_a_fresh_folder():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
    assert checkpoint_root(s) == root
