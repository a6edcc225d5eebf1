"""Where jobs keep checkpoints and stream progress."""

from __future__ import annotations

import os

import pytest

from tastebud import session


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master, self._conf, self.checkpoint_dir = master, _Conf(conf), None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, conf=None):
        self.sparkContext = _Context(master, conf or {})
        self.conf = _Conf()


def test_shared_folder_comes_from_the_session():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert session.work_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.checkpoint_dir == "hdfs:///shared/ck/rdd"


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.work_root(_Session("yarn"))


def test_a_local_session_gets_one_private_folder():
    s = _Session("local[2]")
    first = session.work_root(s)
    assert os.path.isdir(first) and session.work_root(s) == first
    assert session.run_folder(s, "job") != session.run_folder(s, "job")
