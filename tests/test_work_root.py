"""Where jobs write: the session's shared checkpoint folder, or a temporary folder only when local."""

import pytest

from bankflow.sources import tables


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master = master
        self.applicationId = f"app-{master}"
        self._conf = _Conf(values)
        self.checkpoint_dirs = []

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.checkpoint_dirs.append(path)


class _Session:
    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master, values)


def test_uses_the_configured_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert tables.work_root(session) == "hdfs:///shared/ck"
    assert tables.new_work_dir(session, "job").startswith("hdfs:///shared/ck/bankflow/job/")


def test_local_session_without_setting_gets_a_temporary_folder():
    session = _Session("local[2]", {})
    root = tables.work_root(session)
    assert root and session.sparkContext.checkpoint_dirs == [root]
    assert tables.work_root(session) == root


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        tables.work_root(_Session("yarn", {}))
