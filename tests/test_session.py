import pytest

from edgeworks.session import checkpoint_root, work_dir


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in with just the parts of a session that the folder lookup reads."""

    def __init__(self, master, folder=None, conf=None):
        self.sparkContext = _Context(master, folder)
        self.conf = _Conf(conf or {})


def test_cluster_session_without_shared_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_configured_folder_is_used():
    session = _Session("spark://cluster:7077", conf={"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert checkpoint_root(session) == "hdfs:///shared/ck"
    assert work_dir(session, "job").startswith("hdfs:///shared/ck/edgeworks/job/")


def test_local_session_gets_a_temporary_folder():
    session = _Session("local[2]")
    assert checkpoint_root(session)


def test_real_session_uses_its_folder(spark):
    assert checkpoint_root(spark).endswith(spark.sparkContext.getCheckpointDir().rstrip("/").split("/")[-1])
