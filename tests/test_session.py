"""The shared work folder comes from the session; only local mode may fall back to a temporary folder."""

import pytest

from feedline.session import shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, configured=None, current=None):
        self.master = master
        self.applicationId = "app-test"
        self._conf = _Conf(configured)
        self._current = current

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._current


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_configured_folder_wins():
    assert shared_dir(_Session(_Context("yarn", configured="hdfs://nn/checkpoints/"))) == "hdfs://nn/checkpoints"


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(_Context("yarn")))


def test_session_checkpoint_folder_is_used(spark):
    assert shared_dir(spark)
    assert shared_dir(_Session(_Context("k8s://api", current="hdfs://nn/stream-checkpoints"))) == "hdfs://nn/stream-checkpoints"
