"""Where jobs keep checkpoints and intermediate results."""

import os

import pytest

from tallyflow.session import run_folder, shared_dir


def test_runs_get_fresh_folders_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(base + "/tallyflow/job-")


class _Context:
    def __init__(self, master):
        self.master = master
        self.checkpoint = None

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = os.path.join(folder, "spark-id")


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_mode_without_setting_registers_a_private_folder():
    session = _Session("local[4]")
    folder = shared_dir(session)
    assert os.path.isdir(folder)
    assert shared_dir(session) == folder


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))


def test_local_file_uris_become_plain_paths():
    session = _Session("local[4]")
    session.sparkContext.checkpoint = "file:/data/shared/spark-id"
    assert shared_dir(session) == "/data/shared"
    session.sparkContext.checkpoint = "hdfs://nn/shared/spark-id"
    assert shared_dir(session) == "hdfs://nn/shared"
