"""Where stateful jobs keep their tables: the shared checkpoint folder, never a guess."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from monthwise.sources.storage import ensure_checkpoint_folder, new_job_folder, shared_folder


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def _session(master, folder=None):
    # A stand-in with just the parts of a session these helpers read.
    return SimpleNamespace(
        sparkContext=_Context(master, folder), conf=SimpleNamespace(get=lambda key, default=None: default)
    )


def test_cluster_session_without_a_folder_is_refused():
    with pytest.raises(RuntimeError):
        ensure_checkpoint_folder(_session("yarn"))


def test_configured_folder_is_used_as_is():
    session = _session("yarn", "hdfs://shared/checkpoints/")
    assert shared_folder(session) == "hdfs://shared/checkpoints"
    assert new_job_folder(session, "counts").startswith("hdfs://shared/checkpoints/counts-")


def test_local_session_gets_a_scratch_folder():
    session = _session("local[2]")
    folder = ensure_checkpoint_folder(session)
    assert folder and session.sparkContext.getCheckpointDir() == folder
