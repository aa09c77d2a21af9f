"""A cluster needs a shared folder; a local session makes its own."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ledgerlake.sources.storage import shared_root


def _session(master):
    settings = {}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda d: None)
    conf = SimpleNamespace(get=lambda k, d=None: settings.get(k, d), set=settings.__setitem__)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_session("spark://host:7077"))


def test_local_session_keeps_its_folder():
    session = _session("local[4]")
    assert shared_root(session) == shared_root(session)
