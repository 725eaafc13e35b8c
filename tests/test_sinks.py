"""The shared folder that intermediate tables go to."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tabstack.sources.sinks import checkpoint_root, materialize


def session(master: str, folder: str | None):
    """A stand-in for a session with the given master and checkpoint folder."""
    context = SimpleNamespace(master=master, folder=folder)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://host:7077", None))


def test_local_session_gets_its_own_folder_once():
    local = session("local[2]", None)
    assert checkpoint_root(local) == checkpoint_root(local)


def test_materialized_table_keeps_rows_and_cuts_the_plan(spark):
    out = materialize(spark.range(5), "numbers")
    assert sorted(r.id for r in out.collect()) == [0, 1, 2, 3, 4]
    assert "Range" not in out._jdf.queryExecution().toString()
