"""Tests for intermediate data storage and concurrent execution."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from clickgauge import workspace


def test_intermediate_data_is_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_DIR_CONFIG_KEY))
    for materialize_fn in (workspace.materialize, workspace.write_through):
        paths_before = set(shared_dir.glob("*/*"))
        assert materialize_fn(spark.range(5)).count() == 5
        assert set(shared_dir.glob("*/*")) - paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir_config(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=workspace.SHARED_DIR_CONFIG_KEY):
        workspace.get_shared_dir(session)


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
