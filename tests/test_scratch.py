"""Tests for the location of intermediate data and for side effects on the Spark session."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from clicktally.session import run_concurrently
from clicktally.sources.scratch import cached, materialize, get_shared_folder
from clicktally.sources.tables import Table


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = session_without_checkpoint_dir("local[4]")
    get_shared_folder(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_writing_and_caching_leave_session_state_unchanged(spark, database):
    original_conf = spark.conf.getAll
    with cached(spark.range(3)) as df:
        run_concurrently(
            spark, lambda i: Table(spark, f"{database}.t{i}").create(df), range(4)
        )
    assert spark.conf.getAll == original_conf
    assert not df.is_cached
