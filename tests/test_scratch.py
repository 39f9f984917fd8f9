"""Test intermediate snapshots, concurrent jobs and temporary session settings."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from wardlake.parallel import run_concurrently
from wardlake.scratch import (
    CHECKPOINT_SETTING,
    snapshot_and_clean_up,
    get_checkpoint_root,
    snapshot,
)
from wardlake.session import overriding, with_default_settings


def get_snapshot_dir(stored_snapshot):
    return Path(urlparse(stored_snapshot.rows.inputFiles()[0]).path).parent


def test_snapshot_writes_to_checkpoint_root_and_records_metrics(spark):
    stored_snapshot = snapshot(spark.range(5), total=F.sum("id"))
    assert (stored_snapshot.count, stored_snapshot.metrics) == (5, {"total": 10})
    assert get_snapshot_dir(stored_snapshot).parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_snapshot_and_clean_up_deletes_intermediate_snapshots(spark):
    def compute():
        (intermediate_snapshot,) = run_concurrently(
            spark, lambda: snapshot(spark.range(5))
        )
        intermediate_dirs.append(get_snapshot_dir(intermediate_snapshot))
        return intermediate_snapshot.rows.filter("id > 2")

    intermediate_dirs = []
    assert snapshot_and_clean_up(spark, compute).rows.count() == 2
    assert not intermediate_dirs[0].exists()


def test_advance_deletes_previous_snapshot(spark):
    first_snapshot = snapshot(spark.range(5))
    first_dir = get_snapshot_dir(first_snapshot)
    second_snapshot = first_snapshot.advance(first_snapshot.rows.filter("id > 2"))
    assert not first_dir.exists()
    assert second_snapshot.rows.count() == 2


def test_cluster_requires_checkpoint_directory():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(session)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_default_settings_apply_temporarily_to_unset_keys_only(spark):
    session = spark.newSession()
    session.conf.set("chosen", "by the session")
    with with_default_settings(session, {"chosen": "by the job", "open": "by the job"}):
        assert session.conf.get("chosen") == "by the session"
        assert session.conf.get("open") == "by the job"
    assert session.conf.get("open", None) is None


def test_overridden_settings_are_restored_after_exception(spark):
    session = spark.newSession()
    session.conf.set("chosen", "by the session")
    with pytest.raises(KeyError, match="by the job"), overriding(
        session, {"chosen": "by the job"}
    ):
        raise KeyError(session.conf.get("chosen"))
    assert session.conf.get("chosen") == "by the session"
