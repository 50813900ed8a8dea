"""Test session configuration and shared storage for intermediate data."""

from unittest.mock import Mock

import pytest

from stratamart.session import (
    SHARED_FOLDER_SETTING,
    apply_join_settings,
    materialize,
    new_scratch_folder,
    run_concurrently,
)
from tests.support import inject_task_failure, settings


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = materialize(spark.range(0, 3, 1, 1), "example").inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in file_path


def test_cluster_without_shared_folder_raises():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_folder(cluster_session, "example")


def test_apply_join_settings_preserves_user_overrides(spark):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {skew_factor_key: 9}):
        assert apply_join_settings(spark).conf.get(skew_factor_key) == "9"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    assert run_concurrently(spark) == []
    with pytest.raises(Exception, match="stopped on purpose"):
        run_concurrently(
            spark, spark.range(5).count, inject_task_failure(spark.range(2)).count
        )
