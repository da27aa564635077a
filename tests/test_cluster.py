"""Tests for shared directories, temporary config overrides and concurrent jobs."""

from types import SimpleNamespace

import pytest

from txnrisk.cluster import run_concurrently, setting, get_shared_dir
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.scratch import stored, working_tables


def test_overlapping_overrides_restore_config_only_after_last_exit(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_override = setting(spark, key, "7")
    second_override = setting(spark, key, "7")
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None


def test_working_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with working_tables(spark) as materialize:
        working_df = materialize(spark.range(5))
        result_df = stored(working_df.filter("id > 1"))
    path = working_df.inputFiles()[0]
    assert result_df.count() == 3 and not HadoopFileSystem(spark, path).exists(path)


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_concurrent_jobs_return_results_and_propagate_exceptions(spark):
    assert run_concurrently(spark, lambda size: spark.range(size).count(), [3, 5]) == {
        3: 3,
        5: 5,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
