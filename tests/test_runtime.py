"""Test DataFrame materialization, scratch directories and scoped session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from billweave import filesystem, runtime
from billweave.schemas import COUNT, TEXT, table_schema
from tests.builders import list_data_files, collect_sorted_rows

PAIRS = table_schema({"key": TEXT, "value": COUNT})


def pairs(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs(key, value)")


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with runtime.session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with runtime.session_settings(
            spark, {runtime.CHECKPOINT_SETTING: str(tmp_path)}
        ):
            assert runtime.materialize(spark.range(3)).count() == 3
    assert list_data_files(tmp_path)


def test_materialize_skips_already_materialized_dataframe(spark):
    materialized_df = runtime.materialize(spark.range(3))
    assert runtime.materialize(materialized_df) is materialized_df
    derived_df = runtime.materialize(materialized_df.filter("id > 0"))
    assert collect_sorted_rows(derived_df) == [(1,), (2,)]
    assert set(derived_df.inputFiles()).isdisjoint(materialized_df.inputFiles())


def test_scratch_scope_removes_only_its_own_dirs(spark, tmp_path):
    outer_dir = runtime.scratch_folder(spark, "outside")
    with runtime.scratch_scope(spark):
        scoped_dir = runtime.scratch_folder(spark, "inside")
    filesystem.remove_early(spark, str(tmp_path))
    assert not filesystem.exists(spark, scoped_dir)
    assert filesystem.exists(spark, outer_dir) and tmp_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_settings_are_restored_after_an_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    original_conf = {key: spark.conf.get(key) for key in overrides}
    with pytest.raises(ZeroDivisionError), runtime.session_settings(spark, overrides):
        raise ZeroDivisionError
    assert {key: spark.conf.get(key) for key in overrides} == original_conf
