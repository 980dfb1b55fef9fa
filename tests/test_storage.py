"""Tests for scratch storage, the commit log and the warehouse."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import make_text_df
from tests.comparison import assert_rows
from tillhouse import storage
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse, temporary_warehouse


def test_materialize_writes_to_configured_shared_folder(spark):
    (file,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.shared_folder(spark).removeprefix("file:") in file


def test_cleanup_removes_only_scoped_or_explicitly_dropped_tables(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_df = storage.materialize(spark.range(1))
    with storage.scratch_scope(spark):
        scoped_dirs = run_concurrently(
            spark, lambda n: get_data_dir(storage.materialize(spark.range(n))), [1, 2]
        )
    assert get_data_dir(unscoped_df).exists() and not any(
        path.exists() for path in scoped_dirs.values()
    )
    with pytest.raises(KeyError):
        storage.drop_materialized(spark.read.parquet(str(get_data_dir(unscoped_df))))
    storage.drop_materialized(unscoped_df)
    assert not get_data_dir(unscoped_df).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_commit_log_ignores_uncommitted_record(spark, tmp_path):
    commit_log = storage.CommitLog(spark, str(tmp_path))
    assert commit_log.latest() is None
    commit_log.append({"step": "first"})
    Path(tmp_path, "0000000001.json.draft").write_text('{"step": "cut off')
    assert storage.CommitLog(spark, str(tmp_path)).latest() == {"step": "first"}
    storage.CommitLog(spark, str(tmp_path)).append({"step": "second"})
    assert (len(commit_log), commit_log.latest()) == (2, {"step": "second"})


def test_replace_overwrites_table_and_registers_it_in_catalog(spark, warehouse):
    assert warehouse.replace({"staging.t": make_text_df(spark, "a", "b")}) == {
        "staging.t": 2
    }
    for _ in range(2):
        doubled_df = warehouse.table("staging.t").select(
            F.repeat("value", 2).alias("value")
        )
        warehouse.replace({"staging.t": doubled_df})
    assert_rows(
        spark.sql(f"SELECT * FROM {warehouse.name}_staging.t"), [("aaaa",), ("bbbb",)]
    )


def test_warehouse_supports_relative_path_with_special_characters(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "shop's 100% data"), "relative"
    )
    for value in ("a", "b"):
        warehouse.replace({"staging.t": make_text_df(spark, value)})
        assert_rows(warehouse.table("staging.t"), [(value,)])


def test_replace_is_atomic_when_one_write_fails(spark, warehouse):
    original_df = make_text_df(spark, "old")
    warehouse.replace({"marts.a": original_df, "marts.b": original_df}, origin=1)
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("string").alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            {"marts.a": make_text_df(spark, "new"), "marts.b": failing_df}, origin=2
        )
    for mart in ("marts.a", "marts.b"):
        assert_rows(warehouse.table(mart), [("old",)])
        assert warehouse.origin(mart) == 1


def test_stale_writer_does_not_overwrite_active_snapshot(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root, f"{warehouse.name}_other")
    other_writer.replace(
        {
            "marts.a": make_text_df(spark, "first"),
            "marts.b": make_text_df(spark, "kept"),
        }
    )
    snapshot_df = other_writer.pinned("marts.a")
    warehouse.replace({"marts.a": make_text_df(spark, "second")})
    assert_rows(snapshot_df, [("first",)])
    assert_rows(warehouse.table("marts.b"), [("kept",)])


def test_replace_invalidates_session_view(spark, warehouse):
    warehouse.replace({"staging.t": make_text_df(spark, "a")})
    warehouse.define_session_view("intermediate.v", warehouse.table("staging.t"))
    warehouse.replace({"staging.t": make_text_df(spark, "b")})
    assert warehouse.find("intermediate.v") is None


def test_views_track_schema_changes_and_persist_across_catalogs(spark, warehouse):
    warehouse.replace({"staging.t": make_text_df(spark, "a")})
    warehouse.define_view("staging.whole", "staging.t")
    warehouse.define_view("staging.renamed", "staging.t", {"value": "label"})
    warehouse.replace({"staging.t": make_text_df(spark, "b", name="drifted")})
    for instance in (
        warehouse,
        Warehouse(spark, warehouse.root, f"{warehouse.name}_elsewhere"),
    ):
        assert instance.table("staging.whole").first().asDict() == {"drifted": "b"}
        assert instance.find("staging.renamed") is None


def test_define_view_rejects_missing_column(spark, warehouse):
    warehouse.replace({"staging.t": make_text_df(spark, "a")})
    with pytest.raises(ValueError, match="no column other"):
        warehouse.define_view("staging.v", "staging.t", {"other": "label"})
    assert not warehouse.exists("staging.v")


def test_temporary_warehouse_cleans_up_catalog_entries(spark):
    with temporary_warehouse(spark) as warehouse:
        warehouse.replace({"marts.t": make_text_df(spark, "a")})
        warehouse.define_session_view("marts.v", warehouse.table("marts.t"))
        view_df = warehouse.table("marts.v")
    assert not spark.catalog.listDatabases(f"{warehouse.name}*")
    assert not spark.catalog.tableExists(warehouse.sql_name("marts.v"))
    assert_rows(view_df, [("a",)])
