from pathlib import Path

import pytest

from coursemart.clean.build import build_clean
from coursemart.sources.files import temporary_folder
from coursemart.sources.warehouse import Warehouse
from tests.samples import VALID_TABLES, extend_valid_tables
from tests.support import create_raw_dfs, collect_sorted_tuples


def test_failed_release_publishes_nothing(spark, warehouse):
    warehouse.replace("layer", "a", spark.range(1), "")
    with pytest.raises(KeyboardInterrupt), warehouse.release("layer") as release:
        release.replace("a", spark.range(5), "")
        release.replace("b", spark.range(5), "")
        raise KeyboardInterrupt
    assert {name: df.count() for name, df in warehouse.tables("layer").items()} == {
        "a": 1
    }
    assert len(warehouse.unused_folders("layer")) == 2


def test_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.replace("layer", "a", spark.range(1), "")
    snapshot = warehouse.tables("layer")
    warehouse.replace("layer", "a", spark.range(2), "")
    assert (snapshot["a"].count(), warehouse.tables("layer")["a"].count()) == (1, 2)


def test_append_adds_rows_and_leaves_other_tables_unchanged(spark, warehouse):
    warehouse.replace("layer", "other", spark.range(1), "")
    for start in (0, 1):
        with warehouse.release("layer") as release:
            release.append("a", spark.range(start, start + 1), "")
    assert {
        name: collect_sorted_tuples(df)
        for name, df in warehouse.tables("layer").items()
    } == {
        "other": [(0,)],
        "a": [(0,), (1,)],
    }


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release("layer") as stale_release:
        stale_release.replace("a", spark.range(5), "")
        warehouse.replace("layer", "a", spark.range(1), "")
    assert warehouse.tables("layer")["a"].count() == 1


def test_catalog_reflects_latest_release_and_includes_comments(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="campus")
    build_clean(warehouse, create_raw_dfs(spark, VALID_TABLES), ["courses"])
    assert spark.table("campus_clean.courses").count() == 2
    build_clean(
        warehouse,
        create_raw_dfs(spark, extend_valid_tables(courses=["GEO,2025B,90"])),
        ["courses"],
    )
    assert spark.table("campus_clean.courses").count() == 3
    assert spark.catalog.getTable("campus_clean.courses").description
    assert all(
        column.description
        for column in spark.catalog.listColumns("campus_clean.courses")
    )


def test_catalog_prefix_is_persisted_and_cannot_change(spark, tmp_path):
    Warehouse(spark, str(tmp_path), catalog_prefix="named").replace(
        "layer", "a", spark.range(1), ""
    )
    Warehouse.open(spark, str(tmp_path)).replace("layer", "a", spark.range(2), "")
    assert spark.table("named_layer.a").count() == 2
    with pytest.raises(ValueError, match="as named"):
        Warehouse(spark, str(tmp_path), catalog_prefix="other")


def test_latest_release_is_found_after_pointer_folder_rollover(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("coursemart.sources.warehouse._POINTERS_PER_FOLDER", 2)
    for label in "abcde":
        with warehouse.release("layer", label):
            pass
        assert warehouse.state("layer").label == label


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(str(folder))
        assert folder.exists()
    assert not folder.exists()
    assert Path(spark.conf.get("spark.checkpoint.dir")).exists()
