import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import Crash, collect_sorted_rows
from tillmart.schema import Table
from tillmart.sources.scratch import materialize, scratch_scope, get_shared_folder
from tillmart.sources.store import Store

LEFT, RIGHT = (
    Table(name, {"id": "bigint"}, key="id") for name in ("left_side", "right_side")
)


def ids(snapshot, table: Table) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(snapshot.read(table))]


def write_both_tables(store: Store, row_count: int) -> None:
    with store.transaction() as txn:
        for table in (LEFT, RIGHT):
            txn.replace(table, store.spark.range(row_count))


def local(uri: str) -> Path:
    return Path("/" + uri.removeprefix("file:").lstrip("/"))


def test_writes_are_isolated_until_commit(spark, store):
    write_both_tables(store, 1)
    old_snapshot = store.current()
    with store.transaction() as txn:
        txn.append(LEFT, spark.range(5, 6))
        txn.replace(RIGHT, spark.range(7, 8))
        assert (ids(txn, LEFT), ids(store.current(), LEFT)) == ([0, 5], [0])
    assert (ids(store.current(), LEFT), ids(store.current(), RIGHT)) == ([0, 5], [7])
    assert ids(old_snapshot, RIGHT) == ids(store.at(1), RIGHT) == [0]


def test_failed_transaction_rolls_back(spark, store):
    write_both_tables(store, 1)
    with pytest.raises(Crash), store.transaction() as txn:
        txn.replace(LEFT, spark.range(9))
        txn.marks["progress"] = 1
        raise Crash
    assert (store.versions(), store.current().marks, store.unused_folders()) == (
        [1],
        {},
        [],
    )
    assert ids(store.current(), LEFT) == [0]


def test_concurrent_write_fails_the_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace(LEFT, spark.range(9))
        write_both_tables(Store(spark, store.root), 2)
    assert ids(store.current(), LEFT) == [0, 1]


def test_rejects_null_in_required_column(spark, store):
    with pytest.raises(
        Exception, match="left_side.id must not be null"
    ), store.transaction() as txn:
        txn.replace(LEFT, spark.range(2).selectExpr("nullif(id, 1) AS id"))
    assert store.versions() == []


def test_table_creation_is_idempotent(store):
    store.create(LEFT)
    assert ids(store.current(), LEFT) == []
    write_both_tables(store, 1)
    store.create(LEFT, RIGHT)
    assert (store.versions(), ids(store.current(), LEFT)) == ([1, 2], [0])


@pytest.mark.parametrize("name", ["../elsewhere", "a b", "a;b", "_versions", ""])
def test_rejects_invalid_table_names(store, name):
    with pytest.raises(ValueError, match="plain name"):
        store.create(Table(name, LEFT.types))


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    write_both_tables(store, 2)
    copy = Store(
        spark, str(shutil.copytree(local(store.root), tmp_path / "a copy"))
    ).current()
    assert ids(copy, LEFT) == [0, 1]
    assert all("a copy" in folder for folder in copy.folders[LEFT.name])


def test_unused_folders_are_listed_but_not_removed(store):
    write_both_tables(store, 1)
    write_both_tables(store, 2)
    assert store.unused_folders(keep_versions=2) == []
    assert store.unused_folders() == sorted(sum(store.at(1).folders.values(), []))
    assert ids(store.at(1), LEFT) == [0]


def test_partitioned_save_overwrites_all_partitions(spark, store):
    for row_count in (3, 2):
        saved_df = store.save(
            "extract",
            spark.range(row_count).selectExpr("int(2020 + id) AS year", "id"),
            ("year",),
        )
    (folder,) = store.current().folders["extract"]
    assert sorted(path.name for path in local(folder).glob("year=*")) == [
        "year=2020",
        "year=2021",
    ]
    assert collect_sorted_rows(saved_df) == [(2020, 0), (2021, 1)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialized_results_stay_in_checkpoint_dir_until_scope_exit(spark):
    with scratch_scope(spark):
        data_file = local(materialize(spark.range(1)).inputFiles()[0])
        assert data_file.exists() and data_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not data_file.exists()
