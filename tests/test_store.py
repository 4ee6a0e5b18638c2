"""Tests for atomic table commits and for the location and cleanup of shared scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import make_df, collect_sorted_rows
from tripyard import schemas
from tripyard.scaling.lookup import Lookup
from tripyard.sources import scratch
from tripyard.sources import store as store_module
from tripyard.sources.store import ConcurrentChangeError, Store, Table

TABLE_SCHEMA = schemas.schema(id=schemas.LONG, kind=schemas.STRING)
PLAIN = Table("plain", TABLE_SCHEMA)
PARTITIONED_TABLE = Table("by_kind", TABLE_SCHEMA, partition_by="kind")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


def test_writes_are_isolated_until_commit(spark, store):
    df = make_df(spark, [(1, "a")], TABLE_SCHEMA)
    with store.change() as txn:
        txn.append(PLAIN, df)
        txn.append(PARTITIONED_TABLE, df)
        assert collect_sorted_rows(txn.read(PARTITIONED_TABLE)) == [(1, "a")]
        assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == []
    reopened_store = Store(spark, store.path)
    assert (
        collect_sorted_rows(reopened_store.read(PLAIN))
        == collect_sorted_rows(reopened_store.read(PARTITIONED_TABLE))
        == [(1, "a")]
    )


def test_failed_transaction_leaves_only_orphaned_folder(spark, store):
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.append(PLAIN, make_df(spark, [(1, "a")], TABLE_SCHEMA))
        raise InterruptedError
    assert store.version() == 0
    assert (
        store.read(PLAIN).columns == TABLE_SCHEMA.names and store.read(PLAIN).isEmpty()
    )
    assert len(store.unused_folders()) == 1


def test_failed_write_aborts_entire_transaction(spark, store):
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('made-up failure')) AS kind"
    )
    with pytest.raises(Exception, match="made-up failure"), store.change() as txn:
        txn.append(PLAIN, make_df(spark, [(1, "a")], TABLE_SCHEMA))
        txn.append(PARTITIONED_TABLE, failing_df)
    assert store.version() == 0


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change() as stale_txn:
        stale_txn.marks["owner"] = 1
        with Store(spark, store.path).change() as concurrent_txn:
            concurrent_txn.marks["owner"] = 2
    assert store.snapshot().marks == {"owner": 2}


def test_new_reader_finds_latest_version(spark, store):
    for version in range(1, 20):
        with store.change() as txn:
            txn.marks["n"] = version
        assert Store(spark, store.path).version() == version


def test_delete_rewrites_only_parts_with_matching_rows(spark, store):
    with store.change() as txn:
        part_a, part_b, _ = txn.append(
            PARTITIONED_TABLE, make_df(spark, enumerate("abbc"), TABLE_SCHEMA)
        ).result()
    before_delete_df = store.read(PARTITIONED_TABLE)
    with store.change() as txn:
        deleted_df = txn.delete(
            PARTITIONED_TABLE,
            Lookup(make_df(spark, [(1,), (3,), (9,)], "id long"), ["id"]),
        )
    assert collect_sorted_rows(deleted_df) == [(1, "b"), (3, "c")]
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == [(0, "a"), (2, "b")]
    unchanged_part, rewritten_part = store.snapshot().parts(PARTITIONED_TABLE)
    assert (
        unchanged_part == part_a
        and rewritten_part != part_b
        and rewritten_part.partition == "b"
    )
    assert before_delete_df.count() == 4
    assert [folder.rpartition("/")[2] for folder in store.unused_folders()] == [
        "kind=b",
        "kind=c",
    ]


def test_tombstones_hide_only_earlier_rows_and_are_removed_by_purge(spark, store):
    table = Table(
        "withdrawable", TABLE_SCHEMA, partition_by="kind", withdrawn_by=(("id",),)
    )
    with store.change() as txn:
        unchanged_part, _ = txn.append(
            table, make_df(spark, enumerate("abb"), TABLE_SCHEMA)
        ).result()
        txn.withdraw(table, make_df(spark, [(1,), (2,)], "id long"))
        txn.append(table, make_df(spark, [(2, "again")], TABLE_SCHEMA))
    assert collect_sorted_rows(store.read(table)) == [(0, "a"), (2, "again")]
    with store.change() as txn:
        txn.purge(table)
    assert collect_sorted_rows(store.read(table)) == [(0, "a"), (2, "again")]
    assert list(store.snapshot().manifest()["tables"]) == [table.name]
    assert unchanged_part in store.snapshot().parts(table)


def test_compaction_merges_parts_and_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_LEVEL", 2)
    for row_id in range(5):
        with store.change() as txn:
            txn.append(PLAIN, make_df(spark, [(row_id, "a")], TABLE_SCHEMA))
            txn.consolidate(PLAIN)
    assert [part.level for part in store.snapshot().parts(PLAIN)] == [2, 0]
    assert collect_sorted_rows(store.read(PLAIN)) == [
        (row_id, "a") for row_id in range(5)
    ]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
