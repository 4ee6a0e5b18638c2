"""Test shard assignment and the balance and stability of the slot lookup table."""

import re
from collections import Counter

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.texts import make_documents_df, with_conflicting_columns
from tripyard.llm import queries, sharding
from tripyard.llm.sharding import assign_shards, build_slot_table, write_shards


def test_slots_are_assigned_round_robin_in_preference_order():
    preferences = {
        shard: list(sharding._slot_permutation(shard, 31)) for shard in (2, 5, 9)
    }
    assert all(sorted(slots) == list(range(31)) for slots in preferences.values())
    expected = [None] * 31
    for step in range(31):
        shard = (2, 5, 9)[step % 3]
        expected[[slot for slot in preferences[shard] if expected[slot] is None][0]] = (
            shard
        )
    assert build_slot_table([9, 2, 5], 31) == expected


def test_shards_differ_by_at_most_one_slot():
    assert set(Counter(build_slot_table(512)).values()) == {128, 129}


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = build_slot_table(100)
    after = build_slot_table(set(range(100)) - {37})
    assert sum(old not in (new, 37) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (0, 7), (8, 7), (1, 1), (4, 2**31 - 1)]
)
def test_rejects_invalid_sizes(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(shards, size)


def test_shard_assignment_depends_only_on_key(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "x" * 10**6),
        (2, "b"),
        (2, "b"),
        (-7, "c"),
    ]
    documents = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "slot", "shard"
    )
    sharded_df = assign_shards(documents, 5, table_size=101)
    slot_table = build_slot_table(5, 101)
    assert sorted(sharded_df.columns) == sorted(documents.columns)
    actual = collect_sorted_rows(sharded_df, "xxhash64(doc_id)", "slot", "shard")
    assert len(actual) == len(rows)
    assert all(
        (slot, shard) == (key_hash % 101, slot_table[key_hash % 101])
        for key_hash, slot, shard in actual
    )
    assert assign_shards(make_documents_df(spark, []), 5).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(spark.range(300), 3, key="id", table_size=307)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted_rows(sharded_df, "id", "shard")


def test_query_uses_broadcast_join_without_python_or_shuffle(spark, data_dir):
    result = queries.sharded_documents(spark, data_dir("0.001"))
    plan = get_physical_plan(result, "simple")
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|RDD|partitioning", plan
    )
    assert result.where("shard BETWEEN 0 AND 511").count() == 200
