"""Tests that skew-resistant helpers match standard joins and window functions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows, get_physical_plan
from tripyard.scaling import lookup as lookup_module
from tripyard.scaling import windows
from tripyard.scaling.lookup import Lookup
from tripyard.scaling.percentiles import describe


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which half of the rows have key 0.

    Partition coalescing is disabled so that the work stays split across tasks.
    """
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id % 40) AS key", "id", "id % 7 AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_over_broadcast_limit_matches_standard_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(lookup_module, "BROADCAST_LIMIT_BYTES", 100)
    lookup_df = make_df(
        spark,
        [(0, "hot"), (0, "twice"), (3, "cold"), (99, "unused")],
        "key long, x string",
    )
    joined_df = Lookup(lookup_df, ["key"]).join(skewed, how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = Lookup(spark.range(40).toDF("key"), ["key"]).join(skewed)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 6000 / 3


def test_small_lookup_is_broadcast(spark, skewed):
    plan = get_physical_plan(Lookup(spark.range(40).toDF("key"), ["key"]).join(skewed))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_group_aggregates(skewed):
    actual_df = windows.with_group_aggregates(
        skewed, ["key"], "id", s=(F.sum, "v"), m=(F.min, "id")
    )
    key_window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {"s": F.sum("v").over(key_window), "m": F.min("id").over(key_window)}
    )
    assert_same_rows(actual_df, expected_df)


def test_running_sums(skewed):
    actual_df = windows.with_running_sum(
        skewed, ["key"], "id", F.expr("id div 500"), F.col("v"), "s"
    )
    expected_df = skewed.withColumn(
        "s", F.sum("v").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual_df, expected_df)


def test_global_row_numbers(skewed):
    actual = collect_sorted_rows(windows.with_position(skewed, [F.desc("key"), "id"]))
    sorted_rows = sorted(collect_sorted_rows(skewed), key=lambda row: (-row[0], row[1]))
    assert actual == [
        (position, *row) for position, row in enumerate(sorted_rows, start=1)
    ]


def test_running_aggregates_in_both_directions(skewed):
    value_and_id = F.struct("v", "id")
    window = Window.orderBy("key", "id")
    actual_df = windows.with_running_aggregates(
        skewed,
        ["key", "id"],
        total=windows.RunningAggregate(sum, F.col("v")),
        most=windows.RunningAggregate(max, value_and_id),
        least=windows.RunningAggregate(min, value_and_id, after=True),
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum("v").over(preceding_window)),
        F.max(value_and_id).over(preceding_window),
        F.min(value_and_id).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_percentiles_are_exact(spark, method):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "two": [-3.0, 1e9],
        "ties": [0.0] * 50 + [1.0] * 50,
        "narrow": [5 + rng.random() * 1e-4 for _ in range(500)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(501)],
    }
    df = make_df(
        spark, [(g, v) for g in groups for v in groups[g]], "g string, v double"
    )
    percentiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            describe(df, ["g"], "v", percentiles, method == "linear")
        )
    }
    assert actual == {
        name: pytest.approx(
            (
                len(v),
                np.mean(v),
                max(v),
                *np.quantile(v, list(percentiles.values()), method=method),
            ),
            rel=1e-12,
        )
        for name, v in groups.items()
    }
