"""Skew-resistant window calculations that avoid shuffling a whole group into one task.

Each runs in two phases: rows are processed in slices of their group, then one partial aggregate per
slice is combined across slices. Slice IDs are never null: Spark would push a null filter into only
one of the two plan branches, which would prevent them from reusing the same upstream stages.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripyard.sources.scratch import materialize

_SLICES_PER_GROUP = 1024


class RunningAggregate(NamedTuple):
    """A ``sum``, ``min`` or ``max`` over all preceding rows, or all following rows if ``after``.

    The argument must be an integer or a struct of integers.
    """

    function: Callable
    argument: Column
    after: bool = False


# Maps each Python built-in to its Spark aggregate and a function that merges two partial results.
_SPARK_AGGREGATES = {
    sum: (F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)),
    min: (F.min, F.least),
    max: (F.max, F.greatest),
}


def with_group_aggregates(
    df: DataFrame,
    group: Sequence[str],
    spread_by: Column | str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row, each specified as ``name=(function, argument)``.

    The function must be able to merge its partial results, like ``sum``, ``min`` and ``max``.
    Groups are salted across tasks with a hash of ``spread_by``. Group keys must not be null.
    """
    sliced = df.withColumn(
        "_slice", F.hash(spread_by).bitwiseAND(_SLICES_PER_GROUP - 1)
    )
    partial_aggs = sliced.groupBy(*group, "_slice").agg(
        *(
            function(argument).alias(name)
            for name, (function, argument) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*group)
    group_aggs = partial_aggs.withColumns(
        {
            name: function(name).over(group_window)
            for name, (function, _) in aggregates.items()
        }
    )
    return sliced.join(group_aggs, [*group, "_slice"]).drop("_slice")


def with_running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    slice_by: Column,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    ``slice_by`` must be non-decreasing in ``order``; it controls how many rows share a task.
    """
    sliced = df.withColumn("_slice", F.zeroifnull(slice_by))
    offset_window = Window.partitionBy(*group).orderBy("_slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*group, "_slice")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *group,
            "_slice",
            F.zeroifnull(F.sum("_total").over(offset_window)).alias("_offset"),
        )
    )
    running_window = Window.partitionBy(*group, "_slice").orderBy(order)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.withColumn(name, F.sum(amount).over(running_window))
        .join(offsets, [*group, "_slice"])
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_slice", "_offset")
    )


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Prepend a ``position`` column with the global, 1-based row number in ``order``."""
    partitioned = _range_partition(df, order)
    offset = _compute_partition_offsets(
        partitioned, {"rows": RunningAggregate(sum, F.lit(1))}
    )["rows"]
    position = F.zeroifnull(offset) + F.col("_index") + 1
    return partitioned.select(position.alias("position"), *df.columns)


def with_running_aggregates(
    df: DataFrame, order: Sequence[Column | str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the whole table in ``order``, excluding the current row."""
    partitioned = _range_partition(df, order)
    offsets = _compute_partition_offsets(partitioned, aggregates)
    columns = {}
    for name, (function, argument, after) in aggregates.items():
        aggregate, combine = _SPARK_AGGREGATES[function]
        window = Window.partitionBy("_range").orderBy(
            F.desc("_index") if after else "_index"
        )
        local_agg = aggregate(argument).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        columns[name] = combine(local_agg, offsets[name])
    return partitioned.withColumns(columns).drop("_range", "_index")


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort by ``order``, adding a 0-based row index within each partition.

    Spark picks the boundaries by sampling, so the result is materialized to keep reads consistent.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index_in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return materialize(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), "_index": index_in_partition}
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    """Compute each aggregate over the partitions preceding (or following) a row's partition.

    Collects one summary row per partition to the driver and embeds the offsets as an array literal.
    """
    summaries = partitioned.groupBy("_range").agg(
        *(
            _SPARK_AGGREGATES[a.function][0](a.argument).alias(name)
            for name, a in aggregates.items()
        )
    )
    by_partition = {row["_range"]: row for row in summaries.collect()}
    partition_ids = range(max(by_partition, default=0) + 1)
    columns = {}
    for name, (function, _, after) in aggregates.items():
        offsets, acc = [None] * len(partition_ids), None
        for index in reversed(partition_ids) if after else partition_ids:
            offsets[index] = acc.asDict() if isinstance(acc, Row) else acc
            if (
                index in by_partition
                and (partial_agg := by_partition[index][name]) is not None
            ):
                acc = partial_agg if acc is None else function((acc, partial_agg))
        array_type = ArrayType(summaries.schema[name].dataType)
        columns[name] = F.get(
            F.from_json(F.lit(json.dumps(offsets)), array_type), "_range"
        )
    return columns
