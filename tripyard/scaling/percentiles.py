"""Exact order statistics for groups of any size.

Spark's ``percentile`` keeps all values of a group in the memory of one task. This module uses two
passes instead: the first builds a histogram to find the bins containing the target ranks, and the
second ranks only the values in those bins.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.scaling.lookup import Lookup
from tripyard.scaling.windows import with_running_sum
from tripyard.sources.scratch import materialize

_SLICES_PER_BIN = 1 << 14


def describe(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    interpolate: bool = True,
    resolution: int = 64,
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and one column per named percentile for each group.

    Percentile ``p`` lies at position ``p * (count - 1)`` of the sorted values. Fractional positions
    use linear interpolation, or the lower value if ``interpolate`` is false. Keys and values must
    not be null. ``resolution``, the number of bins per factor of e, affects only performance.
    """
    binned = df.withColumn("_value", F.col(value_col)).withColumn(
        "_bin", _log_bucket(resolution)
    )
    positions = {
        name: f"({fraction}D * (count - 1))" for name, fraction in percentiles.items()
    }
    ranks = [
        f"{func}{position}"
        for position in positions.values()
        for func in ("floor", "ceil")
    ]

    target_bins = materialize(
        _build_histogram(binned, group).where(" OR ".join(map(_contains_rank, ranks)))
    )
    bin_lookup = Lookup(target_bins.drop("_size"), [*group, "_bin"])
    candidates = (
        bin_lookup.join(binned, "left_semi")
        .groupBy(*group, "_bin", "_value")
        .agg(F.count("*").alias("_size"))
    )
    ranked = with_running_sum(
        candidates,
        group=[*group, "_bin"],
        order="_value",
        slice_by=_log_bucket(resolution * _SLICES_PER_BIN),
        amount=F.col("_size"),
        name="_through",
    )
    ranked = bin_lookup.join(ranked).withColumn(
        "_below", F.expr("_below + _through - _size")
    )

    def build_percentile_expr(position: str) -> Column:
        low = f"max(if({_contains_rank(f'floor{position}')}, _value, NULL))"
        high = f"max(if({_contains_rank(f'ceil{position}')}, _value, NULL))"
        interpolated = f"{low} + ({position} - floor{position}) * ({high} - {low})"
        return F.expr(interpolated if interpolate else low)

    return ranked.groupBy(*group, "count", "mean", "max").agg(
        *(
            build_percentile_expr(position).alias(name)
            for name, position in positions.items()
        )
    )


def _log_bucket(resolution: int) -> Column:
    return F.zeroifnull(
        F.expr(f"floor(signum(_value) * log1p(abs(_value)) * {resolution})")
    )


def _contains_rank(rank: str) -> str:
    """Return a SQL predicate testing whether ``rank`` is in ``[_below, _below + _size)``."""
    return f"(_below <= {rank} AND {rank} < _below + _size)"


def _build_histogram(binned: DataFrame, group: Sequence[str]) -> DataFrame:
    bins = binned.groupBy(*group, "_bin").agg(
        F.count("*").alias("_size"),
        F.sum("_value").alias("_sum"),
        F.max("_value").alias("_max"),
    )
    group_window = Window.partitionBy(*group)
    return bins.select(
        *group,
        "_bin",
        "_size",
        (F.sum("_size").over(group_window.orderBy("_bin")) - F.col("_size")).alias(
            "_below"
        ),
        F.sum("_size").over(group_window).alias("count"),
        (F.sum("_sum").over(group_window) / F.sum("_size").over(group_window)).alias(
            "mean"
        ),
        F.max("_max").over(group_window).alias("max"),
    )
