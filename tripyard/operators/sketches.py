"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.marts import GROUP_KEY

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Gives the frequent-items sketch 32,768 slots, so it overestimates by at most 3.5 N / 32,768.
_TRACKED_GROUPS = 24_000
_GROUP_ERROR = 3.5 / 32_768
SKETCHES_PER_MERGE = 512


def summarize_routes(staged: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of routes per region and week."""
    route = F.concat("origin_grid", "destination_grid")
    return staged.groupBy("region", "week_start", *extra_keys).agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg(route, _REGISTER_BITS).alias("routes"),
    )


def merge_route_summaries(summaries: DataFrame) -> DataFrame:
    """Merge trip counts and route sketches by region and week."""
    return summaries.groupBy("region", "week_start").agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_union_agg("routes").alias("routes"),
    )


def estimate_distinct_routes(summaries: DataFrame) -> DataFrame:
    """Estimate distinct routes per region and week. A null ``week_start`` means all weeks."""
    with_rollup = summaries.withColumn(
        "week_start", F.expr("explode(array(week_start, NULL))")
    )
    return merge_route_summaries(with_rollup).select(
        "region",
        "week_start",
        "trip_count",
        F.hll_sketch_estimate("routes").alias("route_count"),
    )


def find_heavy_hitters(staged: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the groups of similar trips that account for at least ``min_share`` of all N trips.

    Only sketches are shuffled. ``estimated_trips`` never underestimates, so there are no false
    negatives, and it overestimates by at most 0.00011 N regardless of row order.
    """
    if min_share < 2 * _GROUP_ERROR:
        raise ValueError(f"shares below {2 * _GROUP_ERROR:.5f} need the exact mart")
    max_groups = int(1 / (min_share - _GROUP_ERROR)) + 1
    group_expr = f"concat_ws(' ', {', '.join(GROUP_KEY)})"
    with_merge_key = staged.withColumn(
        "bundle", F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}")
    )
    partial_sketches = with_merge_key.groupBy("bundle").agg(
        F.expr(f"approx_top_k_accumulate({group_expr}, {_TRACKED_GROUPS}) AS sketch"),
        F.count("*").alias("trips"),
    )
    # Group by a constant key, not globally: Spark cannot combine sketches in a task with no rows.
    merged_sketch = partial_sketches.groupBy(F.col("trips") > 0).agg(
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_GROUPS}) AS sketch"),
        F.sum("trips").alias("trips"),
    )
    return (
        merged_sketch.selectExpr(
            "trips", f"inline(approx_top_k_estimate(sketch, {max_groups}))"
        )
        .where(F.col("count") / F.col("trips") >= min_share)
        .selectExpr(
            *(
                f"split_part(item, ' ', {n}) AS {name}"
                for n, name in enumerate(GROUP_KEY, 1)
            ),
            "count AS estimated_trips",
        )
    )
