"""Trip flows between cells and regions. Most operators read the similar-trips mart, not trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.geohash import (
    pack_cell_id,
    decode_geohash,
    neighbourhood_cell_ids,
    column_count,
    row_count,
)
from tripyard.operators.staging import ENDS, with_cell_positions


def get_top_destinations(groups: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` destinations per origin cell and time bucket, with their trip shares."""
    partition_cols = ["origin_grid", "time_bucket"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("trip_count"), "destination_grid"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A window partition has one row per destination cell, so its size is bounded by the grid
    # rather than by the number of trips.
    ranked = groups.select(
        *partition_cols,
        F.row_number().over(rank_window).alias("position"),
        "destination_grid",
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(total_window)).alias(
            "trip_share"
        ),
    )
    return ranked.where(F.col("position") <= k)


def compute_cell_balance(groups: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net inflow per cell and time bucket."""
    endpoint_counts = groups.selectExpr(
        "time_bucket",
        """stack(2,
            origin_grid, trip_count, 0L, if(origin_grid = destination_grid, trip_count, 0L),
            destination_grid, 0L, trip_count, 0L
        ) AS (grid, departures, arrivals, internal_trips)""",
    )
    totals = endpoint_counts.groupBy("grid", "time_bucket").agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("departures", "arrivals", "internal_trips")
        )
    )
    return totals.withColumn("net_inflow", F.expr("arrivals - departures"))


def find_commutes(groups: DataFrame) -> DataFrame:
    """Find cell pairs with morning outbound trips and afternoon or evening return trips."""
    legs = groups.where("time_bucket != 'night'").selectExpr(
        "time_bucket = 'morning' AS is_outbound",
        "if(is_outbound, origin_grid, destination_grid) AS home_grid",
        "if(is_outbound, destination_grid, origin_grid) AS work_grid",
        "if(origin_grid = destination_grid, 0, trip_count) AS trip_count",
    )
    pair_counts = legs.groupBy("home_grid", "work_grid").agg(
        F.expr("sum(if(is_outbound, trip_count, 0)) AS outbound_count"),
        F.expr("sum(if(is_outbound, 0, trip_count)) AS return_count"),
    )
    return pair_counts.where("outbound_count > 0 AND return_count > 0").withColumn(
        "return_ratio", F.try_divide("return_count", "outbound_count")
    )


def get_cell_regions(staged: DataFrame) -> DataFrame:
    """Return each origin cell's most frequent ``region``, its trip count and the cell's total."""
    counts = staged.groupBy("origin_grid", "region").count()
    return counts.groupBy("origin_grid").agg(
        F.expr("min(struct(-count, region)).region AS region"),
        F.max("count").alias("region_trips"),
        F.sum("count").alias("cell_trips"),
    )


def count_region_flows(staged: DataFrame) -> DataFrame:
    """Count trips between regions.

    A destination cell is assigned the most frequent region among the trips departing from it.
    """
    region_lookup = get_cell_regions(staged).selectExpr(
        "origin_grid AS destination_grid", "region AS destination_region"
    )
    arrivals = staged.groupBy(
        F.col("region").alias("origin_region"), "destination_grid"
    ).count()
    return (
        arrivals.join(region_lookup, "destination_grid", "left")
        .groupBy("origin_region", "destination_region")
        .agg(F.sum("count").alias("trip_count"))
    )


def with_nearby_counts(groups: DataFrame) -> DataFrame:
    """Add ``nearby_count``, the number of trips starting and ending in or next to a group's cells.

    Counts are exploded over the destination's 3x3 neighbourhood and then summed over the origin's,
    which shuffles 18 rows per group instead of 81.
    """
    with_cell_ids = groups.withColumns(
        {e: pack_cell_id(*decode_geohash(f"{e}_grid")) for e in ENDS}
    )
    neighbourhood_counts = (
        with_cell_ids.withColumn(
            "destination", F.explode(neighbourhood_cell_ids("destination"))
        )
        .groupBy("origin", "destination", "time_bucket")
        .agg(F.sum("trip_count").alias("nearby_count"))
    )
    return (
        with_cell_ids.withColumn("origin", F.explode(neighbourhood_cell_ids("origin")))
        .join(neighbourhood_counts, ["origin", "destination", "time_bucket"])
        .groupBy(*groups.columns)
        .agg(F.sum("nearby_count").alias("nearby_count"))
    )


def summarize_groups_by_precision(
    staged: DataFrame, lengths: Sequence[int] = range(3, 8)
) -> DataFrame:
    """Compute group count, singleton count and max group size by geohash length and time bucket."""
    max_length = max(lengths)
    with_positions = with_cell_positions(staged, length=max_length)

    def build_cell_id_sql(endpoint: str, length: int) -> str:
        x = f"{endpoint}_x div {column_count(max_length) // column_count(length)}"
        y = f"{endpoint}_y div {row_count(max_length) // row_count(length)}"
        return f"{y} * {column_count(length)} + {x}"

    stack_args = ", ".join(
        f"{n}, {build_cell_id_sql('origin', n)}, {build_cell_id_sql('destination', n)}"
        for n in lengths
    )
    cells = with_positions.selectExpr(
        "time_bucket",
        f"stack({len(lengths)}, {stack_args}) AS (cell_length, origin, destination)",
    )
    return (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("cell_length", "time_bucket")
        .agg(
            F.count("*").alias("group_count"),
            F.expr("count_if(count = 1) AS single_count"),
            F.max("count").alias("largest_group"),
        )
    )
