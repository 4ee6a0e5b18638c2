"""Find pick-up hubs by running k-means on the trip origins of every region at once.

Each region is aggregated to a weighted grid of bounded size, on which one task fits the initial
centres. Joins and aggregations then check them against all origins and refine them if needed.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.models import kmeans
from tripyard.scaling.lookup import Lookup
from tripyard.scaling.percentiles import describe
from tripyard.sources.scratch import materialize
from tripyard.workers import ship_library

# Origins farther than this from their region's median, on either axis, are outliers.
OUTLIER_DEGREES = 1
# A centre has converged once it is within this distance of the mean of its assigned origins.
CONVERGENCE_DEGREES = 0.004

# Initial centres are fitted to grid cell means. A region has at most 801 x 801 cells.
_GRID_DEGREES = 0.0025

_AXES = ("lon", "lat")


def find_hubs(trips: DataFrame, k: int = 5) -> DataFrame:
    """Return ``k`` hubs per region, or one per distinct origin if fewer, numbered west to east."""
    origins = _get_inlier_origins(trips)
    centres = Lookup(materialize(_init_centres(origins, k)), ["region"])
    converged_hubs = []
    while True:
        regions = materialize(
            _evaluate_convergence(_assign_clusters(centres.join(origins), k), k)
        )
        converged = regions.where("is_settled")
        converged_hubs.append(
            converged.select("region", F.inline("hubs"), "region_trips")
        )
        centres = Lookup(
            regions.where("NOT is_settled").select("region", "centres"), ["region"]
        )
        if centres.is_empty():
            return reduce(DataFrame.union, converged_hubs)


def _get_inlier_origins(trips: DataFrame) -> DataFrame:
    """Return the ``id``, ``region``, ``lon`` and ``lat`` of trip origins, excluding outliers."""
    origins = trips.selectExpr("id", "region", "origin_lon AS lon", "origin_lat AS lat")
    unpivoted = origins.selectExpr(
        "id", "region", "stack(2, 0, double(lon), 1, double(lat)) AS (axis, degrees)"
    )
    axis_medians = describe(
        unpivoted,
        ["region", "axis"],
        "degrees",
        {"median": 0.5},
        interpolate=False,
        resolution=16_384,
    )
    region_medians = axis_medians.groupBy("region").agg(
        F.min_by("median", "axis").cast(schemas.LONGITUDE).alias("middle_lon"),
        F.max_by("median", "axis").cast(schemas.LATITUDE).alias("middle_lat"),
    )
    return (
        Lookup(materialize(region_medians), ["region"])
        .join(origins)
        .where(
            f"greatest(abs(lon - middle_lon), abs(lat - middle_lat)) <= {OUTLIER_DEGREES}"
        )
        .drop("middle_lon", "middle_lat")
    )


def _init_centres(origins: DataFrame, k: int) -> DataFrame:
    """Fit the initial ``centres`` for each region, sorted by longitude."""
    ship_library(origins.sparkSession)

    def fit_region(table: pa.Table) -> pa.Table:
        table = table.sort_by([(axis, "ascending") for axis in _AXES])
        points = np.column_stack([table[axis].to_numpy() for axis in _AXES])
        fitted = np.unique(
            kmeans.fit_centres(points, table["count"].to_numpy(), k), axis=0
        )
        centres = pa.StructArray.from_arrays(list(fitted.T), _AXES)
        centres = pa.ListArray.from_arrays([0, len(centres)], centres)
        return pa.table({"region": table["region"][:1], "centres": centres})

    cells = (F.floor(F.col(axis).cast("double") / _GRID_DEGREES) for axis in _AXES)
    means = ((F.sum(axis).cast("double") / F.count("*")).alias(axis) for axis in _AXES)
    grid = origins.groupBy("region", *cells).agg(*means, F.count("*").alias("count"))
    schema = "region string, centres array<struct<lon: double, lat: double>>"
    return (
        grid.select("region", *_AXES, "count")
        .groupBy("region")
        .applyInArrow(fit_region, schema)
    )


def _assign_clusters(origins: DataFrame, k: int) -> DataFrame:
    """Assign origins to the nearest centre; return non-empty clusters' size, exact mean and bounds."""

    def squared_distance(index: int) -> Column:
        dx, dy = (f"(double({axis}) - get(centres, {index}).{axis})" for axis in _AXES)
        return F.expr(f"{dx} * {dx} + {dy} * {dy}")

    def build_axis_aggregates(axis: str) -> list[Column]:
        return [
            F.expr(f"max(centres[hub_no - 1].{axis})").alias(f"hub_{axis}"),
            (F.sum(axis).cast("double") / F.count("*")).alias(f"mean_{axis}"),
            F.min(axis).cast("double").alias(f"min_{axis}"),
            F.max(axis).cast("double").alias(f"max_{axis}"),
        ]

    return (
        origins.withColumn("squares", F.array(*map(squared_distance, range(k))))
        .withColumn(
            "hub_no", F.expr("int(array_position(squares, array_min(squares)))")
        )
        .groupBy("region", "hub_no")
        .agg(
            F.count("*").alias("trip_count"),
            F.max(F.size("centres")).alias("centre_count"),
            *build_axis_aggregates("lon"),
            *build_axis_aggregates("lat"),
        )
    )


def _evaluate_convergence(hubs: DataFrame, k: int) -> DataFrame:
    """Return each region's hubs, a convergence flag and the centres for the next iteration.

    The next centres are the cluster means. A region with too few hubs gets an extra centre at the
    farthest edge of its widest cluster, splitting it in two. Every such step reduces the inertia.
    """

    def make_point(lon: str, lat: str) -> Column:
        return F.expr(f"struct({lon} AS lon, {lat} AS lat)")

    def farthest_bound(axis: str) -> str:
        return f"if(2 * mean_{axis} <= min_{axis} + max_{axis}, max_{axis}, min_{axis})"

    width = F.expr("max_lon - min_lon")
    height = F.expr("max_lat - min_lat")
    extent = F.greatest(width, height)
    split_centre = F.when(
        width >= height, make_point(farthest_bound("lon"), "mean_lat")
    )
    split_centre = split_centre.otherwise(make_point("mean_lon", farthest_bound("lat")))
    regions = hubs.groupBy("region").agg(
        F.collect_list(F.struct("hub_no", "hub_lon", "hub_lat", "trip_count")).alias(
            "hubs"
        ),
        F.sum("trip_count").alias("region_trips"),
        F.expr("max(hypot(mean_lon - hub_lon, mean_lat - hub_lat))").alias("shift"),
        (F.count("*") < F.max("centre_count")).alias("has_empty"),
        ((F.count("*") < k) & (F.max(extent) > 0)).alias("is_short"),
        F.collect_list(make_point("mean_lon", "mean_lat")).alias("means"),
        F.max_by(split_centre, F.struct(extent, "hub_no")).alias("extra"),
    )
    return regions.selectExpr(
        "region",
        "hubs",
        "region_trips",
        f"shift <= {CONVERGENCE_DEGREES}D AND NOT has_empty AND NOT is_short AS is_settled",
        "sort_array(if(is_short, array_append(means, extra), means)) AS centres",
    )
