"""Trip distance statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.points import great_circle_km, is_plausible_position
from tripyard.scaling.percentiles import describe


def has_plausible_ends() -> Column:
    """Return whether a trip's origin and destination both have plausible coordinates."""
    is_origin_plausible = is_plausible_position("origin_lon", "origin_lat")
    return is_origin_plausible & is_plausible_position(
        "destination_lon", "destination_lat"
    )


def length_km() -> Column:
    """Return the great-circle distance from a trip's origin to its destination."""
    return great_circle_km(
        "origin_lon", "origin_lat", "destination_lon", "destination_lat"
    )


def compute_length_statistics(staged: DataFrame) -> DataFrame:
    """Compute the exact mean, median, p95 and maximum trip length by region and time bucket."""
    group_cols = ["region", "time_bucket"]
    percentiles = {"median_km": 0.5, "p95_km": 0.95}
    trips = staged.where(has_plausible_ends()).select(
        "id", *group_cols, length_km().alias("km")
    )
    length_stats = describe(trips, group_cols, "km", percentiles)
    return length_stats.selectExpr(
        *group_cols,
        "count AS trip_count",
        "mean AS mean_km",
        *percentiles,
        "max AS max_km"
    )


def estimate_length_quantiles(
    trips: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 trip length per datasource in a single pass."""
    quantiles = F.percentile_approx(
        length_km(), [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    by_datasource = trips.where(has_plausible_ends()).groupBy("datasource")
    return by_datasource.agg(
        F.count("*").alias("trip_count"), quantiles.alias("km")
    ).selectExpr(
        "datasource",
        "trip_count",
        "km[0] AS p50_km",
        "km[1] AS p90_km",
        "km[2] AS p99_km",
    )
