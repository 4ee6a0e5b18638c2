"""Anomaly scoring for trips, relative to their region."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.geohash import decode_geohash, column_count, row_count
from tripyard.functions.points import great_circle_km
from tripyard.functions.times import utc_hour
from tripyard.operators.distances import has_plausible_ends, length_km
from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize

# Lower bound on each feature's standard deviation, so that a few similar trips in a region do not
# make all others outliers. Units are log km for distances and days for dates.
_MIN_SPREAD = {"origin": 0.4, "destination": 0.4, "length": 0.4, "day": 30.0}


def score_trips(staged: DataFrame) -> DataFrame:
    """Compute four component scores, a combined ``score`` and a ``main_reason`` for each trip.

    Scores are in standard deviations from the region's baseline; values up to about 3 are normal.

    * ``origin_score``, ``destination_score``: endpoint distance from the region's busiest cell.
    * ``length_score``: how much longer or shorter than usual the trip is.
    * ``time_score``: how rare its hour is, and how far its date is outside the region's history.
    """
    features = _with_measures(
        Lookup(materialize(_compute_region_centres(staged)), ["region"]).join(staged)
    )
    profiled = Lookup(materialize(_build_region_profiles(features)), ["region"]).join(
        features
    )

    hour_score = F.expr("sqrt(2 * ln((peak + 1) / (by_hour[hour] + 1)))")
    # Uniformly distributed dates all lie within two standard deviations of their mean.
    date_score = _clip_at_zero(F.abs(_z_score("day")) - 2)
    components = {
        "origin": _clip_at_zero(_z_score("origin")),
        "destination": _clip_at_zero(_z_score("destination")),
        "length": F.abs(_z_score("length")),
        "time": F.hypot(hour_score, date_score),
    }
    # Round to four decimals to hide floating-point noise from summation order in the profiles.
    scores = {
        f"{name}_score": F.rint(score * 1e4) / 1e4 for name, score in components.items()
    }
    reasons = (
        F.when(F.col(f"{name}_score") == F.greatest(*scores), name)
        for name in components
    )
    return profiled.withColumns(scores).select(
        "id",
        "region",
        reduce(F.hypot, scores).alias("score"),
        F.coalesce(*reasons).alias("main_reason"),
        *scores,
    )


def _compute_region_centres(staged: DataFrame) -> DataFrame:
    """Return the centre of each region's busiest origin cell, which is robust to outliers."""
    cells = staged.groupBy("region", "origin_grid").agg(
        F.count_if(has_plausible_ends()).alias("n")
    )
    busiest = cells.groupBy("region").agg(
        F.max(F.struct("n", "origin_grid")).alias("cell")
    )
    x, y = decode_geohash("cell.origin_grid")
    return busiest.select(
        "region",
        ((x + 0.5) * 360 / column_count() - 180).alias("centre_lon"),
        ((y + 0.5) * 180 / row_count() - 90).alias("centre_lat"),
    )


def _with_measures(trips: DataFrame) -> DataFrame:
    def distance_to_centre(endpoint: str) -> Column:
        return great_circle_km(
            f"{endpoint}_lon", f"{endpoint}_lat", "centre_lon", "centre_lat"
        )

    return trips.select(
        "id",
        "region",
        F.log1p(distance_to_centre("origin")).alias("origin"),
        F.log1p(distance_to_centre("destination")).alias("destination"),
        F.log1p(length_km()).alias("length"),
        (F.unix_seconds("trip_datetime") / 86_400).alias("day"),
        utc_hour("trip_datetime").alias("hour"),
    )


def _build_region_profiles(features: DataFrame) -> DataFrame:
    """Compute feature means, standard deviations and hourly trip counts for each region."""
    profiles = features.groupBy("region").agg(
        *(F.avg(feature).alias(f"usual_{feature}") for feature in _MIN_SPREAD),
        *(
            F.greatest(F.stddev_pop(feature), F.lit(min_stddev)).alias(
                f"spread_{feature}"
            )
            for feature, min_stddev in _MIN_SPREAD.items()
        ),
        F.array(*(F.expr(f"count_if(hour = {hour})") for hour in range(24))).alias(
            "by_hour"
        ),
    )
    return profiles.withColumn("peak", F.array_max("by_hour"))


def _z_score(feature: str) -> Column:
    return F.expr(f"({feature} - usual_{feature}) / spread_{feature}")


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))
