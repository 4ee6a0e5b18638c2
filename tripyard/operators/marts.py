"""The similar-trips and weekly marts, each built by a partial aggregation and a merge step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.scaling.windows import with_position

GROUP_KEY = ("origin_grid", "destination_grid", "time_bucket")
WEEKLY_KEY = ("region", "week_start", "origin_grid")


def group_trips(staged: DataFrame, *extra_keys: str) -> DataFrame:
    """Count similar trips (same cells and time bucket), with each group's first and last time."""
    return staged.groupBy(*GROUP_KEY, *extra_keys).agg(
        F.count("*").alias("trip_count"),
        F.min("trip_datetime").alias("first_trip_at"),
        F.max("trip_datetime").alias("last_trip_at"),
    )


def merge_groups(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates computed by :func:`group_trips` over disjoint sets of trips."""
    return partials.groupBy(*GROUP_KEY).agg(
        F.sum("trip_count").alias("trip_count"),
        F.min("first_trip_at").alias("first_trip_at"),
        F.max("last_trip_at").alias("last_trip_at"),
    )


def count_weekly(staged: DataFrame, *extra_keys: str) -> DataFrame:
    """Count trips by region, week and origin cell."""
    return staged.groupBy(*WEEKLY_KEY, *extra_keys).agg(
        F.count("*").alias("trip_count")
    )


def merge_weekly(partials: DataFrame) -> DataFrame:
    """Sum partial weekly counts and drop zero totals. Retracted trips have negative counts."""
    totals = partials.groupBy(*WEEKLY_KEY).agg(F.sum("trip_count").alias("trip_count"))
    return totals.where("trip_count != 0")


def diff_weekly_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two snapshots of the weekly mart (or its partials)."""
    old = before.selectExpr(*WEEKLY_KEY, "trip_count AS old_count", "0L AS new_count")
    new = after.selectExpr(*WEEKLY_KEY, "0L AS old_count", "trip_count AS new_count")
    return (
        old.union(new)
        .groupBy(*WEEKLY_KEY)
        .agg(
            F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count")
        )
        .where("old_count != new_count")
    )


def rank_groups(groups: DataFrame) -> DataFrame:
    """Rank all similar-trip groups by trip count, descending."""
    return with_position(groups, [F.desc("trip_count"), *GROUP_KEY])


def rank_weekly(weekly: DataFrame) -> DataFrame:
    """Rank all rows of the weekly mart by week, then trip count, both descending."""
    sort_order = [F.desc("week_start"), F.desc("trip_count"), "region", "origin_grid"]
    return with_position(weekly, sort_order)
