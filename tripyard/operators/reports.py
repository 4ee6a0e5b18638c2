"""Reports by region and datasource."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.averages import weekly_average

# Broadcast the busiest regions only if at most this many are requested.
_MAX_BROADCAST_REGIONS = 10_000


def average_weeks(weekly_counts: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate one row per key and week into ``trip_count``, ``week_count``, ``weekly_average``.

    Weeks without trips have no row and so do not lower the average.
    """
    totals = weekly_counts.groupBy(*group_columns).agg(
        F.zeroifnull(F.sum("trip_count")).alias("trip_count"),
        F.count("*").alias("week_count"),
    )
    return totals.withColumn("weekly_average", weekly_average())


def count_region_weekly_trips(weekly_mart: DataFrame) -> DataFrame:
    """Count trips per region and week from the weekly mart."""
    return weekly_mart.groupBy("region", "week_start").agg(
        F.sum("trip_count").alias("trip_count")
    )


def region_averages(weekly_mart: DataFrame) -> DataFrame:
    """Return the weekly average of every region in the weekly mart."""
    return average_weeks(count_region_weekly_trips(weekly_mart), "region")


def region_average(weekly_mart: DataFrame, region: str) -> DataFrame:
    """Return one row with the region's weekly average, which is 0 if it is not in the mart."""
    average = average_weeks(
        count_region_weekly_trips(weekly_mart.where(F.col("region") == region))
    )
    return average.select(F.lit(region).alias("region"), "weekly_average")


def requested_region_averages(weekly_mart: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the weekly average for each ``request_id, region``."""
    averages = region_averages(
        weekly_mart.join(requests.select("region"), "region", "left_semi")
    )
    return requests.join(averages, "region", "left").select(
        "request_id", "region", F.zeroifnull("weekly_average").alias("weekly_average")
    )


def compute_region_trends(weekly_mart: DataFrame) -> DataFrame:
    """Return weekly counts per region with week-over-week growth and a four-week moving average."""
    region_window = Window.partitionBy("region").orderBy(F.unix_date("week_start"))
    trip_sum = F.sum("trip_count")
    counts = count_region_weekly_trips(weekly_mart).withColumns(
        {
            "previous_count": F.zeroifnull(
                trip_sum.over(region_window.rangeBetween(-7, -7))
            ),
            "four_week_mean": trip_sum.over(region_window.rangeBetween(-21, 0)) / 4,
        }
    )
    growth = F.try_divide("trip_count", "previous_count").alias("growth")
    return counts.select(
        "region", "week_start", "trip_count", "previous_count", growth, "four_week_mean"
    )


def get_busiest_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Return the top ``k`` regions by trip count with their ``position``, breaking ties by name."""
    top_regions = _top_region_counts(trips, k).selectExpr(
        "sort_array(collect_list(struct(-count, *))) AS regions"
    )
    return top_regions.select(F.posexplode("regions").alias("index", "top")).selectExpr(
        "index + 1 AS position", "top.region", "top.count AS trip_count"
    )


def trips_in_busiest_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Filter trips to the ``k`` busiest regions."""
    top_regions = _top_region_counts(trips, k).select("region")
    top_regions = (
        F.broadcast(top_regions) if k <= _MAX_BROADCAST_REGIONS else top_regions
    )
    return trips.join(top_regions, "region", "left_semi").select(*trips.columns)


def compute_datasource_freshness(trips: DataFrame, k: int = 2) -> DataFrame:
    """Return each datasource's latest trip time and trip count across the ``k`` busiest regions."""
    return (
        trips_in_busiest_regions(trips, k)
        .groupBy("datasource")
        .agg(
            F.max("trip_datetime").alias("latest_trip"),
            F.count("*").alias("trip_count"),
        )
    )


def get_latest_datasource(trips: DataFrame, k: int = 2) -> DataFrame:
    """Return one row with the datasource of the latest trip across the ``k`` busiest regions."""
    by_recency = compute_datasource_freshness(trips, k).orderBy(
        F.desc("latest_trip"), "datasource"
    )
    return by_recency.select("datasource", "latest_trip").limit(1)


def get_datasource_regions(trips: DataFrame, datasource: str) -> DataFrame:
    """Return the regions in which a datasource has reported a trip."""
    return trips.where(F.col("datasource") == datasource).select("region").distinct()


def build_demand_cube(staged: DataFrame) -> DataFrame:
    """Build a cube of totals and weekly averages over region, datasource and time of day.

    Trips are pre-aggregated by week before the grouping sets multiply the rows. Null means "all".
    """
    dimensions = ("region", "datasource", "time_bucket")
    grouping_sets = [
        subset for size in (1, 2, 3) for subset in combinations(dimensions, size)
    ]
    total = F.sum("trip_count").alias("trip_count")
    counts = staged.groupBy(*dimensions, "week_start").agg(
        F.count("*").alias("trip_count")
    )
    grouped = counts.groupingSets(
        [(*s, "week_start") for s in grouping_sets], *dimensions, "week_start"
    )
    grand_total = average_weeks(counts.groupBy("week_start").agg(total))
    return average_weeks(grouped.agg(total), *dimensions).unionByName(grand_total, True)


def _top_region_counts(trips: DataFrame, k: int) -> DataFrame:
    return trips.groupBy("region").count().orderBy(F.desc("count"), "region").limit(k)
