"""Datasource completeness and timeliness metrics. Window functions run on aggregated rows only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.times import utc_date, week_start
from tripyard.scaling.windows import with_group_aggregates
from tripyard.sources.scratch import materialize


def compute_lateness_profile(trips: DataFrame) -> DataFrame:
    """Count trips by datasource and ingestion delay in weeks, with the cumulative share arrived."""
    days_late = F.date_diff(week_start("ingested_at"), week_start("trip_datetime"))
    counts = trips.groupBy(
        "datasource", (days_late / 7).cast("int").alias("weeks_late")
    ).agg(F.count("*").alias("trip_count"))
    datasource_window = Window.partitionBy("datasource")
    cumulative_count = F.sum("trip_count").over(datasource_window.orderBy("weeks_late"))
    return counts.withColumn(
        "share_arrived", cumulative_count / F.sum("trip_count").over(datasource_window)
    )


def compute_coverage(trips: DataFrame) -> DataFrame:
    """Compute each datasource's trip share and time range per region, and flag the most recent."""
    source_stats = trips.groupBy("region", "datasource").agg(
        F.count("*").alias("trip_count"),
        F.min("trip_datetime").alias("first_trip_at"),
        F.max("trip_datetime").alias("last_trip_at"),
    )
    with_region_stats = with_group_aggregates(
        materialize(source_stats),
        ["region"],
        spread_by="datasource",
        region_trips=(F.sum, "trip_count"),
        latest=(F.min, F.expr("struct(-unix_micros(last_trip_at), datasource)")),
    )
    return with_region_stats.selectExpr(
        "region",
        "datasource",
        "trip_count",
        "trip_count / region_trips AS region_share",
        "first_trip_at",
        "last_trip_at",
        "datasource = latest.datasource AS is_latest",
    )


def find_activity_gaps(trips: DataFrame) -> DataFrame:
    """Find ranges of consecutive UTC days with no trips between two active days of a datasource."""
    active_days = trips.select(
        "datasource", utc_date("trip_datetime").alias("day")
    ).distinct()
    next_active_day = F.lead("day").over(
        Window.partitionBy("datasource").orderBy("day")
    )
    return (
        active_days.withColumn("next_active", next_active_day)
        .selectExpr(
            "datasource",
            "date_add(day, 1) AS gap_start",
            "date_sub(next_active, 1) AS gap_end",
            "datediff(next_active, day) - 1 AS gap_days",
        )
        .where("gap_days > 0")
    )
