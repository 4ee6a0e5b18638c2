"""Report queries: weekly averages by bounding box and region, plus region and datasource stats."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import boxes, reports
from tripyard.operators.marts import count_weekly
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import raw_trips, read_staged_trips
from tripyard.sources.tables import read_table

DEFAULT_BOX = boxes.Box(min_lon=14.0, min_lat=49.9, max_lon=14.7, max_lat=50.2)
DEFAULT_DATASOURCE = "cheap_mobile"


def weekly_average_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly average number of trips starting in each requested bounding box."""
    requests = read_table(spark, data_dir, "box_requests")
    return boxes.box_averages(read_staged_trips(spark, data_dir), requests).drop(
        "trip_count"
    )


BOX_AVERAGES_SQL = f"""
SELECT request_id, {sql.average("count(id)", "count(DISTINCT week_start)")} AS weekly_average
FROM {sql.TRIPS_IN_BOXES} GROUP BY request_id"""


def weekly_counts_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly trip counts used to compute each bounding box's average."""
    index = boxes.BoxIndex(read_table(spark, data_dir, "box_requests"))
    return index.weekly_counts(read_staged_trips(spark, data_dir))


BOX_WEEKS_SQL = f"""
SELECT request_id, week_start, count(*) AS trip_count
FROM {sql.TRIPS_IN_BOXES} WHERE id IS NOT NULL GROUP BY ALL"""


def weekly_average_bbox_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounding box averages at geohash cell resolution, using only the weekly mart."""
    weekly_counts = count_weekly(read_staged_trips(spark, data_dir))
    return boxes.box_averages_by_cell(
        weekly_counts, read_table(spark, data_dir, "box_requests")
    )


BOX_CELL_AVERAGES_SQL = f"""
WITH origins AS (
    SELECT {sql.grid_x("origin_lon")} AS x, {sql.grid_y("origin_lat")} AS y,
        {sql.monday("trip_datetime")} AS week_start
    FROM raw_trips
), clipped AS (
    SELECT request_id,
        greatest(least(min_lon, max_lon), -180) AS west,
        least(greatest(min_lon, max_lon), 180) AS east,
        greatest(least(min_lat, max_lat), -90) AS south,
        least(greatest(min_lat, max_lat), 90) AS north
    FROM box_requests
    WHERE NOT (isnan(min_lon) OR isnan(max_lon) OR isnan(min_lat) OR isnan(max_lat))
        AND west <= east AND south <= north
), matches AS (
    SELECT request_id, x, y, week_start FROM clipped JOIN origins
        ON x BETWEEN least(floor(west / 360 * 8192) + 4096, 8191)
            AND floor(east / 360 * 8192) + 4096
        AND y BETWEEN least(floor(south / 180 * 4096) + 2048, 4095)
            AND floor(north / 180 * 4096) + 2048)
SELECT request_id, count(DISTINCT x * 4096 + y) AS cell_count, count(x) AS trip_count,
    {sql.average("count(x)", "count(DISTINCT week_start)")} AS weekly_average
FROM box_requests LEFT JOIN matches USING (request_id) GROUP BY request_id"""


def trips_in_bbox(
    spark: SparkSession, data_dir: str, box: boxes.Box = DEFAULT_BOX
) -> DataFrame:
    """Return the trips that start inside the given bounding box."""
    return boxes.trips_in_box(raw_trips(spark, data_dir), box)


TRIPS_IN_BOX_SQL = """
SELECT * FROM raw_trips
WHERE origin_lon BETWEEN 14.0 AND 14.7 AND origin_lat BETWEEN 49.9 AND 50.2"""


def weekly_average_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly average trip count for each requested region, using the weekly mart."""
    weekly_counts = count_weekly(read_staged_trips(spark, data_dir))
    return reports.requested_region_averages(
        weekly_counts, read_table(spark, data_dir, "region_requests")
    )


REGION_AVERAGES_SQL = f"""
SELECT request_id, region,
    {sql.average("count(id)", "count(DISTINCT week_start)")} AS weekly_average
FROM region_requests LEFT JOIN {sql.staged()} USING (region) GROUP BY request_id, region"""


def weekly_counts_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts by region with week-over-week growth and a four-week moving average."""
    return reports.compute_region_trends(
        count_weekly(read_staged_trips(spark, data_dir))
    )


REGION_TRENDS_SQL = f"""
WITH weeks AS (SELECT region, week_start, count(*) AS trip_count FROM {sql.staged()} GROUP BY ALL)
SELECT this.region, this.week_start, this.trip_count,
    coalesce(max(past.trip_count) FILTER (past.week_start = this.week_start - 7), 0)
        AS previous_count,
    this.trip_count / nullif(previous_count, 0) AS growth,
    sum(past.trip_count) / 4 AS four_week_mean
FROM weeks AS this JOIN weeks AS past ON past.region = this.region
    AND past.week_start BETWEEN this.week_start - 21 AND this.week_start
GROUP BY this.region, this.week_start, this.trip_count"""


def top_regions(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the top ``k`` regions by trip count."""
    return reports.get_busiest_regions(raw_trips(spark, data_dir), k)


BUSIEST_REGIONS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, region)::INT AS position, region,
    count(*) AS trip_count
FROM raw_trips GROUP BY region ORDER BY 1 LIMIT 2"""


def trips_in_top_regions(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the trips in the top ``k`` regions by trip count."""
    return reports.trips_in_busiest_regions(raw_trips(spark, data_dir), k)


TRIPS_IN_BUSIEST_REGIONS_SQL = f"""
SELECT * FROM raw_trips SEMI JOIN ({BUSIEST_REGIONS_SQL}) USING (region)"""


def latest_trip_per_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each datasource's latest trip time and trip count in the two busiest regions."""
    return reports.compute_datasource_freshness(raw_trips(spark, data_dir))


DATASOURCE_FRESHNESS_SQL = f"""
SELECT datasource, max(trip_datetime) AS latest_trip, count(*) AS trip_count
FROM ({TRIPS_IN_BUSIEST_REGIONS_SQL}) GROUP BY ALL"""


def latest_datasource_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasource of the latest trip in the two busiest regions."""
    return reports.get_latest_datasource(raw_trips(spark, data_dir))


LATEST_DATASOURCE_SQL = f"""
SELECT datasource, trip_datetime AS latest_trip FROM ({TRIPS_IN_BUSIEST_REGIONS_SQL})
ORDER BY trip_datetime DESC, datasource LIMIT 1"""


def regions_for_datasource(
    spark: SparkSession, data_dir: str, datasource: str = DEFAULT_DATASOURCE
) -> DataFrame:
    """Return the distinct regions with trips from ``datasource``."""
    return reports.get_datasource_regions(raw_trips(spark, data_dir), datasource)


DATASOURCE_REGIONS_SQL = f"""
SELECT region FROM raw_trips GROUP BY region HAVING bool_or(datasource = '{DEFAULT_DATASOURCE}')"""


def demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of trip totals and weekly averages by region, datasource and time bucket."""
    return reports.build_demand_cube(read_staged_trips(spark, data_dir))


DEMAND_CUBE_SQL = f"""
SELECT region, datasource, time_bucket, count(*) AS trip_count,
    count(DISTINCT week_start) AS week_count,
    {sql.average("trip_count", "week_count")} AS weekly_average
FROM {sql.staged()} GROUP BY CUBE (region, datasource, time_bucket)"""
