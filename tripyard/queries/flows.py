"""Queries for origin-destination flows, trip distances and trip similarity."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import distances, flows
from tripyard.operators.marts import group_trips
from tripyard.operators.proximity import count_similar_trips
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import raw_trips, read_staged_trips


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destination cells for each origin cell and time bucket."""
    return flows.get_top_destinations(group_trips(read_staged_trips(spark, data_dir)))


TOP_DESTINATIONS_SQL = f"""
SELECT origin_grid, time_bucket,
    row_number() OVER (origin ORDER BY trip_count DESC, destination_grid)::INT AS position,
    destination_grid, trip_count, trip_count / sum(trip_count) OVER origin AS trip_share
FROM ({sql.trip_groups()})
WINDOW origin AS (PARTITION BY origin_grid, time_bucket) QUALIFY position <= 3"""


def cell_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals, departures and net inflow for each cell and time bucket."""
    return flows.compute_cell_balance(group_trips(read_staged_trips(spark, data_dir)))


CELL_BALANCE_SQL = f"""
SELECT grid, time_bucket,
    count(*) FILTER (grid = origin_grid) AS departures,
    count(*) FILTER (grid = destination_grid) AS arrivals,
    count(*) FILTER (origin_grid = destination_grid) AS internal_trips,
    arrivals - departures AS net_inflow
FROM (SELECT *, unnest(list_distinct([origin_grid, destination_grid])) AS grid FROM {sql.staged()})
GROUP BY grid, time_bucket"""


def commute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell pairs with morning outbound trips and afternoon or evening return trips."""
    return flows.find_commutes(group_trips(read_staged_trips(spark, data_dir)))


COMMUTES_SQL = f"""
WITH trips AS {sql.staged()}
SELECT *, return_count / outbound_count AS return_ratio
FROM (
    SELECT origin_grid AS home_grid, destination_grid AS work_grid, count(*) AS outbound_count
    FROM trips WHERE time_bucket = 'morning' GROUP BY ALL)
JOIN (
    SELECT destination_grid AS home_grid, origin_grid AS work_grid, count(*) AS return_count
    FROM trips WHERE time_bucket IN ('afternoon', 'evening') GROUP BY ALL)
USING (home_grid, work_grid)
WHERE home_grid <> work_grid"""


def region_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips within and between regions, inferring destination regions from the data."""
    return flows.count_region_flows(read_staged_trips(spark, data_dir))


REGION_FLOWS_SQL = f"""
WITH trips AS {sql.staged()}, owners AS (
    SELECT origin_grid AS destination_grid, region AS destination_region
    FROM trips GROUP BY origin_grid, region
    QUALIFY row_number() OVER (PARTITION BY origin_grid ORDER BY count(*) DESC, region) = 1)
SELECT region AS origin_region, destination_region, count(*) AS trip_count
FROM trips LEFT JOIN owners USING (destination_grid) GROUP BY ALL"""


def neighbour_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip groups with neighbourhood counts, to capture flows split by cell boundaries."""
    groups = group_trips(read_staged_trips(spark, data_dir)).drop(
        "first_trip_at", "last_trip_at"
    )
    return flows.with_nearby_counts(groups)


NEARBY_COUNTS_SQL = f"""
WITH placed AS (
    SELECT origin_grid, destination_grid, time_bucket,
        {sql.grid_x("origin_lon")} AS x1, {sql.grid_y("origin_lat")} AS y1,
        {sql.grid_x("destination_lon")} AS x2, {sql.grid_y("destination_lat")} AS y2,
        count(*) AS trip_count
    FROM {sql.staged()} GROUP BY ALL)
SELECT a.origin_grid, a.destination_grid, a.time_bucket, a.trip_count,
    sum(b.trip_count)::BIGINT AS nearby_count
FROM (SELECT *, y1 + unnest([-1, 0, 1]) AS near_y1 FROM placed) AS a JOIN placed AS b
    ON a.time_bucket = b.time_bucket AND a.near_y1 = b.y1 AND abs(a.y2 - b.y2) <= 1
    AND abs(a.x1 - b.x1) IN (0, 1, 8191) AND abs(a.x2 - b.x2) IN (0, 1, 8191)
GROUP BY ALL"""


def trip_groups_by_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and size of trip groups at each geohash precision."""
    return flows.summarize_groups_by_precision(read_staged_trips(spark, data_dir))


GROUPING_BY_PRECISION_SQL = " UNION ALL ".join(f"""
    SELECT {n} AS cell_length, time_bucket, count(*) AS group_count,
        count(*) FILTER (trips = 1) AS single_count, max(trips) AS largest_group
    FROM (
        SELECT time_bucket, count(*) AS trips FROM {sql.staged()}
        GROUP BY time_bucket, {sql.grid_x("origin_lon", n)}, {sql.grid_y("origin_lat", n)},
            {sql.grid_x("destination_lon", n)}, {sql.grid_y("destination_lat", n)})
    GROUP BY time_bucket""" for n in range(3, 8))


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip distance statistics by region and time bucket."""
    return distances.compute_length_statistics(read_staged_trips(spark, data_dir))


LENGTH_STATISTICS_SQL = f"""
SELECT region, time_bucket, count(*) AS trip_count, avg(km) AS mean_km, median(km) AS median_km,
    quantile_cont(km, 0.95) AS p95_km, max(km) AS max_km
FROM (
    SELECT *, {sql.distance_km("origin", "destination")} AS km
    FROM {sql.staged(sql.VALID_COORDINATE_TRIPS)})
GROUP BY ALL"""


def similar_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trip's ride-share candidates: trips within 10 minutes and 500 m at both ends."""
    return count_similar_trips(raw_trips(spark, data_dir))


SIMILAR_TRIP_COUNTS_SQL = f"""
WITH trips AS (SELECT *, epoch_us(trip_datetime) AS t FROM {sql.VALID_COORDINATE_TRIPS})
SELECT a.id, count(*) AS similar_count, first(b.id ORDER BY abs(a.t - b.t), b.id) AS closest_id
FROM trips AS a JOIN trips AS b ON b.t BETWEEN a.t - 600000000 AND a.t + 600000000
WHERE a.id <> b.id
    AND {sql.distance_km("a.origin", "b.origin")} <= 0.5
    AND {sql.distance_km("a.destination", "b.destination")} <= 0.5
GROUP BY a.id"""
