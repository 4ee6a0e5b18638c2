"""Graph analytics queries on the travel network."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import networks
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import raw_trips, read_staged_trips

_ROUTES = f"""routes AS MATERIALIZED (
    SELECT origin_grid AS a, destination_grid AS b, count(*) AS trips
    FROM {sql.staged()} GROUP BY ALL
), cells AS MATERIALIZED (SELECT a AS grid FROM routes UNION SELECT b FROM routes)"""

# Connected components of ``cells`` over the edges in ``links``, labelled by their minimum cell id.
_COMPONENTS = """reached(grid, source) AS (
    SELECT grid, grid FROM cells
    UNION SELECT b, source FROM reached JOIN links ON a = grid WHERE source < b
), components AS (SELECT grid, min(source) AS component FROM reached GROUP BY grid)"""


def cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's PageRank, with edges weighted by trip count."""
    return networks.page_rank(_read_flows(spark, data_dir))


_RANK_STEP = """, rank_{next} AS MATERIALIZED (
    SELECT grid, 0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM rank_{last} WHERE grid NOT IN (SELECT a FROM routes)
    ) / count(*) OVER ()) AS score
    FROM cells LEFT JOIN (
        SELECT b AS grid, sum(score * share) AS received
        FROM rank_{last} JOIN shares ON a = grid GROUP BY b) USING (grid))"""

PAGE_RANK_SQL = f"""
WITH {_ROUTES},
shares AS MATERIALIZED (SELECT a, b, trips / sum(trips) OVER (PARTITION BY a) AS share FROM routes),
rank_0 AS (SELECT grid, 1 / count(*) OVER () AS score FROM cells)
{"".join(_RANK_STEP.format(last=step, next=step + 1) for step in range(20))}
SELECT * FROM rank_20"""


def connected_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cells linked by two-way travel, ignoring region labels."""
    return networks.find_two_way_areas(_read_flows(spark, data_dir))


TWO_WAY_AREAS_SQL = f"""
WITH RECURSIVE {_ROUTES},
links AS (SELECT * FROM (SELECT a, b FROM routes INTERSECT SELECT b, a FROM routes)), {_COMPONENTS}
SELECT grid, component AS area_id, count(*) OVER (PARTITION BY component) AS cell_count
FROM components"""


def demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent fine-grained cells with high departure counts into hotspots of any shape."""
    return networks.find_departure_hotspots(raw_trips(spark, data_dir))


DEPARTURE_HOTSPOTS_SQL = f"""
WITH RECURSIVE counts AS (
    SELECT {sql.grid_x("origin_lon", 6)} AS x, {sql.grid_y("origin_lat", 6)} AS y,
        count(*) AS trip_count
    FROM raw_trips GROUP BY ALL
), cells AS MATERIALIZED (
    SELECT *, {sql.geohash("x", "y", 6)} AS grid FROM counts
    QUALIFY trip_count * count(*) OVER () >= 2 * sum(trip_count) OVER ()
), links AS MATERIALIZED (
    SELECT p.grid AS a, q.grid AS b FROM cells AS p JOIN cells AS q
        ON q.y BETWEEN p.y - 1 AND p.y + 1 AND abs(p.x - q.x) IN (0, 1, 32767)
), {_COMPONENTS}
SELECT grid, trip_count, component AS hotspot_id,
    sum(trip_count) OVER (PARTITION BY component)::BIGINT AS hotspot_trips
FROM cells JOIN components USING (grid)"""


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect travel districts: communities of cells with far more internal than external trips."""
    return networks.find_travel_districts(_read_flows(spark, data_dir))


def _read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read_staged_trips(spark, data_dir)
    return staged.selectExpr("origin_grid", "destination_grid", "1L AS trip_count")
