"""Data quality and completeness checks for loaded trips."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import audits, datasources
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import raw_trips, read_staged_trips
from tripyard.sources.tables import read_table


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key and status constraint violations across the stored tables and pending rows."""
    return audits.find_key_violations(
        trips=raw_trips(spark, data_dir),
        new_trips=read_table(spark, data_dir, "trip_updates"),
        ledger=read_table(spark, data_dir, "ingestions"),
        requests=read_table(spark, data_dir, "load_requests"),
    )


KEY_VIOLATIONS_SQL = """
SELECT 'trip_key' AS rule, id AS trip_id, trip_datetime, NULL::VARCHAR AS ingestion_id,
    count(*) AS row_count
FROM (SELECT id, trip_datetime FROM raw_trips UNION ALL SELECT id, trip_datetime FROM trip_updates)
GROUP BY id, trip_datetime HAVING count(*) > 1
UNION ALL
SELECT 'load_id', NULL, NULL, id, count(*)
FROM (SELECT id FROM ingestions UNION ALL SELECT ingestion_id FROM load_requests)
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'status', NULL, NULL, id, 1 FROM ingestions
WHERE status NOT IN ('pending', 'running', 'completed', 'failed')"""


def orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with no matching load in the ingestion ledger."""
    trips = raw_trips(spark, data_dir).select("id", "ingestion_id", "ingested_at")
    return audits.find_orphan_trips(trips, read_table(spark, data_dir, "ingestions"))


ORPHAN_TRIPS_SQL = """
SELECT id, ingestion_id, ingested_at FROM raw_trips
WHERE ingestion_id NOT IN (SELECT id FROM ingestions)"""


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ingestion ledger with the raw table and return the mismatched loads."""
    ledger = read_table(spark, data_dir, "ingestions")
    return audits.find_ledger_mismatches(ledger, raw_trips(spark, data_dir))


LEDGER_MISMATCHES_SQL = """
WITH loads AS (
    SELECT coalesce(l.id, t.ingestion_id) AS ingestion_id, status, rows_loaded,
        count(t.id) AS stored_rows
    FROM ingestions AS l FULL JOIN raw_trips AS t ON l.id = t.ingestion_id GROUP BY ALL)
SELECT ingestion_id,
    CASE WHEN status IS NULL THEN 'unknown_load'
        WHEN status = 'completed' AND stored_rows <> coalesce(rows_loaded, 0) THEN 'count_mismatch'
        WHEN status <> 'completed' AND stored_rows > 0 THEN 'rows_left_behind' END AS problem,
    status, rows_loaded, stored_rows
FROM loads WHERE problem IS NOT NULL"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips stored more than once. Ingestion does not deduplicate."""
    return audits.find_duplicate_trips(raw_trips(spark, data_dir))


DUPLICATE_TRIPS_SQL = f"""
SELECT first(id ORDER BY ingested_at, id) AS first_id, region, trip_datetime, datasource,
    count(*) AS copy_count, count(DISTINCT ingestion_id) AS load_count
FROM raw_trips GROUP BY {sql.TRIP_COLUMNS} HAVING count(*) > 1"""


def reloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that duplicate an earlier load's full content, regardless of file name."""
    return audits.find_duplicate_loads(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "ingestions")
    )


DUPLICATE_LOADS_SQL = f"""
WITH loads AS (
    SELECT ingestion_id, list_sort(list(row({sql.TRIP_COLUMNS}))) AS content,
        count(*) AS trip_count, min(ingested_at) AS loaded_at
    FROM raw_trips GROUP BY ingestion_id
), compared AS (
    SELECT ingestion_id, trip_count,
        first(ingestion_id) OVER (PARTITION BY content ORDER BY loaded_at, ingestion_id)
            AS original_id
    FROM loads)
SELECT ingestion_id, original_id, trip_count, own.file_path = original.file_path AS same_path
FROM compared
LEFT JOIN ingestions AS own ON own.id = ingestion_id
LEFT JOIN ingestions AS original ON original.id = original_id
WHERE ingestion_id <> original_id"""


def suspect_region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose region label differs from the majority region of their origin cell."""
    return audits.find_mislabelled_trips(read_staged_trips(spark, data_dir))


MISLABELLED_TRIPS_SQL = f"""
WITH trips AS {sql.staged()}, usual AS (
    SELECT origin_grid, region AS usual_region FROM trips GROUP BY origin_grid, region
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY origin_grid))
SELECT id, origin_grid, region, usual_region FROM trips JOIN usual USING (origin_grid)
WHERE region <> usual_region"""


def late_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag in weeks per datasource, to show when weekly counts are complete."""
    return datasources.compute_lateness_profile(raw_trips(spark, data_dir))


LATENESS_PROFILE_SQL = f"""
SELECT DISTINCT datasource, weeks_late,
    count(*) OVER (PARTITION BY datasource, weeks_late) AS trip_count,
    cume_dist() OVER (PARTITION BY datasource ORDER BY weeks_late) AS share_arrived
FROM (
    SELECT datasource,
        (({sql.monday("ingested_at")} - {sql.monday("trip_datetime")}) // 7)::INT AS weeks_late
    FROM raw_trips)"""


def datasource_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each datasource's share of trips per region, flagging the one with the latest trip."""
    return datasources.compute_coverage(raw_trips(spark, data_dir))


DATASOURCE_COVERAGE_SQL = """
SELECT region, datasource, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share,
    min(trip_datetime) AS first_trip_at, max(trip_datetime) AS last_trip_at,
    row_number() OVER (PARTITION BY region ORDER BY max(trip_datetime) DESC, datasource) = 1
        AS is_latest
FROM raw_trips GROUP BY region, datasource"""


def datasource_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges in which a datasource has no trips, which may indicate missing files."""
    return datasources.find_activity_gaps(raw_trips(spark, data_dir))


ACTIVITY_GAPS_SQL = f"""
SELECT datasource, lag(d) OVER (PARTITION BY datasource ORDER BY d) + 1 AS gap_start,
    d - 1 AS gap_end, (d - gap_start)::INT AS gap_days
FROM (SELECT DISTINCT datasource, {sql.utc("trip_datetime")}::DATE AS d FROM raw_trips)
QUALIFY gap_days > 0"""
