"""Streaming queries that replay the input tables in batches, restarting the job after each."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans.ingestion import Ingestion, build_load_report
from tripyard.queries import sql_parts as sql
from tripyard.queries.files import FILES_SQL
from tripyard.queries.inputs import (
    create_empty_warehouse,
    create_landing_folder,
    raw_trips,
)
from tripyard.sources.scratch import scratch_path, scratch_scope
from tripyard.sources.tables import read_table
from tripyard.streaming.aggregates import (
    BoxAveragesStream,
    TripGroupsStream,
    WeeklyTripsStream,
)
from tripyard.streaming.base import StoredStream
from tripyard.streaming.files import watch_requests
from tripyard.streaming.replay import replay_files, replay_tables
from tripyard.streaming.status import RunBoardStream, StatusFeedStream
from tripyard.streaming.trips import CompletedTripsStream, TripMergeStream


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive in a landing directory and return the similar-trips mart."""
    warehouse = create_empty_warehouse(spark)
    with scratch_scope(spark):
        job = Ingestion(warehouse, scratch_path(spark, "landing"))
        replay_files(job, read_table(spark, data_dir, "landing_lines"))
    return warehouse.table("trip_groups")


FILE_TRIP_GROUPS_SQL = FILES_SQL + sql.trip_groups("file_trips")


def watch_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process load requests as they arrive and return each outcome from the ledger."""
    warehouse = create_empty_warehouse(spark)
    with scratch_scope(spark):
        landing_dir = create_landing_folder(spark, data_dir)
        replay_tables(
            lambda requests: watch_requests(
                requests, landing_dir, warehouse.store.path
            ),
            {
                scratch_path(spark, "requests"): read_table(
                    spark, data_dir, "load_requests"
                )
            },
        )
    return build_load_report(warehouse)


def stream_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of unvalidated text records into groups of similar trips."""
    job = TripGroupsStream(spark, scratch_path(spark, "groups"))
    return _replay_job(job, data_dir, "trip_records")


RECORD_TRIP_GROUPS_SQL = sql.trip_groups(
    f"(SELECT unnest(trip) FROM {sql.validated()} WHERE reject_reason IS NULL)"
)


def stream_weekly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed trips by week, region and cell, including all late-arriving data."""
    return _replay_job(
        WeeklyTripsStream(spark, scratch_path(spark, "weekly")), data_dir, "raw_trips"
    )


WEEKLY_TRIPS_SQL = sql.weekly_trips()


def stream_weekly_average_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly average for each requested bounding box from a stream of trips."""
    boxes = read_table(spark, data_dir, "box_requests")
    job = BoxAveragesStream(spark, scratch_path(spark, "boxes"), boxes)
    return _replay_job(job, data_dir, "raw_trips")


BOX_TOTALS_SQL = f"""
SELECT request_id, count(id) AS trip_count,
    {sql.average("count(id)", "count(DISTINCT week_start)")} AS weekly_average
FROM {sql.TRIPS_IN_BOXES} GROUP BY request_id"""


def stream_merge_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into the trips table and return the latest version of each trip."""
    job = TripMergeStream(spark, scratch_path(spark, "trips"))
    job.seed(raw_trips(spark, data_dir))
    return _replay_job(job, data_dir, "trip_updates")


LATEST_VERSIONS_SQL = f"""
SELECT {sql.RAW_COLUMNS} FROM (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM trip_updates)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ingested_at DESC, update_id DESC NULLS LAST) = 1"""


def stream_completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed trips whose load reported completion."""
    job = CompletedTripsStream(spark, scratch_path(spark, "released"))
    completed_trips = _replay_job(job, data_dir, "raw_trips", "status_messages")
    return completed_trips.select("id", "ingestion_id", "region", "trip_datetime")


COMPLETED_TRIPS_SQL = f"""
SELECT id, ingestion_id, region, trip_datetime FROM raw_trips
WHERE 'ingestion:' || ingestion_id || ':events' IN (
    SELECT channel FROM status_messages WHERE {sql.json_field_as_text("status")} = 'completed')"""


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's latest step and progress from a stream of run events."""
    return _replay_job(
        RunBoardStream(spark, scratch_path(spark, "board")), data_dir, "run_events"
    )


RUN_BOARD_SQL = """
SELECT *, step = 'finalize' AS is_finished
FROM (
    SELECT ingestion_id, max(seq) AS last_seq, last(status ORDER BY seq) AS status,
        last(step ORDER BY seq) AS step, last(event_time ORDER BY seq) AS event_time,
        coalesce(last(rows_loaded ORDER BY seq) FILTER (rows_loaded IS NOT NULL), 0) AS rows_loaded,
        count(DISTINCT seq) AS event_count
    FROM run_events GROUP BY ingestion_id)"""


def follow_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages sent to each known load's subscribers, through its first terminal status."""
    ledger = read_table(spark, data_dir, "ingestions")
    job = StatusFeedStream(spark, scratch_path(spark, "feed"), ledger)
    return _replay_job(job, data_dir, "status_messages")


DELIVERED_MESSAGES_SQL = f"""
SELECT * FROM (
    SELECT DISTINCT id AS ingestion_id, seq, payload,
        coalesce({sql.json_field_as_text("status")} IN ('completed', 'failed'), false) AS is_terminal
    FROM status_messages JOIN ingestions ON channel = 'ingestion:' || id || ':events')
QUALIFY coalesce(seq <= min(seq) FILTER (is_terminal) OVER (PARTITION BY ingestion_id), true)"""


def _replay_job(job: StoredStream, data_dir: str, *tables: str) -> DataFrame:
    spark = job.store.spark
    with scratch_scope(spark):
        sources = {
            scratch_path(spark, name): read_table(spark, data_dir, name)
            for name in tables
        }
        replay_tables(job.start, sources)
    return job.current()
