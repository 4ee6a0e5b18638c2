"""Queries that validate, read and ingest landing files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import timestamp_literal, utc
from tripyard.operators.parsing import FATAL_ERRORS
from tripyard.operators.runs import get_attempt_outcomes
from tripyard.plans.diagnosis import diagnose_requests
from tripyard.plans.ingestion import Ingestion, ingest, ingest_and_average
from tripyard.plans.warehouse import RAW, STAGED, TRIP_GROUPS, Warehouse
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import create_landing_folder
from tripyard.sources.landing import REQUIRED_COLUMNS, LandingFolder
from tripyard.sources.scratch import scratch_path, scratch_scope
from tripyard.sources.store import Snapshot
from tripyard.sources.tables import read_table

_NAMED_FIELDS = ", ".join(
    f"nullif(fields[len(names) + 1 - list_position(list_reverse(names), '{name}')], '') AS {name}"
    for name in REQUIRED_COLUMNS
)

# Simulated outages: requests from each timestamp onward fail after the mapped layer is written.
OUTAGES = {
    utc(2025, 4, 10): RAW.name,
    utc(2025, 4, 17): STAGED.name,
    utc(2025, 4, 24): TRIP_GROUPS.name,
}


def _looks_like_point(column: str) -> str:
    return rf"regexp_matches({sql.stripped(column)}, '^POINT\s*\(\s*[-0-9.]+\s+[-0-9.]+\s*\)')"


# Shared CTEs for file headers, records, validation results and load outcomes.
FILES_SQL = rf"""
WITH file_rows AS (
    SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS record_no,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT * FROM landing_lines
        QUALIFY line_text <> '' OR line_no = min(line_no) OVER (PARTITION BY file_path))
), headers AS (
    SELECT file_path, fields AS names,
        [c FOR c IN {sorted(REQUIRED_COLUMNS)} IF NOT list_contains(fields, c)] AS missing
    FROM file_rows WHERE record_no = 0
), records AS (
    SELECT file_path, record_no, {_NAMED_FIELDS}
    FROM file_rows JOIN headers USING (file_path) WHERE record_no > 0 AND len(missing) = 0
), bad_starts AS (
    SELECT file_path, (min(record_no) + 1)::INT AS bad_row
    FROM (SELECT file_path, record_no, unnest([origin_coord, destination_coord]) AS p FROM records)
    WHERE record_no <= 3 AND NOT {_looks_like_point("p")}
    GROUP BY ALL
), verdicts AS (
    SELECT file_path,
        CASE WHEN names IS NULL THEN 'file_not_found' WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN bad_row IS NOT NULL THEN 'bad_point' END AS problem,
        nullif(array_to_string(missing, ','), '') AS missing_columns, bad_row
    FROM (SELECT file_path FROM load_requests UNION SELECT file_path FROM landing_lines)
    LEFT JOIN headers USING (file_path) LEFT JOIN bad_starts USING (file_path)
), judged AS (
    SELECT * FROM {sql.validated("records")}
    WHERE file_path IN (SELECT file_path FROM verdicts WHERE problem IS NULL)
), outcomes AS (
    SELECT file_path,
        CASE WHEN problem IS NOT NULL THEN 'validate'
            WHEN bool_or(reject_reason NOT IN ('bad_origin', 'bad_destination')) THEN 'load'
        END AS failed_step,
        count(record_no) AS received, count(reject_reason) AS rejected
    FROM verdicts LEFT JOIN judged USING (file_path) GROUP BY file_path, problem
), file_trips AS (
    SELECT file_path, unnest(trip) FROM judged JOIN outcomes USING (file_path)
    WHERE failed_step IS NULL AND reject_reason IS NULL
), loads AS (
    SELECT DISTINCT ingestion_id, file_path FROM load_requests
), loaded_trips AS (
    SELECT ingestion_id, {sql.TRIP_COLUMNS} FROM loads JOIN file_trips USING (file_path)
)
"""


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file exists, has the required columns and starts with well-formed points."""
    landing = LandingFolder(spark, create_landing_folder(spark, data_dir))
    return landing.validate(read_table(spark, data_dir, "load_requests"))


FILE_VALIDATION_SQL = FILES_SQL + "SELECT * FROM verdicts"


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files with differing headers into one table of text records."""
    return LandingFolder(spark, create_landing_folder(spark, data_dir)).read()


FILE_RECORDS_SQL = FILES_SQL + "SELECT * FROM records"


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each requested file through validation, raw, staging and marts; return the outcomes."""
    with _load_inputs(spark, data_dir) as (requests, landing_dir, warehouse_dir):
        return ingest(requests, landing_dir, warehouse_dir)


LOAD_OUTCOMES_SQL = f"""{FILES_SQL}
SELECT ingestion_id, file_path, if(failed_step IS NULL, 'completed', 'failed') AS status,
    failed_step,
    if(failed_step IS NULL, received, 0) AS rows_received,
    if(failed_step IS NULL, received - rejected, 0) AS rows_loaded,
    if(failed_step IS NULL, rejected, 0) AS rows_rejected
FROM loads JOIN outcomes USING (file_path)"""


def lenient_ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files, rejecting records with fatal errors individually and counting them per load."""
    with _load_inputs(spark, data_dir) as (requests, landing_dir, warehouse_dir):
        outcomes = ingest(requests, landing_dir, warehouse_dir, strict=False)
    rejects = Warehouse(spark, warehouse_dir).table("rejects")
    fatal_by_load = rejects.where(F.col("reject_reason").isin(*FATAL_ERRORS)).groupBy(
        "ingestion_id"
    )
    counts = fatal_by_load.agg(F.count("*").alias("rows_unstorable"))
    return outcomes.join(counts, "ingestion_id", "left").fillna({"rows_unstorable": 0})


LENIENT_OUTCOMES_SQL = f"""{FILES_SQL}
SELECT ingestion_id, file_path, if(failed_step = 'validate', 'failed', 'completed') AS status,
    nullif(failed_step, 'load') AS failed_step, received AS rows_received,
    received - rejected AS rows_loaded, rejected AS rows_rejected,
    (SELECT count(*) FROM judged
        WHERE judged.file_path = loads.file_path AND NOT bad_origin AND NOT bad_destination
            AND reject_reason IS NOT NULL) AS rows_unstorable
FROM loads JOIN outcomes USING (file_path)"""


def diagnose_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step, reason, record, column and value for each request that cannot be loaded."""
    landing = LandingFolder(spark, create_landing_folder(spark, data_dir))
    return diagnose_requests(read_table(spark, data_dir, "load_requests"), landing)


LOAD_ERRORS_SQL = f"""{FILES_SQL}, faults AS (
    SELECT file_path, problem AS reason, record_no, CASE problem
        WHEN 'missing_columns' THEN missing_columns
        WHEN 'bad_point' THEN if({_looks_like_point("origin_coord")},
            'destination_coord', 'origin_coord') END AS bad_column
    FROM (SELECT *, bad_row - 1::BIGINT AS record_no FROM verdicts WHERE problem IS NOT NULL)
    LEFT JOIN records USING (file_path, record_no)
    UNION ALL
    SELECT file_path, reject_reason, record_no, CASE
        WHEN trip.region = '' THEN 'region' WHEN t = '' THEN 'datetime'
        WHEN trip.datasource = '' THEN 'datasource' WHEN bad_datetime THEN 'datetime'
        WHEN trip.origin_lat + trip.origin_lon IS NULL THEN 'origin_coord'
        ELSE 'destination_coord' END
    FROM judged WHERE reject_reason NOT IN ('bad_origin', 'bad_destination')
    QUALIFY record_no = min(record_no) OVER (PARTITION BY file_path))
SELECT ingestion_id, file_path, failed_step, reason, record_no, bad_column,
    [{sql.TEXT_COLUMNS}][list_position({list(REQUIRED_COLUMNS)}, bad_column)] AS bad_value
FROM loads JOIN outcomes USING (file_path) JOIN faults USING (file_path)
LEFT JOIN records USING (file_path, record_no)"""


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the requested files and return the raw table."""
    return (
        _load_warehouse(spark, data_dir, stop_after=RAW.name)
        .table("raw")
        .drop("trip_month")
    )


# Excludes row ids and ingestion timestamps, which differ between runs.
LOADED_TRIPS_SQL = FILES_SQL + "SELECT * FROM loaded_trips"


def rejected_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested files and return rejected records with their location and reason."""
    return _load_warehouse(spark, data_dir, stop_after=RAW.name).table("rejects")


FILE_REJECTS_SQL = f"""{FILES_SQL}
SELECT ingestion_id, file_path, record_no, {sql.TEXT_COLUMNS}, reject_reason
FROM loads JOIN judged USING (file_path) WHERE reject_reason IS NOT NULL"""


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested files and return the status events logged by the job."""
    events = _load_warehouse(spark, data_dir).table("status_events")
    return events.select(
        "ingestion_id", "seq", "status", "step", "rows_loaded", "rows_rejected"
    )


LOAD_EVENTS_SQL = f"""{FILES_SQL}, stories AS (
    SELECT *, if(failed_step IS NULL, 4 + (received - rejected) // 25000, NULL) AS counted_at,
        ['pending create', 'running register', 'validating_csv validate'] || CASE failed_step
        WHEN 'validate' THEN ['failed validate', 'failed finalize']
        WHEN 'load' THEN ['loading_raw load', 'failed load', 'failed finalize']
        ELSE ['loading_raw load' FOR n IN generate_series(3, counted_at)]
            || ['running_staging staging', 'running_marts marts', 'completed finalize'] END AS story
    FROM loads JOIN outcomes USING (file_path))
SELECT ingestion_id, seq,
    split_part(story[seq + 1], ' ', 1) AS status, split_part(story[seq + 1], ' ', 2) AS step,
    if(seq BETWEEN 4 AND counted_at, least((seq - 3) * 25000, received - rejected), NULL)
        AS rows_loaded,
    if(seq = counted_at, rejected, NULL) AS rows_rejected
FROM (SELECT *, unnest(range(len(story))) AS seq FROM stories)"""


def files_to_weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested files and report each region's weekly average from the stored mart."""
    with _load_inputs(spark, data_dir) as (requests, landing_dir, warehouse_dir):
        return ingest_and_average(requests, landing_dir, warehouse_dir)


LOADED_REGION_AVERAGES_SQL = f"""{FILES_SQL}
SELECT region, count(*) AS trip_count, count(DISTINCT {sql.monday("trip_datetime")}) AS week_count,
    {sql.average("trip_count", "week_count")} AS weekly_average
FROM loaded_trips GROUP BY region"""


def resume_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from interrupted ingestion and return the weekly mart.

    The early requests are loaded in a single run. For the rest, the job stops after the raw write,
    after staging and between the marts, and each time a new job resumes from the persisted state.
    Finally, all requests are resubmitted.
    """
    is_early = F.col("requested_at") < timestamp_literal(utc(2025, 4, 16))
    with _load_inputs(spark, data_dir) as (requests, landing_dir, warehouse_dir):
        runs = [
            (requests.where(is_early), None),
            (requests.where(~is_early), RAW.name),
            (None, STAGED.name),
            (None, TRIP_GROUPS.name),
            (None, None),
            (requests, None),
        ]
        for run_requests, stop_after in runs:
            Ingestion(Warehouse(spark, warehouse_dir), landing_dir).run(
                run_requests, stop_after
            )
    return Warehouse(spark, warehouse_dir).table("weekly_trips")


LOADED_WEEKLY_TRIPS_SQL = FILES_SQL + sql.weekly_trips("loaded_trips")


def retry_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate outages and return the outcome of every load attempt.

    Requests run in four batches. The first runs normally; the others have a failure injected in the
    load, staging and marts steps respectively. All failed loads are then retried from stored state.
    """
    outages_started = sum(
        (F.col("requested_at") >= timestamp_literal(start)).cast("int")
        for start in OUTAGES
    )
    with _load_inputs(spark, data_dir) as (requests, landing_dir, warehouse_dir):
        warehouse = Warehouse(spark, warehouse_dir)
        for batch_index, layer in enumerate([None, *OUTAGES.values()]):
            job = Ingestion(warehouse, landing_dir, gate=_make_outage_hook(layer))
            job.run(requests.where(outages_started == batch_index))
        Ingestion(warehouse, landing_dir).retry_failed()
    return get_attempt_outcomes(warehouse.table("status_events"))


OUTAGE_ATTEMPTS_SQL = f"""{FILES_SQL}, first_attempts AS (
    SELECT DISTINCT ingestion_id, outcomes.*, coalesce(failed_step, CASE
        WHEN requested_at >= TIMESTAMPTZ '2025-04-24 00:00:00Z' THEN 'marts'
        WHEN requested_at >= TIMESTAMPTZ '2025-04-17 00:00:00Z' THEN 'staging'
        WHEN requested_at >= TIMESTAMPTZ '2025-04-10 00:00:00Z' THEN 'load' END) AS first_step
    FROM load_requests JOIN outcomes USING (file_path)
), attempts AS (
    SELECT *, 1 AS attempt, first_step AS step FROM first_attempts
    UNION ALL SELECT *, 2, failed_step FROM first_attempts WHERE first_step IS NOT NULL)
SELECT ingestion_id, attempt, if(step IS NULL, 'completed', 'failed') AS status,
    step AS failed_step, if(step IS NULL, received, 0) AS rows_received,
    if(step IS NULL, received - rejected, 0) AS rows_loaded,
    if(step IS NULL, rejected, 0) AS rows_rejected
FROM attempts"""


def _make_outage_hook(failing_layer: str | None) -> Callable[[str, Snapshot], None]:
    def inject_failure(layer: str, _: Snapshot) -> None:
        if layer == failing_layer:
            raise ConnectionError(f"outage drill after writing {layer}")

    return inject_failure


@contextmanager
def _load_inputs(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, str, str]]:
    """Yield the load requests, a landing folder removed on exit, and a path for a new warehouse."""
    warehouse_dir = scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        requests = read_table(spark, data_dir, "load_requests")
        yield requests, create_landing_folder(spark, data_dir), warehouse_dir


def _load_warehouse(
    spark: SparkSession, data_dir: str, stop_after: str | None = None
) -> Warehouse:
    with _load_inputs(spark, data_dir) as (requests, landing_dir, warehouse_dir):
        warehouse = Warehouse(spark, warehouse_dir)
        Ingestion(warehouse, landing_dir).run(requests, stop_after)
    return warehouse
