"""Queries that parse and validate text records already split into fields."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import parsing
from tripyard.plans.quarantine import QUARANTINED, route_records
from tripyard.queries import sql_parts as sql
from tripyard.sources.scratch import scratch_path
from tripyard.sources.store import Store
from tripyard.sources.tables import read_table


def parse_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass validation as typed trips."""
    records = read_table(spark, data_dir, "trip_records")
    return parsing.get_accepted_trips(parsing.validate_records(records))


PARSED_RECORDS_SQL = f"""
SELECT ingestion_id, record_no, unnest(trip) FROM {sql.validated()} WHERE reject_reason IS NULL"""


def quarantine_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records separately; return the invalid ones with reject reasons."""
    store = Store(spark, scratch_path(spark, "quarantine"))
    route_records(store, read_table(spark, data_dir, "trip_records"))
    return store.read(QUARANTINED)


QUARANTINED_RECORDS_SQL = f"""
SELECT ingestion_id, record_no, {sql.TEXT_COLUMNS}, reject_reason
FROM {sql.validated()} WHERE reject_reason IS NOT NULL"""


def load_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, rejected and loadable records and fatal rule violations for each load."""
    return parsing.count_rule_violations(
        parsing.validate_records(read_table(spark, data_dir, "trip_records"))
    )


RULE_COUNTS_SQL = f"""
SELECT ingestion_id, count(*) AS rows_received,
    count(*) FILTER (skipped) AS rows_rejected,
    count(*) FILTER (empty_value AND NOT skipped) AS empty_values,
    count(*) FILTER (bad_datetime AND NOT skipped) AS bad_datetimes,
    count(*) FILTER (overflow AND NOT skipped) AS overflows,
    empty_values + bad_datetimes + overflows = 0 AS loadable,
    if(loadable, rows_received - rows_rejected, 0) AS rows_loaded
FROM (SELECT *, bad_origin OR bad_destination AS skipped FROM {sql.validated()})
GROUP BY ingestion_id"""


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's progress events for the default batch size and a smaller one."""
    records = read_table(spark, data_dir, "trip_records")
    return parsing.build_progress_events(records, (parsing.PROGRESS_BATCH_SIZE, 100))


PROGRESS_EVENTS_SQL = f"""
WITH running AS (
    SELECT ingestion_id, record_no, NOT (bad_origin OR bad_destination) AS accepted,
        count(*) FILTER (accepted) OVER (PARTITION BY ingestion_id ORDER BY record_no) AS loaded
    FROM {sql.validated()}
), sized AS (SELECT *, unnest([25000, 100]) AS batch_size FROM running)
SELECT ingestion_id, batch_size, false AS is_final, loaded AS rows_loaded,
    NULL::BIGINT AS rows_rejected, record_no
FROM sized WHERE accepted AND loaded % batch_size = 0
UNION ALL
SELECT ingestion_id, batch_size, true, max(loaded), count(*) FILTER (NOT accepted), max(record_no)
FROM sized GROUP BY ingestion_id, batch_size"""
