"""Load tracking queries over the ledger, status events and status messages."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.times import utc
from tripyard.operators import ledger, messages, runs
from tripyard.plans import tracking
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import create_empty_warehouse
from tripyard.sources.tables import read_table

_EVENTS = "(SELECT DISTINCT * FROM run_events)"


def update_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the ledger, merge the new status events into it, and return the updated table."""
    warehouse = create_empty_warehouse(spark)
    tracking.import_ledger(warehouse, read_table(spark, data_dir, "ingestions"))
    tracking.record_events(warehouse, read_table(spark, data_dir, "run_events"))
    return warehouse.table("ledger")


def _join_latest_event(alias: str, condition: str) -> str:
    return f"""LEFT JOIN (
        SELECT DISTINCT ON (ingestion_id) ingestion_id AS id, * FROM run_events WHERE {condition}
        ORDER BY seq DESC) AS {alias} USING (id)"""


_HAS_ROW_COUNTS = "step = 'load' AND rows_loaded + rows_rejected IS NOT NULL"
_IS_STATUS_TRANSITION = "step IN ('create', 'register', 'finalize')"

UPDATED_LEDGER_SQL = f"""
WITH old AS (
    SELECT * FROM ingestions UNION ALL BY NAME
    SELECT DISTINCT ingestion_id AS id, 'pending' AS status,
        0 AS rows_received, 0 AS rows_loaded, 0 AS rows_rejected
    FROM run_events WHERE ingestion_id NOT IN (SELECT id FROM ingestions))
SELECT id,
    if(c.seq IS NULL, old.file_path, c.file_path) AS file_path,
    CASE m.step WHEN 'create' THEN 'pending' WHEN 'register' THEN 'running'
        WHEN 'finalize' THEN m.status ELSE old.status END AS status,
    if(r.seq IS NULL, old.run_ref, r.run_ref) AS run_ref,
    coalesce(n.rows_loaded + n.rows_rejected, old.rows_received) AS rows_received,
    coalesce(n.rows_loaded, old.rows_loaded) AS rows_loaded,
    coalesce(n.rows_rejected, old.rows_rejected) AS rows_rejected,
    if(f.seq IS NULL, old.error_message, f.error) AS error_message,
    if(r.seq IS NULL, old.started_at, r.event_time) AS started_at,
    if(f.seq IS NULL, old.finished_at, f.event_time) AS finished_at,
    if(c.seq IS NULL, old.created_at, c.event_time) AS created_at,
    if(u.seq IS NULL, old.updated_at, u.event_time) AS updated_at
FROM old
{_join_latest_event("c", "step = 'create'")}
{_join_latest_event("r", "step = 'register'")}
{_join_latest_event("f", "step = 'finalize'")}
{_join_latest_event("n", _HAS_ROW_COUNTS)}
{_join_latest_event("m", _IS_STATUS_TRANSITION)}
{_join_latest_event("u", f"{_IS_STATUS_TRANSITION} OR {_HAS_ROW_COUNTS}")}"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome, with the failed step and error for failed runs."""
    return runs.get_run_outcomes(read_table(spark, data_dir, "run_events"))


RUN_OUTCOMES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(
        seq >= max(seq) FILTER (step = 'register') OVER (PARTITION BY ingestion_id), true) AS counts
    FROM {_EVENTS})
SELECT ingestion_id, count(*) FILTER (step = 'register') AS attempts,
    CASE WHEN bool_or(counts AND status = 'failed') THEN 'failed'
        WHEN bool_or(counts AND step = 'finalize') THEN 'completed'
        ELSE 'unfinished' END AS outcome,
    first(step ORDER BY seq) FILTER (counts AND status = 'failed') AS failed_step,
    first(error ORDER BY seq) FILTER (counts AND status = 'failed') AS error,
    last(event_time ORDER BY seq) FILTER (counts AND step = 'finalize') AS finished_at
FROM marked GROUP BY ingestion_id"""


def events_until_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's events as a subscriber would see them, through the first terminal event."""
    events = read_table(spark, data_dir, "run_events")
    return runs.take_until_terminal(events.drop("file_path", "run_ref"))


EVENTS_UNTIL_TERMINAL_SQL = f"""
SELECT * EXCLUDE (file_path, run_ref) FROM {_EVENTS} AS e
WHERE NOT EXISTS (
    SELECT 1 FROM run_events AS ending
    WHERE ending.ingestion_id = e.ingestion_id AND ending.seq < e.seq
        AND ending.status IN ('completed', 'failed'))"""


def encode_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize status events as JSON messages, defaulting missing event times to 2025-05-01."""
    return messages.encode_events(
        read_table(spark, data_dir, "run_events"), utc(2025, 5, 1)
    )


ENCODED_EVENTS_SQL = f"""
SELECT ingestion_id, seq, 'ingestion:' || ingestion_id || ':events' AS channel,
    replace(strftime(coalesce({sql.utc("event_time")}, TIMESTAMP '2025-05-01'),
        '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS sent_at,
    json_merge_patch('{{}}', json_object(
        'status', status, 'step', step, 'rows_loaded', rows_loaded, 'rows_rejected', rows_rejected,
        'error', error, 'ingestion_id', ingestion_id, 'timestamp', sent_at))::VARCHAR AS payload
FROM {_EVENTS} WHERE step <> 'create'"""


def decode_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the captured status messages into typed events, keeping malformed messages."""
    return messages.decode_messages(read_table(spark, data_dir, "status_messages"))


_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"

DECODED_MESSAGES_SQL = rf"""
SELECT DISTINCT channel, seq,
    CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object,
    coalesce({sql.json_field_as_text("ingestion_id")},
        CASE WHEN channel LIKE 'ingestion:%:events' THEN channel[11:-8] END) AS ingestion_id,
    {sql.json_field_as_text("status")} AS status,
    {sql.json_field_as_text("step")} AS step,
    try_cast(regexp_extract({sql.json_field_as_text("timestamp")},
        '^\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ) AS event_time,
    try_cast({sql.json_field_as_text("rows_loaded", _INTEGER_TYPES)} AS BIGINT) AS rows_loaded,
    try_cast({sql.json_field_as_text("rows_rejected", _INTEGER_TYPES)} AS BIGINT) AS rows_rejected,
    {sql.json_field_as_text("error")} AS error
FROM status_messages"""


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, p95 and maximum duration of each step across runs."""
    return runs.compute_step_statistics(read_table(spark, data_dir, "run_events"))


STEP_STATISTICS_SQL = f"""
WITH spans AS (
    SELECT ingestion_id, step,
        lead(epoch_us(event_time)) OVER (PARTITION BY ingestion_id ORDER BY seq)
            - epoch_us(event_time) AS micros
    FROM {_EVENTS} WHERE event_time IS NOT NULL
), times AS (
    SELECT ingestion_id, step, sum(greatest(micros, 0)) / 1e6 AS s
    FROM spans WHERE micros IS NOT NULL AND step <> 'finalize' GROUP BY ALL)
SELECT step, count(*) AS run_count, avg(s) AS mean_seconds, median(s) AS median_seconds,
    quantile_cont(s, 0.95) AS p95_seconds, max(s) AS max_seconds
FROM times GROUP BY step"""


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished runs with no events for over an hour, along with their last step."""
    return runs.find_stalled_runs(read_table(spark, data_dir, "run_events"))


STALLED_RUNS_SQL = """
SELECT ingestion_id, last(status ORDER BY seq) AS last_status, last(step ORDER BY seq) AS last_step,
    max(event_time) AS last_seen_at
FROM run_events GROUP BY ingestion_id
HAVING last_step <> 'finalize' AND (last_seen_at IS NULL
    OR epoch_us(last_seen_at) + 3600000000 < (SELECT epoch_us(max(event_time)) FROM run_events))"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads that ran concurrently with others, with their overlap counts."""
    return ledger.count_overlapping_runs(read_table(spark, data_dir, "ingestions"))


OVERLAPPING_RUNS_SQL = """
WITH runs AS (SELECT * FROM ingestions WHERE started_at < finished_at)
SELECT a.id, count(*) AS overlap_count,
    count(*) FILTER (b.started_at <= a.started_at) AS running_at_start
FROM runs AS a JOIN runs AS b
    ON a.id <> b.id AND b.started_at < a.finished_at AND a.started_at < b.finished_at
GROUP BY a.id"""


def daily_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by day: load counts, failures, row counts and rejection rate."""
    return ledger.compute_daily_health(read_table(spark, data_dir, "ingestions"))


DAILY_HEALTH_SQL = f"""
SELECT {sql.utc("created_at")}::DATE AS load_date, count(*) AS load_count,
    count(*) FILTER (status = 'completed') AS completed_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    count(*) FILTER (status NOT IN ('completed', 'failed')) AS open_count,
    {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in ledger.COUNTER_COLUMNS)},
    coalesce(sum(rows_rejected), 0) / nullif(sum(rows_received), 0) AS reject_share
FROM ingestions GROUP BY 1"""
