"""Updates and reports for the ingestion ledger, which holds the current state of each load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import utc_date
from tripyard.scaling.windows import RunningAggregate, with_running_aggregates

LEDGER_STATUSES = ("pending", "running", "completed", "failed")
TERMINAL_STATUSES = ("completed", "failed")
COUNTER_COLUMNS = ("rows_received", "rows_loaded", "rows_rejected")

# Only the final event of the load step has both counts set.
LOAD_STEP_END_CONDITION = (
    "step = 'load' AND rows_loaded IS NOT NULL AND rows_rejected IS NOT NULL"
)


def apply_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert ``events`` into the ledger and return the result, with one row per load.

    Each field takes its value from the latest event, by ``seq``, of the step that sets it. A single
    aggregation finds those events regardless of duplicates or input order, so no replay is needed.
    """
    sets_status = "step IN ('create', 'register', 'finalize')"
    status_sql = "CASE step WHEN 'create' THEN 'pending' WHEN 'register' THEN 'running' ELSE status END"
    update_rules = {
        "created": ("step = 'create'", "file_path, event_time"),
        "started": ("step = 'register'", "run_ref, event_time"),
        "counted": (LOAD_STEP_END_CONDITION, "rows_loaded, rows_rejected"),
        "finished": ("step = 'finalize'", "error, event_time"),
        "moved": (sets_status, f"{status_sql} AS status"),
        "touched": (f"{sets_status} OR {LOAD_STEP_END_CONDITION}", "event_time"),
    }
    latest_events = events.groupBy(F.col("ingestion_id").alias("id")).agg(
        *(
            F.expr(f"max_by(struct({fields}), if({condition}, seq, NULL)) AS {name}")
            for name, (condition, fields) in update_rules.items()
        )
    )

    def build_field_sql(
        name: str, event_col: str, value: str, default: str = "NULL"
    ) -> str:
        return f"if({event_col} IS NULL, if(is_known, {name}, {default}), {value}) AS {name}"

    return (
        ledger.withColumn("is_known", F.lit(True))
        .join(latest_events, "id", "full")
        .selectExpr(
            "id",
            build_field_sql("file_path", "created", "created.file_path"),
            build_field_sql("status", "moved", "moved.status", "'pending'"),
            build_field_sql("run_ref", "started", "started.run_ref"),
            build_field_sql(
                "rows_received",
                "counted",
                "counted.rows_loaded + counted.rows_rejected",
                "0",
            ),
            build_field_sql("rows_loaded", "counted", "counted.rows_loaded", "0"),
            build_field_sql("rows_rejected", "counted", "counted.rows_rejected", "0"),
            build_field_sql("error_message", "finished", "finished.error"),
            build_field_sql("started_at", "started", "started.event_time"),
            build_field_sql("finished_at", "finished", "finished.event_time"),
            build_field_sql("created_at", "created", "created.event_time"),
            build_field_sql("updated_at", "touched", "touched.event_time"),
        )
    )


def compute_daily_health(ledger: DataFrame) -> DataFrame:
    """Compute load counts by outcome, row counts and the rejection rate per UTC creation date."""
    daily_stats = ledger.groupBy(utc_date("created_at").alias("load_date")).agg(
        F.count("*").alias("load_count"),
        F.expr("count_if(status = 'completed') AS completed_count"),
        F.expr("count_if(status = 'failed') AS failed_count"),
        F.expr(f"count(*) - count_if(status IN {TERMINAL_STATUSES}) AS open_count"),
        *(F.zeroifnull(F.sum(counter)).alias(counter) for counter in COUNTER_COLUMNS),
    )
    return daily_stats.withColumn(
        "reject_share", F.try_divide("rows_rejected", "rows_received")
    )


def count_overlapping_runs(ledger: DataFrame) -> DataFrame:
    """For each run with overlaps, count the runs it overlaps and those active when it started.

    A sweep line counts the runs started and ended so far, which avoids a self-join. A run overlaps
    every run that started before its end, except those that had ended by its start.
    """
    # On ties, ends sort first so that back-to-back runs do not overlap. The counts at a run's start
    # are read only after all simultaneous starts.
    end, start, after_start = range(3)
    sweep_events = ledger.where("started_at < finished_at").selectExpr(
        "id",
        f"stack(3, finished_at, {end}, started_at, {start}, started_at, {after_start})"
        " AS (time, kind)",
    )
    running_counts = with_running_aggregates(
        sweep_events,
        ["time", "kind", "id"],
        begun=RunningAggregate(sum, F.expr(f"int(kind = {start})")),
        ended=RunningAggregate(sum, F.expr(f"int(kind = {end})")),
    )
    return (
        running_counts.where(f"kind != {start}")
        .groupBy("id")
        .agg(
            F.expr(f"sum(if(kind = {end}, begun, -ended)) - 1 AS overlap_count"),
            F.expr(f"sum(if(kind = {end}, 0, begun - ended)) - 1 AS running_at_start"),
        )
        .where("overlap_count > 0")
    )
