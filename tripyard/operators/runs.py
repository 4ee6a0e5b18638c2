"""Reconstruct ingestion run history from status events.

Events within a run are ordered only by ``seq`` and may be delivered more than once. A single run
can be very long, so runs are aggregated or sliced by ``seq`` instead of being windowed as a whole.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.times import MICROSECOND
from tripyard.operators.ledger import LOAD_STEP_END_CONDITION, TERMINAL_STATUSES
from tripyard.scaling.percentiles import describe
from tripyard.scaling.windows import with_group_aggregates
from tripyard.sources.scratch import materialize

EVENT_KEY = ["ingestion_id", "seq"]

_EVENTS_PER_SLICE = 1 << 14


def take_until_first(events: DataFrame, condition: Column) -> DataFrame:
    """Return each run's deduplicated events up to and including the first ``condition`` match."""
    end_seq = (F.min, F.when(condition, F.col("seq")))
    with_end_seq = with_group_aggregates(
        events.distinct(), ["ingestion_id"], _slice_index(), _ending=end_seq
    )
    return with_end_seq.where("_ending IS NULL OR seq <= _ending").drop("_ending")


def take_until_terminal(events: DataFrame) -> DataFrame:
    """Return each run's events up to and including its first ``completed`` or ``failed``."""
    return take_until_first(events, F.col("status").isin(*TERMINAL_STATUSES))


def get_run_outcomes(events: DataFrame) -> DataFrame:
    """Return the outcome of each run's latest attempt, with the failed step and error, if any."""
    is_relevant = "step IN ('register', 'finalize') OR status = 'failed'"
    # Other events only show that the run exists, so they deduplicate to one row with a null seq.
    event = F.when(
        F.expr(is_relevant), F.struct("seq", "status", "step", "error", "event_time")
    )
    relevant_events = (
        events.withColumn("event", event).select("ingestion_id", "event.*").distinct()
    )
    with_last_start = with_group_aggregates(
        relevant_events,
        ["ingestion_id"],
        _slice_index(),
        last_start=(F.max, F.expr("if(step = 'register', seq, NULL)")),
    )

    def seq_in_latest_attempt(condition: str) -> Column:
        return F.expr(f"if({condition} AND seq >= ifnull(last_start, seq), seq, NULL)")

    runs = with_last_start.groupBy("ingestion_id").agg(
        F.expr("count_if(step = 'register') AS attempts"),
        F.min_by(
            F.struct("step", "error"), seq_in_latest_attempt("status = 'failed'")
        ).alias("bad"),
        F.max_by(
            F.struct("event_time"), seq_in_latest_attempt("step = 'finalize'")
        ).alias("last"),
    )
    return runs.selectExpr(
        "ingestion_id",
        "attempts",
        "if(bad IS NULL, if(last IS NULL, 'unfinished', 'completed'), 'failed') AS outcome",
        "bad.step AS failed_step",
        "bad.error AS error",
        "last.event_time AS finished_at",
    )


def get_attempt_outcomes(events: DataFrame) -> DataFrame:
    """Return the outcome of every finished load attempt. Each ``create`` event starts an attempt.

    Only a run's few start, row count, failure and end events are shuffled to a single task.
    """
    relevant_events = events.where(
        f"step IN ('create', 'finalize') OR status = 'failed' OR {LOAD_STEP_END_CONDITION}"
    ).distinct()
    run_window = Window.partitionBy("ingestion_id").orderBy("seq")
    attempt_number = F.expr("count_if(step = 'create')").over(run_window)
    row_counts = F.struct("rows_loaded", "rows_rejected")
    return (
        relevant_events.withColumn("attempt", attempt_number.cast("int"))
        .groupBy("ingestion_id", "attempt")
        .agg(
            F.expr("max(if(step = 'finalize', status, NULL)) AS status"),
            F.expr("min_by(step, if(status = 'failed', seq, NULL)) AS failed_step"),
            F.max_by(
                row_counts, F.expr(f"if({LOAD_STEP_END_CONDITION}, seq, NULL)")
            ).alias("counted"),
        )
        .where("status IS NOT NULL")
        .selectExpr(
            *("ingestion_id", "attempt", "status", "failed_step"),
            "ifnull(counted.rows_loaded + counted.rows_rejected, 0) AS rows_received",
            "ifnull(counted.rows_loaded, 0) AS rows_loaded",
            "ifnull(counted.rows_rejected, 0) AS rows_rejected",
        )
    )


def find_stalled_runs(
    events: DataFrame, timeout: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return unfinished runs idle for longer than ``timeout`` as of the latest event overall."""
    latest_micros = events.agg(F.max(F.unix_micros("event_time"))).scalar()
    runs = events.groupBy("ingestion_id").agg(
        F.max_by("status", "seq").alias("last_status"),
        F.max_by("step", "seq").alias("last_step"),
        F.max("event_time").alias("last_seen_at"),
    )
    is_timed_out = (
        latest_micros - F.unix_micros("last_seen_at") > timeout // MICROSECOND
    )
    return runs.where("last_step != 'finalize'").where(
        F.isnull("last_seen_at") | is_timed_out
    )


def compute_step_durations(events: DataFrame) -> DataFrame:
    """Compute the ``seconds`` each run spent in each step, across all its attempts.

    An event lasts until the run's next timestamped event. Negative durations are clamped to 0.
    """
    timed_events = (
        events.where("event_time IS NOT NULL")
        .select(*EVENT_KEY, "step", F.unix_micros("event_time").alias("time"))
        .distinct()
        .withColumn("slice", _slice_index())
    )
    slice_window = Window.partitionBy("ingestion_id", "slice").orderBy("seq")
    run_window = Window.partitionBy("ingestion_id").orderBy("seq")
    intervals = timed_events.withColumns(
        {
            "until": F.lead("time").over(slice_window),
            "opens": F.row_number().over(slice_window) == 1,
        }
    )
    # A slice's last event ends at the next slice's first, so the run window needs only those rows.
    boundary_intervals = (
        intervals.where("opens OR until IS NULL")
        .withColumn("next_slice", F.lead("time").over(run_window))
        .where("until IS NULL")
        .withColumn("until", F.col("next_slice"))
    )
    return (
        intervals.unionByName(boundary_intervals, allowMissingColumns=True)
        .where("until IS NOT NULL AND step != 'finalize'")
        .groupBy("ingestion_id", "step")
        .agg(F.expr("sum(double(greatest(until - time, 0))) / 1e6 AS seconds"))
    )


def compute_step_statistics(events: DataFrame) -> DataFrame:
    """Compute each step's run count and mean, median, 95th percentile and maximum duration."""
    percentiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    stats = describe(
        materialize(compute_step_durations(events)), ["step"], "seconds", percentiles
    )
    return stats.selectExpr(
        "step",
        "count AS run_count",
        "mean AS mean_seconds",
        *percentiles,
        "max AS max_seconds",
    )


def _slice_index() -> Column:
    return F.expr(f"seq div {_EVENTS_PER_SLICE}")
