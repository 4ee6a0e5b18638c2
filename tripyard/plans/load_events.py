"""Status events that the ingestion job uses to report progress and resume open loads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard import schemas
from tripyard.functions.times import timestamp_literal
from tripyard.operators.ledger import LOAD_STEP_END_CONDITION
from tripyard.operators.runs import EVENT_KEY
from tripyard.plans.warehouse import OPEN_EVENTS
from tripyard.sources.store import Snapshot

# The steps of a load, in order, and the status that each reports unless it fails.
STEP_STATUSES = {
    "create": "pending",
    "register": "running",
    "validate": "validating_csv",
    "load": "loading_raw",
    "staging": "running_staging",
    "marts": "running_marts",
    "finalize": "completed",
}

_EVENT_BODY_SCHEMA = StructType(
    [field for field in schemas.RUN_EVENTS if field.name not in EVENT_KEY]
)


def get_open_loads(snapshot: Snapshot) -> DataFrame:
    """Return each open load's latest ``seq`` and ``step``, and its ``error`` if it failed.

    ``is_waiting`` is true until the load fails or its trips are written to the raw table.
    """
    events_by_load = snapshot.read(OPEN_EVENTS).groupBy("ingestion_id")
    return events_by_load.agg(
        F.max("seq").alias("seq"),
        F.max_by("step", "seq").alias("step"),
        F.max("file_path").alias("file_path"),
        F.min_by("event_time", "seq").alias("requested_at"),
        F.max("error").alias("error"),
        F.expr(f"NOT bool_or(status = 'failed' OR {LOAD_STEP_END_CONDITION})").alias(
            "is_waiting"
        ),
    )


def build_event(step: str, /, **fields: Column) -> Column:
    """Build an event struct for ``step`` at the current time. ``fields`` override the defaults."""
    values = {
        "status": F.lit(STEP_STATUSES[step]),
        "step": F.lit(step),
        "event_time": timestamp_literal(datetime.now(timezone.utc)),
        **fields,
    }
    return F.struct(
        *(values.get(name, F.lit(None)) for name in _EVENT_BODY_SCHEMA.names)
    ).cast(_EVENT_BODY_SCHEMA)


def build_failure_event(step: Column) -> Column:
    """Build a failure event for ``step``, taking the reason from the load's ``error`` column."""
    return build_event(
        "finalize", status=F.lit("failed"), step=step, error=F.col("error")
    )


def build_progress_events(loads: DataFrame, batch_size: int) -> DataFrame:
    """Build an event with the cumulative row count for each of a load's ``full_batches``."""
    batch_number = F.explode(F.sequence(F.lit(1), "full_batches"))
    batches = loads.where("full_batches > 0").withColumn("number", batch_number)
    batches = batches.withColumn("seq", F.expr("seq + number - 1"))
    return build_next_events(
        batches, build_event("load", rows_loaded=F.col("number") * batch_size)
    )


def build_next_events(
    loads: DataFrame, *events: Column, or_fail: str | None = None
) -> DataFrame:
    """Build one row per load and event, with sequence numbers continuing from the load's ``seq``.

    If ``or_fail`` names a step, loads with an ``error`` get a failure event for that step instead.
    """
    event_array = F.array(*events)
    if or_fail:
        event_array = F.when(F.isnull("error"), event_array).otherwise(
            F.array(build_failure_event(F.lit(or_fail)))
        )
    exploded = loads.select(
        *EVENT_KEY, F.posexplode(event_array).alias("index", "event")
    )
    return exploded.selectExpr("ingestion_id", "seq + index + 1 AS seq", "event.*")
