"""Ingestion job: load CSV files into raw, staging and the marts, then update the ledger.

Loads are batched, so a thousand files take the same few Spark jobs as one. No state is held in
memory between steps: each step derives its work from the stored events of the open loads. After a
crash or cluster loss, rerunning the job completes them without losing or duplicating trips.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import timestamp_literal, to_micros
from tripyard.operators.ledger import COUNTER_COLUMNS
from tripyard.operators.parsing import (
    PROGRESS_BATCH_SIZE,
    get_accepted_trips,
    get_rejected_records,
)
from tripyard.operators.reports import region_averages
from tripyard.plans import refresh
from tripyard.plans.diagnosis import (
    error_message,
    get_first_fatal_errors,
    get_validation_errors,
)
from tripyard.plans.load_events import (
    build_event,
    build_failure_event,
    build_next_events,
    get_open_loads,
    build_progress_events,
)
from tripyard.plans.quarantine import validate_and_materialize
from tripyard.plans.repairs import soft_delete_loads
from tripyard.plans.tracking import store_events
from tripyard.plans.warehouse import (
    LEDGER,
    MARTS,
    OPEN_EVENTS,
    RAW,
    REJECTS,
    STAGED,
    STATUS_EVENTS,
    Mart,
    Warehouse,
    get_known_load_ids,
    with_trip_month,
)
from tripyard.scaling.lookup import Lookup
from tripyard.sources.landing import MAX_FILES_PER_BATCH, LandingFolder
from tripyard.sources.scratch import materialize, scratch_scope
from tripyard.sources.store import Transaction, ConcurrentChangeError, Snapshot

# The layers that a load passes through, in order.
PIPELINE_STAGES = (RAW.name, STAGED.name, *(mart.name for mart in MARTS))

_BATCHES_STARTED = "load_batches_started"
# Trips in months below this share of the batch are rebalanced before writing.
_MAIN_MONTH_SHARE = 0.1
_MAX_ERROR_CHARS = 2_000
# Substrings of Spark and JVM errors that indicate a cancelled job or an interrupted thread.
_INTERRUPTION_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "InterruptedException",
    "InterruptedIOException",
    "ClosedByInterruptException",
)

_log = logging.getLogger(__name__)


class Ingestion:
    """Loads files from a landing directory into a warehouse.

    Each load writes its valid records atomically. Records with an unparsable point are rejected and
    the load continues. Any other validation error fails the load, unless ``strict`` is off, in which
    case those records are rejected too. Invalid records are always written to the rejects table.

    If a step raises an error, the loads at that step are marked failed and their trips are removed
    from all layers; :meth:`retry_failed` reruns them. ``gate`` is a data quality hook that can raise
    to trigger this. It receives the name of each layer in :data:`PIPELINE_STAGES` and the snapshot
    about to be committed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        strict: bool = True,
        loads_per_batch: int = MAX_FILES_PER_BATCH,
        progress_every: int = PROGRESS_BATCH_SIZE,
        gate: Callable[[str, Snapshot], None] = lambda layer, snapshot: None,
    ):
        if not 0 < loads_per_batch <= MAX_FILES_PER_BATCH:
            raise ValueError(
                f"loads_per_batch must be between 1 and {MAX_FILES_PER_BATCH}"
            )
        self.warehouse = warehouse
        self.landing = LandingFolder(warehouse.spark, landing_dir)
        self.strict = strict
        self.loads_per_batch = loads_per_batch
        self.progress_every = progress_every
        self._gate = gate
        self._store = warehouse.store

    def run(
        self, requests: DataFrame | None = None, stop_after: str | None = None
    ) -> None:
        """Submit ``requests``, if any, and process all open loads to completion.

        If ``stop_after`` names one of :data:`PIPELINE_STAGES`, the loads stay open after that layer
        is written, and the next run resumes from there.
        """
        if stop_after not in (None, *PIPELINE_STAGES):
            raise ValueError(f"stop_after must be one of {', '.join(PIPELINE_STAGES)}")
        layers = (
            PIPELINE_STAGES[: PIPELINE_STAGES.index(stop_after) + 1]
            if stop_after
            else PIPELINE_STAGES
        )
        if requests is not None:
            self.submit(requests)
        if not self._store.snapshot().parts(OPEN_EVENTS):
            return
        self._load_waiting()
        if STAGED.name in layers:
            self._stage()
        self._aggregate([mart for mart in MARTS if mart.name in layers])
        if stop_after is None:
            self._finalize()

    def run_file(self, file_path: str) -> Row:
        """Load one file under a new id and return its ledger entry."""
        ingestion_id = self.submit_file(file_path)
        self.run()
        return self.warehouse.load_status(ingestion_id)

    def submit_file(self, file_path: str) -> str:
        """Create a pending load for one file and return its new id."""
        request = create_requests(self.warehouse.spark, [file_path])
        self.submit(request)
        return request.first().ingestion_id

    def submit(self, requests: DataFrame) -> None:
        """Create a pending load for each new ``ingestion_id, file_path, requested_at`` request.

        Safe to call while another process is running the job.
        """
        while True:
            with suppress(ConcurrentChangeError):
                with self._store.change(only_queues=True) as txn:
                    _open_loads(
                        txn,
                        _filter_new_requests(txn, requests).withColumn(
                            "seq", F.lit(-1)
                        ),
                    )
                return

    def retry_failed(self) -> None:
        """Soft-delete each failed load's leftover rows and rerun it under its original id."""
        with scratch_scope(self.warehouse.spark), self._store.change() as txn:
            entries = txn.read(LEDGER).where("status = 'failed'")
            failed = entries.selectExpr(
                "id ingestion_id", "file_path", "created_at requested_at"
            )
            failed = materialize(
                failed.join(txn.read(OPEN_EVENTS), "ingestion_id", "left_anti")
            )
            failed_ids = Lookup(failed.select("ingestion_id"), ["ingestion_id"])
            if not failed_ids.is_empty():
                history = failed_ids.matches_in(txn.read(STATUS_EVENTS)).groupBy(
                    "ingestion_id"
                )
                last_seqs = history.agg(F.max("seq").alias("seq"))
                _open_loads(
                    txn,
                    failed.join(last_seqs, "ingestion_id", "left").fillna({"seq": -1}),
                )
                txn.withdraw(REJECTS, failed_ids.table)
                soft_delete_loads(txn, failed)
        self.run()

    def _load_waiting(self) -> None:
        may_have_more = True
        while may_have_more:
            with scratch_scope(self.warehouse.spark):
                may_have_more = self._load_batch()

    def _load_batch(self) -> bool:
        """Validate and load the oldest waiting requests; return whether more may remain."""
        with self._store.change() as txn:
            waiting = (
                get_open_loads(txn)
                .where("is_waiting")
                .orderBy("requested_at", "ingestion_id")
            )
            with_location = waiting.withColumn(
                "location", self.landing.locate("file_path")
            )
            with_location = with_location.select(
                "ingestion_id", "seq", "file_path", "location"
            )
            loads = _materialize_in_memory(with_location.limit(self.loads_per_batch))
            locations = [load.location for load in loads.select("location").collect()]
            if not locations:
                return False
            batch_id = txn.marks[_BATCHES_STARTED] = (
                txn.marks.get(_BATCHES_STARTED, 0) + 1
            )
            run_ref = F.lit(
                f"{self.warehouse.spark.sparkContext.applicationId}/{batch_id}"
            )
            start_events = (
                build_event("register", run_ref=run_ref),
                build_event("validate"),
            )
            _append_events(txn, build_next_events(loads, *start_events))
        loads = loads.withColumn("seq", F.col("seq") + len(start_events))

        with self._failing_on_error(("validate", "load"), among=loads):
            inspection = self.landing.inspect(locations)
            validated = _materialize_in_memory(
                _with_error(loads, get_validation_errors(inspection), "location")
            )
            with self._continuing(batch_id) as txn:
                _append_events(
                    txn,
                    build_next_events(
                        validated, build_event("load"), or_fail="validate"
                    ),
                )
            valid_loads = (
                validated.where("error IS NULL")
                .drop("error")
                .withColumn("seq", F.col("seq") + 1)
            )
            with_file_no = valid_loads.join(inspection.file_numbers(), "location")
            self._store_trips(
                batch_id,
                with_file_no,
                validate_and_materialize(inspection.records(file_key="file_no")),
            )
        return len(locations) == self.loads_per_batch

    def _store_trips(
        self, batch_id: int, loads: DataFrame, validated: DataFrame
    ) -> None:
        """Report progress, then commit the trips, rejects and end-of-step events atomically."""
        row_counts = validated.groupBy("file_no").agg(
            F.expr("count_if(reject_reason IS NULL) AS rows_loaded"),
            F.count("reject_reason").alias("rows_rejected"),
        )
        fatal_errors = get_first_fatal_errors(validated, "file_no").where(
            F.lit(self.strict)
        )
        checked_loads = _with_error(loads, fatal_errors, "file_no")
        results = _materialize_in_memory(
            checked_loads.join(row_counts, "file_no", "left").fillna(0)
        )
        results = results.withColumn(
            "full_batches",
            F.expr(f"if(error IS NULL, rows_loaded div {self.progress_every}, 0)"),
        )
        if results.where("full_batches > 0").first():
            with self._continuing(batch_id) as txn:
                txn.append(
                    OPEN_EVENTS, build_progress_events(results, self.progress_every)
                )
        results = results.withColumn("seq", F.col("seq") + F.col("full_batches"))

        succeeded = F.broadcast(
            results.where("error IS NULL").select("file_no", "ingestion_id")
        )
        attempted = F.broadcast(results.select("file_no", "ingestion_id", "file_path"))
        count_fields = {name: F.col(name) for name in ("rows_loaded", "rows_rejected")}
        end_events = build_next_events(
            results,
            build_event("load", **count_fields),
            build_event("staging"),
            or_fail="load",
        )
        with self._continuing(batch_id) as txn:
            _append_events(txn, end_events)
            txn.append(
                REJECTS, get_rejected_records(validated).join(attempted, "file_no")
            )
            _append_new_trips(
                txn, get_accepted_trips(validated).join(succeeded, "file_no")
            )
            txn.consolidate(REJECTS)
            self._gate(RAW.name, txn)

    @contextmanager
    def _continuing(self, batch_id: int) -> Iterator[Transaction]:
        """Open a transaction for a running batch; raise if another job has taken over its loads."""
        with self._store.change() as txn:
            if txn.marks[_BATCHES_STARTED] != batch_id:
                raise ConcurrentChangeError(
                    f"another job is loading into {self._store.path}"
                )
            yield txn

    def _stage(self) -> None:
        """Stage newly loaded trips and advance their loads to the marts step."""
        with self._failing_on_error(("staging",)), self._store.change() as txn:
            refresh.stage_new_trips(txn)
            staged_loads = get_open_loads(txn).where(
                "step = 'staging' AND error IS NULL"
            )
            txn.append(
                OPEN_EVENTS, build_next_events(staged_loads, build_event("marts"))
            )
            self._gate(STAGED.name, txn)

    def _aggregate(self, marts: Sequence[Mart]) -> None:
        with self._failing_on_error(("marts",)), self._store.change() as txn:
            for mart in marts:
                refresh.aggregate_new_trips(txn, [mart])
                self._gate(mart.name, txn)

    @contextmanager
    def _failing_on_error(
        self, steps: Sequence[str], among: DataFrame | None = None
    ) -> Iterator[None]:
        """Catch an error and mark the loads currently at any of ``steps`` as failed.

        If the job is interrupted, is superseded by another job, or cannot record the failure, its
        loads stay open for the next run instead.
        """
        try:
            yield
        except Exception as error:
            if _is_interruption(error):
                raise
            _log.exception("failing the loads at step %s", " or ".join(steps))
            with scratch_scope(self.warehouse.spark), self._store.change() as txn:
                loads = get_open_loads(txn).where(
                    F.isnull("error") & F.col("step").isin(*steps)
                )
                if among is not None:
                    loads = loads.join(among, "ingestion_id", "left_semi")
                message = f"{type(error).__name__}: {error}"[:_MAX_ERROR_CHARS]
                _fail_loads(txn, materialize(loads.withColumn("error", F.lit(message))))

    def _finalize(self) -> None:
        """Close loads that have failed or reached both marts, and write their ledger entries."""
        with scratch_scope(self.warehouse.spark), self._store.change() as txn:
            marts_current = all(refresh.is_current(txn, mart) for mart in MARTS)
            finished = get_open_loads(txn).where(
                f"error IS NOT NULL OR step = 'marts' AND {marts_current}"
            )
            events = txn.read(OPEN_EVENTS)
            remaining_events = events.join(finished, "ingestion_id", "left_anti")
            txn.replace(OPEN_EVENTS, txn.parts(OPEN_EVENTS), remaining_events)
            terminal_events = build_next_events(
                finished, build_event("finalize"), or_fail="finalize"
            )
            store_events(
                txn,
                events.join(finished, "ingestion_id", "left_semi").union(
                    terminal_events
                ),
            )


def create_requests(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    """Create a load request with a new id for each file."""
    requests = {
        "ingestion_id": pa.array([str(uuid.uuid4()) for _ in file_paths], pa.string()),
        "file_path": pa.array(file_paths, pa.string()),
    }
    return spark.createDataFrame(pa.table(requests)).withColumn("requested_at", F.now())


def ingest(
    requests: DataFrame, landing_dir: str, warehouse_dir: str, strict: bool = True
) -> DataFrame:
    """Load the requested files and return the outcome of each request."""
    warehouse = Warehouse(requests.sparkSession, warehouse_dir)
    Ingestion(warehouse, landing_dir, strict).run(requests)
    return build_load_report(warehouse).join(requests, "ingestion_id", "left_semi")


def ingest_and_average(
    requests: DataFrame, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load the requested files and return each region's weekly average from the weekly mart."""
    warehouse = Warehouse(requests.sparkSession, warehouse_dir)
    Ingestion(warehouse, landing_dir).run(requests)
    return region_averages(warehouse.table("weekly_trips"))


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return each load's file, status, counters and the step where its last attempt failed."""
    failures = (
        warehouse.table("status_events")
        .where("status = 'failed'")
        .groupBy("ingestion_id")
    )
    failures = failures.agg(
        F.expr("max_by(step, struct(step != 'finalize', seq)) AS step")
    )
    return (
        warehouse.table("ledger")
        .withColumnRenamed("id", "ingestion_id")
        .join(failures, "ingestion_id", "left")
        .withColumn("failed_step", F.when(F.col("status") == "failed", F.col("step")))
        .select("ingestion_id", "file_path", "status", "failed_step", *COUNTER_COLUMNS)
    )


def _is_interruption(error: Exception) -> bool:
    """Return whether the job was cancelled (e.g. its stream stopped) or superseded by another."""
    if isinstance(error, InterruptedError | ConcurrentChangeError):
        return True
    return any(marker in str(error) for marker in _INTERRUPTION_MARKERS)


def _materialize_in_memory(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame on the driver. Expects at most one small row per load in a batch."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def _append_events(txn: Transaction, events: DataFrame) -> None:
    """Append a batch's events in a single task. Expects only a few events per load."""
    txn.append(OPEN_EVENTS, events.coalesce(1))


def _open_loads(txn: Transaction, loads: DataFrame) -> None:
    create_event = build_event(
        "create", event_time=F.col("requested_at"), file_path=F.col("file_path")
    )
    txn.append(OPEN_EVENTS, build_next_events(loads, create_event))


def _fail_loads(txn: Transaction, loads: DataFrame) -> None:
    """Mark loads as failed at their ``step``, rolling back any loaded trips and row counts."""
    loaded = loads.where("NOT is_waiting")
    waiting = loads.where("is_waiting")
    if not loaded.isEmpty():
        soft_delete_loads(txn, loaded)
    reset_event = build_event("load", rows_loaded=F.lit(0), rows_rejected=F.lit(0))
    failure_event = build_failure_event(F.col("step"))
    events = build_next_events(loaded, reset_event, failure_event).union(
        build_next_events(waiting, failure_event)
    )
    txn.append(OPEN_EVENTS, events)


def _filter_new_requests(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Deduplicate requests and drop known ids. A semi join shrinks the ledger side first."""
    existing_ids = get_known_load_ids(snapshot).join(
        requests, "ingestion_id", "left_semi"
    )
    return requests.dropDuplicates(["ingestion_id"]).join(
        existing_ids, "ingestion_id", "left_anti"
    )


def _with_error(loads: DataFrame, errors: DataFrame, join_key: str) -> DataFrame:
    joined = loads.join(errors, join_key, "left")
    return joined.select(*loads.columns, error_message().alias("error"))


def _append_new_trips(txn: Transaction, trips: DataFrame) -> None:
    """Append trips to raw with new ids and a load time later than any already stored.

    Each task writes one file per month in its data. To avoid small files, late-arriving trips are
    rebalanced by month, while trips in the batch's main months are written without a shuffle.
    """
    trips = with_trip_month(trips)
    # Safe to collect: one row per calendar month.
    month_counts = dict(trips.groupBy(F.unix_date("trip_month")).count().collect())
    main_months = [
        month
        for month in month_counts
        if month_counts[month] >= _MAIN_MONTH_SHARE * sum(month_counts.values())
    ]
    if len(main_months) < len(month_counts):
        is_main_month = F.unix_date("trip_month").isin(main_months)
        trips = trips.where(is_main_month).union(
            trips.where(~is_main_month).hint("rebalance", "trip_month")
        )

    now = to_micros(datetime.now(timezone.utc))
    loaded_at = max(now, (refresh.newest_stored(txn) or 0) + 1)
    new_id = (
        F.monotonically_increasing_id() + txn.marks.get(refresh.LAST_TRIP_ID, 0) + 1
    )
    trips = trips.withColumns(
        {"id": new_id, "ingested_at": timestamp_literal(loaded_at)}
    )
    if new_parts := txn.append(RAW, trips, loaded_at).result():
        txn.marks[RAW.name] = loaded_at
        txn.marks[refresh.LAST_TRIP_ID] = refresh.get_load_bounds(
            txn.read(RAW, new_parts)
        ).last_id
