"""Table definitions and read API for the trip warehouse layers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard import schemas
from tripyard.functions.times import (
    from_micros,
    timestamp_literal,
    month_start,
    to_micros,
)
from tripyard.operators import marts, sketches
from tripyard.operators.ledger import TERMINAL_STATUSES, apply_events
from tripyard.sources.follow import GRACE_SECONDS, follow_until_terminal
from tripyard.sources.store import Snapshot, Store, Table


class UnknownLoadError(LookupError):
    """The ledger has no load with the given id."""

    def __init__(self, ingestion_id: str):
        super().__init__(f"no such load: {ingestion_id}")


@dataclass(frozen=True)
class Mart:
    """An aggregate of staged trips, stored as one set of partial aggregates per refresh.

    The table is partitioned by ``stamp``, which is ``max_ingested_at`` in epoch microseconds.
    """

    name: str
    partials: Table
    aggregate: Callable[..., DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def _define_partials_table(
    name: str, base_schema: StructType, *delete_keys: tuple[str, ...]
) -> Table:
    table_schema = schemas.schema(
        base_schema, max_ingested_at=schemas.TIMESTAMP, stamp=schemas.LONG
    )
    return Table(name, table_schema, partition_by="stamp", withdrawn_by=delete_keys)


def _define_monthly_table(
    name: str, base_schema: StructType, **options: tuple
) -> Table:
    table_schema = schemas.schema(base_schema, trip_month=schemas.DATE)
    return Table(name, table_schema, "trip_month", has_uneven_files=True, **options)


LOAD_ID_KEY = ("ingestion_id",)
TRIP_ID_KEY = ("id",)

RAW = _define_monthly_table("raw", schemas.RAW_TRIPS, withdrawn_by=(LOAD_ID_KEY,))
# Sorting by grid cell narrows Parquet page min/max ranges, so bounding box filters can skip pages.
STAGED = _define_monthly_table(
    "staged",
    schemas.STAGED_TRIPS,
    sort_by=("origin_grid",),
    withdrawn_by=(LOAD_ID_KEY, TRIP_ID_KEY),
)
REJECTS = Table("rejects", schemas.REJECTS, withdrawn_by=(LOAD_ID_KEY,))
LEDGER = Table("ledger", schemas.LEDGER, sort_by=("id",))
STATUS_EVENTS = Table(
    "status_events", schemas.RUN_EVENTS, sort_by=("ingestion_id", "seq")
)
# Events of in-progress loads. They move to the two tables above when a load finishes, so the
# ingestion job can find its remaining work without scanning the history.
OPEN_EVENTS = Table("open_events", schemas.RUN_EVENTS, partition_by="step")

TRIP_GROUPS = Mart(
    "trip_groups",
    _define_partials_table("group_partials", schemas.TRIP_GROUPS, marts.GROUP_KEY),
    marts.group_trips,
    marts.merge_groups,
)
WEEKLY_TRIPS = Mart(
    "weekly_trips",
    _define_partials_table("weekly_partials", schemas.WEEKLY_TRIPS),
    marts.count_weekly,
    marts.merge_weekly,
)
WEEKLY_ROUTES = Mart(
    "weekly_routes",
    _define_partials_table("route_partials", schemas.WEEKLY_ROUTES),
    sketches.summarize_routes,
    sketches.merge_route_summaries,
)

# The marts that every load refreshes. Route summaries are refreshed only on demand.
MARTS = (TRIP_GROUPS, WEEKLY_TRIPS)


def with_trip_month(trips: DataFrame) -> DataFrame:
    """Add ``trip_month``, the partition column of the raw and staged tables."""
    return trips.withColumn("trip_month", month_start("trip_datetime"))


def get_known_load_ids(state: Snapshot) -> DataFrame:
    """Return the ``ingestion_id`` of every open or finished load. May contain duplicates."""
    return (
        state.read(OPEN_EVENTS)
        .select("ingestion_id")
        .union(state.read(LEDGER).select("id"))
    )


def _ledger(state: Snapshot, only: str | None = None) -> DataFrame:
    """Return the ledger with open events applied, optionally filtered to the load id ``only``."""
    entries = state.read(LEDGER)
    events = state.read(OPEN_EVENTS)
    if only is not None:
        entries = entries.where(F.col("id") == only)
        events = events.where(F.col("ingestion_id") == only)
    return apply_events(entries, events) if state.parts(OPEN_EVENTS) else entries


def _read_status_events(state: Snapshot) -> DataFrame:
    return state.read(STATUS_EVENTS).union(state.read(OPEN_EVENTS))


LAYERS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "raw": lambda state: state.read(RAW),
    "rejects": lambda state: state.read(REJECTS),
    "staged": lambda state: state.read(STAGED),
    "group_partials": lambda state: state.read(TRIP_GROUPS.partials).drop("stamp"),
    "trip_groups": lambda state: TRIP_GROUPS.merge(state.read(TRIP_GROUPS.partials)),
    "weekly_partials": lambda state: state.read(WEEKLY_TRIPS.partials).drop("stamp"),
    "weekly_trips": lambda state: WEEKLY_TRIPS.merge(state.read(WEEKLY_TRIPS.partials)),
    "route_partials": lambda state: state.read(WEEKLY_ROUTES.partials).drop("stamp"),
    "ledger": _ledger,
    "status_events": _read_status_events,
}


class Warehouse:
    """A trip warehouse rooted at a directory, which need not exist yet.

    The jobs that write to it are in :mod:`tripyard.plans`. Returned DataFrames read a
    point-in-time snapshot and do not reflect later commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path)

    def table(self, name: str) -> DataFrame:
        """Read one of :data:`LAYERS` by name."""
        if name not in LAYERS:
            raise ValueError(f"no layer {name!r}; there are {', '.join(LAYERS)}")
        return LAYERS[name](self.store.snapshot())

    def sql(self, sql_text: str, **parameters: object) -> DataFrame:
        """Run SQL against the layers, registered as temporary views of a single snapshot."""
        state = self.store.snapshot()
        for name, read_layer in LAYERS.items():
            read_layer(state).createOrReplaceTempView(name)
        return self.spark.sql(sql_text, parameters)

    def trips_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return raw trips with a trip time in ``[start, end)``, pruning other month partitions."""
        first_date, last_date = (
            from_micros(m).date() for m in (to_micros(start), to_micros(end) - 1)
        )
        trip_time = F.col("trip_datetime")
        return (
            self.store.read(RAW)
            .where(F.col("trip_month").between(first_date.replace(day=1), last_date))
            .where(
                (trip_time >= timestamp_literal(start))
                & (trip_time < timestamp_literal(end))
            )
        )

    def high_water_mark(self, layer: str) -> datetime:
        """Return the latest load time a layer has processed, or the epoch if there is none."""
        return from_micros(self.store.snapshot().marks.get(layer, 0))

    def load_status(self, ingestion_id: str) -> Row:
        """Return the current ledger entry for a load."""
        entry = _ledger(self.store.snapshot(), only=ingestion_id).first()
        if entry is None:
            raise UnknownLoadError(ingestion_id)
        return entry

    def follow(
        self, ingestion_id: str, grace_seconds: float = GRACE_SECONDS
    ) -> Iterator[Row]:
        """Stream the status events of a load's latest attempt until it completes or fails.

        Out-of-order events are buffered for up to ``grace_seconds`` to let earlier ones arrive.
        """
        self.load_status(ingestion_id)
        matches_load = F.col("ingestion_id") == ingestion_id
        create_events = self.table("status_events").where(
            matches_load & (F.col("step") == "create")
        )
        first_seq = create_events.agg(F.max("seq")).first()[0] or 0

        def read_attempt_events(state: Snapshot) -> DataFrame:
            events = _read_status_events(state).where(
                matches_load & (F.col("seq") >= first_seq)
            )
            return events.withColumn(
                "is_terminal", F.col("status").isin(*TERMINAL_STATUSES)
            )

        return follow_until_terminal(
            self.store, read_attempt_events, first_seq, grace_seconds
        )
