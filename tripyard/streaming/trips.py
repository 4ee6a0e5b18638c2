"""Streaming jobs that maintain trip tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.operators.corrections import get_latest_versions
from tripyard.operators.messages import with_terminal_status
from tripyard.plans.warehouse import LOAD_ID_KEY, TRIP_ID_KEY, with_trip_month
from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize
from tripyard.sources.store import Transaction, Table
from tripyard.streaming.base import StoredStream


class TripMergeStream(StoredStream):
    """Upsert a stream of corrections into a trips table, keeping the latest version of each trip.

    Uses merge-on-read because the cost of rewriting data files on every micro-batch would scale
    with table size. Each batch only appends its latest versions to a staging table. Every
    ``fold_every`` batches, these are merged into the base table by soft-deleting the existing rows
    and appending the latest versions. No file is rewritten until :meth:`compact` is called.
    """

    name = "merged_trips"
    _SETTLED = Table(
        name,
        schemas.schema(schemas.TRIP_UPDATES, trip_month=schemas.DATE),
        partition_by="trip_month",
        withdrawn_by=(TRIP_ID_KEY,),
    )
    _RECENT = Table("recent_versions", schemas.TRIP_UPDATES)

    def __init__(self, spark: SparkSession, path: str, merge_interval: int = 16):
        super().__init__(spark, path)
        self.fold_every = merge_interval

    def seed(self, trips_df: DataFrame) -> None:
        """Load the initial raw trips before the stream first starts. Later calls are no-ops."""
        with self.store.change() as txn:
            if not txn.parts(self._SETTLED):
                initial_df = trips_df.withColumn(
                    "update_id", F.lit(None).cast(schemas.LONG)
                )
                txn.append(self._SETTLED, with_trip_month(initial_df))

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.to(schemas.TRIP_UPDATES)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(self._RECENT, get_latest_versions(batch_df))
        if len(txn.parts(self._RECENT)) >= self.fold_every:
            updates_df = txn.read(self._RECENT)
            matched_df = Lookup(updates_df.select("id"), ["id"]).matches_in(
                txn.read(self._SETTLED)
            )
            txn.withdraw(self._SETTLED, updates_df.select("id").distinct())
            txn.append(
                self._SETTLED, with_trip_month(self._winners(matched_df, updates_df))
            )
            txn.drop(self._RECENT, txn.parts(self._RECENT))

    def compact(self) -> None:
        """Purge soft-deleted rows from the data files. Call only while the job is stopped."""
        with self.store.change() as txn:
            txn.purge(self._SETTLED)

    def current(self) -> DataFrame:
        snapshot = self.store.snapshot()
        base_df = snapshot.read(self._SETTLED)
        updates_df = snapshot.read(self._RECENT)
        updates_lookup = Lookup(updates_df.select("id"), ["id"])
        unchanged_df = updates_lookup.join(base_df, "left_anti").to(schemas.RAW_TRIPS)
        latest_df = self._winners(updates_lookup.join(base_df, "left_semi"), updates_df)
        return unchanged_df.union(latest_df.to(schemas.RAW_TRIPS))

    @staticmethod
    def _winners(base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_versions(updates_df.unionByName(base_df.drop("trip_month")))


class CompletedTripsStream(StoredStream):
    """Buffer trips until a status message reports that their load has completed.

    Takes two input streams, raw trips and status messages, and either may lag the other by any
    amount of time. Each batch only looks up its own IDs in the stored tables, which are sorted by
    load ID; it never shuffles, broadcasts or rewrites the full tables.
    """

    name = "completed_trips"
    _RELEASED = Table(name, schemas.RAW_TRIPS)
    _WAITING = Table(
        "waiting_trips",
        schemas.RAW_TRIPS,
        sort_by=LOAD_ID_KEY,
        withdrawn_by=(LOAD_ID_KEY,),
    )
    _COMPLETED = Table(
        "completed_loads",
        schemas.schema(ingestion_id=schemas.STRING),
        sort_by=LOAD_ID_KEY,
    )

    def prepare(self, trips_df: DataFrame, messages_df: DataFrame) -> DataFrame:
        """Union trips with load completion events, which are identified by a null trip ID."""
        completions_df = (
            with_terminal_status(messages_df)
            .where("ending = 'completed'")
            .select("ingestion_id")
        )
        return trips_df.unionByName(completions_df, allowMissingColumns=True)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        completions_df = batch_df.where("id IS NULL").select("ingestion_id").distinct()
        completions_df = txn.read(
            self._COMPLETED, txn.append(self._COMPLETED, completions_df).result()
        )
        released_df = materialize(
            Lookup(completions_df, LOAD_ID_KEY).matches_in(txn.read(self._WAITING))
        )
        if not released_df.isEmpty():
            txn.withdraw(self._WAITING, released_df.select("ingestion_id").distinct())

        trips_df = batch_df.where("id IS NOT NULL")
        loads_lookup = Lookup(trips_df.select("ingestion_id").distinct(), LOAD_ID_KEY)
        completed_loads_df = loads_lookup.matches_in(
            txn.read(self._COMPLETED)
        ).distinct()
        completed_lookup = loads_lookup.narrowed_to(materialize(completed_loads_df))
        txn.append(
            self._RELEASED,
            completed_lookup.join(trips_df, "left_semi").unionByName(released_df),
        )
        txn.append(self._WAITING, completed_lookup.join(trips_df, "left_anti"))
        for table in (self._COMPLETED, self._WAITING, self._RELEASED):
            txn.consolidate(table)

    def current(self) -> DataFrame:
        return self.store.read(self._RELEASED)

    def waiting(self) -> DataFrame:
        """Return the buffered trips whose load has not reported completion yet."""
        return self.store.read(self._WAITING)
