"""Shared query startup and exactly-once micro-batch processing for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripyard.sources.scratch import scratch_scope
from tripyard.sources.store import Transaction, Store, Table


def start_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval; without it, the query processes available input and stops.
    The checkpoint is inside the store, so the two are moved, copied and deleted together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{store.path}/_checkpoints/{name}"
    ).start()


class StoredStream(ABC):
    """A streaming job that writes its results to the store at ``path``.

    Each micro-batch id is committed atomically with the batch's output. If Spark replays the batch
    after a failure, it is detected and skipped.
    """

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations, which Spark plans together with the scan."""

    @abstractmethod
    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Write the output of one prepared micro-batch within ``txn``."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the current result. Safe to call at any time, even while the job is running."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        Without a trigger interval ``every`` (such as ``"1 minute"``), it stops once caught up.
        """
        return start_batches(
            self.prepare(*streams), self.store, self.name, self.commit, every
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch unless it has already been committed."""
        marker_key = f"{self.name}_batch"
        with scratch_scope(self.store.spark), self.store.change() as txn:
            if batch_id > txn.marks.get(marker_key, -1):
                self.apply(txn, batch_df)
                txn.marks[marker_key] = batch_id


class MergingStream(StoredStream):
    """A job that stores partial aggregates for each batch, which can be merged in any order."""

    table: ClassVar[Table]

    @abstractmethod
    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates from ``table`` into the fewest equivalent rows."""

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one prepared micro-batch into rows of ``table``."""
        return self.merge(batch_df)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(self.table, self.summarize(batch_df))
        txn.consolidate(self.table, self.merge)

    def current(self) -> DataFrame:
        return self.merge(self.store.read(self.table))
