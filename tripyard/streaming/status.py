"""Streaming views of load status and progress."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.payloads import extract_ingestion_id
from tripyard.operators.messages import with_terminal_status
from tripyard.plans.warehouse import (
    LOAD_ID_KEY,
    UnknownLoadError,
    Warehouse,
    get_known_load_ids,
)
from tripyard.scaling.lookup import Lookup
from tripyard.sources.follow import GRACE_SECONDS, follow_until_terminal
from tripyard.sources.store import Transaction, Snapshot, Table
from tripyard.streaming.base import MergingStream, StoredStream


class RunBoardStream(MergingStream):
    """Each load's latest step and progress, from a stream of typed status events.

    Each stored row covers up to 64 consecutive ``seq`` values of a run, with a bitmap of those
    seen. This deduplicates the event count without storing the events themselves.
    """

    name = "run_board"
    table = Table(
        name,
        schemas.schema(
            ingestion_id=schemas.STRING,
            seq_block=schemas.LONG,
            seen=schemas.LONG,
            last_seq=schemas.LONG,
            status=schemas.STRING,
            step=schemas.STRING,
            event_time=schemas.TIMESTAMP,
            progress_seq=schemas.LONG,
            rows_loaded=schemas.LONG,
        ),
    )
    _LATEST = (
        "max(last_seq) AS last_seq",
        "max_by(status, last_seq) AS status",
        "max_by(step, last_seq) AS step",
        "max_by(event_time, last_seq) AS event_time",
        "max(progress_seq) AS progress_seq",
        "max_by(rows_loaded, progress_seq) AS rows_loaded",
    )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.selectExpr(
            "*",
            "shiftright(seq, 6) AS seq_block",
            "shiftleft(1L, int(seq & 63)) AS seen",
            "seq AS last_seq",
            "if(rows_loaded IS NULL, NULL, seq) AS progress_seq",
        ).to(self.table.schema)

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        by_seq_block = partial_aggregates.groupBy("ingestion_id", "seq_block")
        return by_seq_block.agg(
            F.bit_or("seen").alias("seen"), *map(F.expr, self._LATEST)
        )

    def current(self) -> DataFrame:
        return (
            self.store.read(self.table)
            .transform(self.merge)
            .groupBy("ingestion_id")
            .agg(
                *map(F.expr, self._LATEST),
                F.sum(F.bit_count("seen")).alias("event_count")
            )
            .drop("progress_seq")
            .fillna({"rows_loaded": 0})
            .withColumn("is_finished", F.expr("step = 'finalize'"))
        )


class StatusFeedStream(StoredStream):
    """The status messages of known loads, up to and including each load's first terminal message.

    ``ledger`` is a static table of loads, or a warehouse whose ledger is re-read for every batch.
    In both cases, only the batch's ids are looked up. Messages can arrive out of order, so a late
    terminal message also hides stored messages with a higher ``seq``. A small table of terminal
    messages provides the cutoff.
    """

    name = "status_feed"
    _KEY = schemas.schema(ingestion_id=schemas.STRING, seq=schemas.LONG)
    _MESSAGES = Table(
        name,
        schemas.schema(_KEY, payload=schemas.STRING, is_terminal=schemas.BOOLEAN),
        sort_by=LOAD_ID_KEY,
    )
    _ENDINGS = Table("feed_endings", _KEY)

    def __init__(self, spark: SparkSession, path: str, ledger: DataFrame | Warehouse):
        super().__init__(spark, path)
        self._ledger = ledger

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.to(schemas.STATUS_MESSAGES)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        load_ids = batch_df.select(
            extract_ingestion_id(F.col("channel")).alias("ingestion_id")
        )
        loads = Lookup(load_ids, LOAD_ID_KEY)
        known_loads = loads.narrowed_to(
            loads.matches_in(self._known_loads()).distinct()
        )
        messages = with_terminal_status(batch_df).withColumn(
            "is_terminal", F.isnotnull("ending")
        )
        new_parts = txn.append(
            self._MESSAGES, known_loads.join(messages, "left_semi")
        ).result()
        txn.append(
            self._ENDINGS, txn.read(self._MESSAGES, new_parts).where("is_terminal")
        )
        txn.consolidate(self._ENDINGS, self._first_endings)
        txn.consolidate(self._MESSAGES, lambda df: self._delivered(txn, df))

    def current(self) -> DataFrame:
        snapshot = self.store.snapshot()
        return self._delivered(snapshot, snapshot.read(self._MESSAGES))

    def follow(
        self, ingestion_id: str, grace_seconds: float = GRACE_SECONDS
    ) -> Iterator[Row]:
        """Yield a load's messages from the beginning, as they arrive, until it completes or fails.

        An out-of-order message waits up to ``grace_seconds`` for the messages that precede it.
        """
        matches_load = F.col("ingestion_id") == ingestion_id
        if self._known_loads().where(matches_load).isEmpty():
            raise UnknownLoadError(ingestion_id)
        return follow_until_terminal(
            self.store,
            lambda snapshot: snapshot.read(self._MESSAGES).where(matches_load),
            0,
            grace_seconds,
        )

    def _delivered(self, snapshot: Snapshot, messages: DataFrame) -> DataFrame:
        cutoffs = self._first_endings(snapshot.read(self._ENDINGS)).toDF(
            "ingestion_id", "ending"
        )
        joined_df = Lookup(cutoffs, LOAD_ID_KEY).join(messages, "left")
        return (
            joined_df.where("ending IS NULL OR seq <= ending").drop("ending").distinct()
        )

    @staticmethod
    def _first_endings(terminal_messages: DataFrame) -> DataFrame:
        return terminal_messages.groupBy("ingestion_id").agg(F.min("seq").alias("seq"))

    def _known_loads(self) -> DataFrame:
        if isinstance(self._ledger, Warehouse):
            return get_known_load_ids(self._ledger.store.snapshot())
        return self._ledger.selectExpr("id AS ingestion_id")
