"""Streaming trip aggregations. Weeks and groups accept late data indefinitely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.operators import marts
from tripyard.operators.boxes import BoxIndex, average_box_weeks
from tripyard.operators.parsing import get_accepted_trips, get_rejected_records
from tripyard.operators.staging import stage_trips, with_calendar, with_grid_cells
from tripyard.plans.quarantine import QUARANTINED, validate_and_materialize
from tripyard.sources.store import Transaction, Table
from tripyard.streaming.base import MergingStream


class WeeklyTripsStream(MergingStream):
    """Weekly counts by region and origin cell, from a stream of raw trips."""

    name = "live_weekly_trips"
    table = Table(name, schemas.WEEKLY_TRIPS)

    def prepare(self, trips: DataFrame) -> DataFrame:
        return stage_trips(trips).select(*marts.WEEKLY_KEY)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return marts.count_weekly(batch_df)

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        return marts.merge_weekly(partial_aggregates)


class TripGroupsStream(MergingStream):
    """Groups of similar trips, from a stream of unvalidated text records."""

    name = "live_trip_groups"
    table = Table(name, schemas.TRIP_GROUPS)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.to(schemas.TRIP_RECORDS)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return marts.group_trips(
            with_calendar(with_grid_cells(get_accepted_trips(batch_df)))
        )

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        return marts.merge_groups(partial_aggregates)

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = validate_and_materialize(batch_df)
        txn.append(self.table, self.summarize(validated_df))
        txn.append(QUARANTINED, get_rejected_records(validated_df))
        txn.consolidate(self.table, self.merge)
        txn.consolidate(QUARANTINED)

    def rejects(self) -> DataFrame:
        """Return the quarantined records with their rejection reasons."""
        return self.store.read(QUARANTINED)


class BoxAveragesStream(MergingStream):
    """Average weekly trips for a static table of bounding boxes, from a stream of raw trips."""

    name = "live_box_weeks"
    table = Table(
        name,
        schemas.schema(
            request_id=schemas.LONG, week_start=schemas.DATE, trip_count=schemas.LONG
        ),
    )

    def __init__(self, spark: SparkSession, path: str, boxes: DataFrame):
        super().__init__(spark, path)
        self._boxes = boxes
        self._index = BoxIndex(boxes)

    def prepare(self, trips: DataFrame) -> DataFrame:
        return with_calendar(trips).select(
            "id", "origin_lon", "origin_lat", "week_start"
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self._index.weekly_counts(batch_df)

    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        by_request_week = partial_aggregates.groupBy("request_id", "week_start")
        return by_request_week.agg(F.sum("trip_count").alias("trip_count"))

    def current(self) -> DataFrame:
        return average_box_weeks(super().current(), self._boxes)
