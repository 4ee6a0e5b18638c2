"""Tests that streaming results are independent of arrival order. All messages are synthetic."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    make_event,
    make_df,
    collect_sorted_rows,
    trip,
    make_trips_df,
)
from tripyard import UnknownLoadError, schemas
from tripyard.plans.tracking import import_ledger
from tripyard.sources import store
from tripyard.sources.tables import read_stream
from tripyard.streaming.aggregates import (
    BoxAveragesStream,
    TripGroupsStream,
    WeeklyTripsStream,
)
from tripyard.streaming.status import RunBoardStream, StatusFeedStream
from tripyard.streaming.trips import CompletedTripsStream, TripMergeStream


class StreamSourceFolder:
    """A folder of Parquet files used as a streaming source."""

    def __init__(self, spark, parent, schema):
        self.folder = parent / f"inbox [{uuid.uuid4().hex}]"
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_stream(spark, self.folder, schema)

    def deliver(self, *rows):
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / ".partial")
        (self.folder / ".partial").rename(self.folder / f"{uuid.uuid4().hex}.parquet")


@pytest.fixture(autouse=True)
def consolidate_early(monkeypatch):
    monkeypatch.setattr(store, "PARTS_PER_LEVEL", 2)


def feed(job, source, *rows):
    """Write rows to the source, restart the job and wait for it to process all available data."""
    source.deliver(*rows)
    job.start(source.stream).awaitTermination()


def make_message(ingestion_id, seq, status):
    return f"ingestion:{ingestion_id}:events", seq, None, f'{{"status": "{status}"}}'


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    class CrashAfterCommitStream(WeeklyTripsStream):
        def commit(self, batch_df, batch_id):
            super().commit(batch_df, batch_id)
            raise InterruptedError

    source = StreamSourceFolder(spark, tmp_path, schemas.RAW_TRIPS)
    crashing_job = CrashAfterCommitStream(spark, tmp_path / "out")
    with pytest.raises(StreamingQueryException):
        feed(crashing_job, source, trip(1), trip(2, made="2025-01-01"))
    job = WeeklyTripsStream(spark, tmp_path / "out")
    feed(job, source, trip(3), trip(4, made="2000-01-01"))
    job.start(source.stream).awaitTermination()
    actual = collect_sorted_rows(job.current(), "year(week_start)", "trip_count")
    assert actual == [(1999, 1), (2024, 1), (2024, 2)]


def test_bbox_averages_are_readable_while_job_runs(spark, tmp_path):
    boxes_df = make_df(
        spark, [(1, 14, 50, 15, 51), (2, 0, 0, 1, 1)], schemas.BOX_REQUESTS
    )
    source = StreamSourceFolder(spark, tmp_path, schemas.RAW_TRIPS)
    job = BoxAveragesStream(spark, tmp_path, boxes_df)
    query = job.start(source.stream, every="100 milliseconds")
    steps = [([trip(1), trip(2)], (2, 2.0)), ([trip(3, made="2020-01-01")], (3, 1.5))]
    try:
        for new_trips, expected in steps:
            source.deliver(*new_trips)
            query.processAllAvailable()
            assert collect_sorted_rows(job.current()) == [(1, *expected), (2, 0, 0.0)]
    finally:
        query.stop()


def test_quarantines_only_invalid_records(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, schemas.TRIP_RECORDS)
    job = TripGroupsStream(spark, tmp_path)
    location_fields = ("Alder", "POINT (-0.000000004 0)", "POINT (0 0)")
    feed(
        job,
        source,
        ("a", 1, *location_fields, "2024-01-01", "app"),
        ("a", 2, *location_fields, "soon", "app"),
    )
    feed(job, source, ("a", 3, *location_fields, "2020-01-01", "app"))
    actual = collect_sorted_rows(
        job.current(), "origin_grid", "trip_count", "year(first_trip_at)"
    )
    assert actual == [("s0000", 2, 2020)]
    actual = collect_sorted_rows(
        job.rejects(), "record_no", "datetime", "reject_reason"
    )
    assert actual == [(2, "soon", "bad_datetime")]


@pytest.mark.parametrize("fold_every", [2, 100])
def test_upsert_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, fold_every
):
    source = StreamSourceFolder(spark, tmp_path, schemas.TRIP_UPDATES)
    job = TripMergeStream(spark, tmp_path, fold_every)
    for _ in range(2):
        job.seed(make_trips_df(spark, trip(1), trip(2), trip(3), trip(4)))
    feed(
        job,
        source,
        trip(1, region="tie", update_id=9),
        trip(5, loaded="2020-01-01", update_id=1),
    )
    feed(
        job,
        source,
        trip(3, made="2024-05-05", loaded="2025-01-01", region="moved", update_id=2),
    )
    feed(
        job,
        source,
        trip(1, region="smaller update id", update_id=8),
        trip(2, region="older than stored", loaded="2020-01-01", update_id=10),
        trip(3, region="overtaken", loaded="2024-12-01", update_id=11),
    )
    expected = [(1, "tie"), (2, "Alder"), (3, "moved"), (4, "Alder"), (5, "Alder")]
    assert collect_sorted_rows(job.current(), "id", "region") == expected
    job.compact()
    assert collect_sorted_rows(job.current(), "id", "region") == expected


def test_trips_are_buffered_until_load_completes(spark, tmp_path):
    trip_source, status_source = (
        StreamSourceFolder(spark, tmp_path, schema)
        for schema in (schemas.RAW_TRIPS, schemas.STATUS_MESSAGES)
    )
    job = CompletedTripsStream(spark, tmp_path)

    def process_batch(new_trips, *messages):
        trip_source.deliver(
            *(
                trip(trip_id, ingestion_id=ingestion_id)
                for trip_id, ingestion_id in new_trips.items()
            )
        )
        status_source.deliver(*messages)
        job.start(trip_source.stream, status_source.stream).awaitTermination()
        return [trip_id for (trip_id,) in collect_sorted_rows(job.current(), "id")]

    truncated_message = ("ingestion:c:events", 0, None, '{"status": "completed"')
    assert (
        process_batch(
            {1: "a", 2: "c"}, make_message("b", 0, "completed"), truncated_message
        )
        == []
    )
    emitted_ids = process_batch(
        {3: "b"}, make_message("a", 0, "failed"), make_message("a", 1, "completed")
    )
    assert emitted_ids == [1, 3]
    assert process_batch({4: "a"}, make_message("a", 2, "completed")) == [1, 3, 4]
    assert collect_sorted_rows(job.waiting(), "id") == [(2,)]


def test_run_board_deduplicates_events_and_ignores_stale_updates(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, schemas.RUN_EVENTS)
    job = RunBoardStream(spark, tmp_path)
    terminal_event = make_event("r", 63, "failed", "finalize", "10:00")
    feed(
        job,
        source,
        terminal_event,
        make_event("r", 2, "loading_raw", "load", rows_loaded=50),
    )
    assert collect_sorted_rows(job.current(), "is_finished") == [(True,)]
    late_event = make_event("r", -1, "loading_raw", "load", "11:00", rows_loaded=25)
    feed(
        job,
        source,
        terminal_event,
        late_event,
        make_event("r", 64, "running", "register"),
    )
    assert collect_sorted_rows(job.current()) == [
        ("r", 64, "running", "register", None, 50, 4, False)
    ]


def test_subscriber_waits_for_late_messages_preceding_terminal_status(spark, tmp_path):
    source = StreamSourceFolder(spark, tmp_path, schemas.STATUS_MESSAGES)
    job = StatusFeedStream(spark, tmp_path, make_df(spark, [("a",)], schemas.LEDGER))
    feed(
        job, source, make_message("a", 0, "running"), make_message("a", 3, "completed")
    )
    subscriber = job.follow("a", grace_seconds=120)
    assert next(subscriber).seq == 0
    with ThreadPoolExecutor() as pool:
        future = pool.submit(lambda: [row.seq for row in subscriber])
        feed(
            job,
            source,
            make_message("a", 2, "running"),
            make_message("a", 1, "running"),
        )
        assert future.result() == [1, 2, 3]


def test_late_terminal_status_excludes_subsequent_messages(spark, tmp_path, warehouse):
    import_ledger(
        warehouse, make_df(spark, [("a", "a.csv", "running")], schemas.LEDGER)
    )
    source = StreamSourceFolder(spark, tmp_path, schemas.STATUS_MESSAGES)
    job = StatusFeedStream(spark, tmp_path / "feed", warehouse)
    feed(
        job,
        source,
        make_message("a", 0, "running"),
        make_message("a", 9, "completed"),
        make_message("b", 0, "x"),
    )
    feed(
        job,
        source,
        make_message("a", 0, "running"),
        make_message("a", 4, "failed"),
        make_message("a", 2, "FAILED"),
    )
    expected = [(0, False), (2, False), (4, True)]
    assert collect_sorted_rows(job.current(), "seq", "is_terminal") == expected
    assert [
        (row.seq, row.is_terminal) for row in job.follow("a", grace_seconds=0.5)
    ] == expected
    with pytest.raises(UnknownLoadError):
        job.follow("b")
