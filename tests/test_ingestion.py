"""Tests for the ingestion job using files on disk. All trips and file corruption are synthetic."""

import gzip
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from itertools import count

import pytest

from tests.builders import (
    HEADER,
    parse_utc,
    make_csv_record,
    requests,
    collect_sorted_rows,
    write_file,
)
from tripyard import Box, Ingestion, LandingFolder, UnknownLoadError, Warehouse, schemas
from tripyard.operators import boxes, reports
from tripyard.operators.runs import get_attempt_outcomes
from tripyard.plans import refresh
from tripyard.plans.diagnosis import diagnose_requests
from tripyard.plans.ingestion import build_load_report
from tripyard.plans.tracking import store_events
from tripyard.sources.filesystem import FileSystem
from tripyard.sources.store import ConcurrentChangeError
from tripyard.sources.tables import read_stream
from tripyard.streaming.files import watch_landing_folder, watch_requests

FIRST_FILE = (
    HEADER,
    "Alder,POINT (14.42 50.08),POINT (14.5 50.05),2024-01-01 06:00:00,cheap_mobile",
    "Alder,POINT (14.43 50.09),POINT (14.5 50.05),2024-01-07 11:59:59,app_a",
    "Alder,POINT (14.5 50.05),POINT (14.42 50.08),2024-01-07 23:59:59,app_a",
    "",
    "Birch,POINT (7.68 45.07),POINT (7.6 45.0),2024-01-08 00:00:00,app_b",
    "Birch,POINT EMPTY,POINT (7.6 45.0),,app_b",
    HEADER,
)
# Uses a different column order and starts with a late-arriving trip.
SECOND_FILE = (
    "datasource,datetime,region,origin_coord,destination_coord",
    "app_a,2023-12-31 09:00:00,Alder,POINT (14.42 50.08),POINT (14.5 50.05)",
    "app_b,2024-01-22 12:00:00,Alder,POINT (14.42 50.08),POINT (14.5 50.05)",
    "app_a,2024-01-09 05:59:59,Birch,POINT (7.68 45.07),POINT (7.6 45.0)",
    "cheap_mobile,2024-01-29 18:00:00,Cedar,POINT (-5.6 42.6),POINT (14.42 50.08)",
)
SUCCESSFUL_RUN = [
    ("pending", "create"),
    ("running", "register"),
    ("validating_csv", "validate"),
    ("loading_raw", "load"),
    ("loading_raw", "load"),
    ("running_staging", "staging"),
    ("running_marts", "marts"),
    ("completed", "finalize"),
]


def count_trips_per_layer(warehouse):
    (totals,) = collect_sorted_rows(
        warehouse.sql(
            """SELECT (SELECT count(DISTINCT id) FROM raw), (SELECT count(*) FROM staged),
            (SELECT sum(trip_count) FROM trip_groups), (SELECT sum(trip_count) FROM weekly_trips)"""
        ).toDF("raw", "staged", "groups", "weekly")
    )
    return totals


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return an ingestion job that has run twice on a mix of valid and invalid files."""
    landing_dir = tmp_path_factory.mktemp("landing")
    write_file(landing_dir / "first.csv", *FIRST_FILE)
    write_file(landing_dir / "later" / "second copy.csv", *SECOND_FILE, end="\r\n")
    write_file(landing_dir / "bare.csv", HEADER)
    write_file(
        landing_dir / "early.csv",
        HEADER,
        make_csv_record(),
        make_csv_record(origin="nowhere"),
    )
    write_file(
        landing_dir / "fatal.csv",
        HEADER,
        *[make_csv_record()] * 4,
        make_csv_record(time="2024-02-30"),
    )
    write_file(landing_dir / "unwanted.csv", HEADER, make_csv_record())
    job = Ingestion(Warehouse(spark, tmp_path_factory.mktemp("warehouse")), landing_dir)
    names = ("first", "bare", "early", "fatal")
    requests_df = requests(
        spark, gone="no/such.csv", **{name: f"{name}.csv" for name in names}
    )
    job.run(requests_df.union(requests_df))
    job.run(requests(spark, first="first.csv", second="later/second copy.csv"))
    return job


@pytest.fixture
def job(warehouse, tmp_path):
    write_file(tmp_path / "landing" / "first.csv", *FIRST_FILE)
    return Ingestion(warehouse, tmp_path / "landing")


def test_load_report_has_one_outcome_per_request(loaded):
    assert collect_sorted_rows(
        build_load_report(loaded.warehouse).drop("file_path")
    ) == [
        ("bare", "completed", None, 0, 0, 0),
        ("early", "failed", "validate", 0, 0, 0),
        ("fatal", "failed", "load", 0, 0, 0),
        ("first", "completed", None, 6, 4, 2),
        ("gone", "failed", "validate", 0, 0, 0),
        ("second", "completed", None, 4, 4, 0),
    ]


def test_ledger_records_failure_reasons(loaded):
    ledger_df = loaded.warehouse.table("ledger")
    assert collect_sorted_rows(
        ledger_df.where("error_message IS NOT NULL"), "id", "error_message"
    ) == [
        ("early", 'bad_point in record 2, column origin_coord: "nowhere"'),
        ("fatal", 'bad_datetime in record 5, column datetime: "2024-02-30"'),
        ("gone", "file not found: no/such.csv"),
    ]
    assert (
        ledger_df.where("created_at < started_at AND started_at < finished_at").count()
        == 6
    )


def test_trip_counts_reconcile_across_layers(loaded):
    assert count_trips_per_layer(loaded.warehouse) == (8, 8, 8, 8)
    cedar_df = loaded.warehouse.table("staged").where("region = 'Cedar'")
    assert collect_sorted_rows(
        cedar_df, "ingestion_id", "origin_lat", "origin_geom"
    ) == [("second", Decimal("42.6"), {"lon": -5.6, "lat": 42.6, "srid": 4326})]


def test_rejected_records_retain_raw_values(loaded):
    rejects_df = loaded.warehouse.table("rejects").drop(
        "region", "destination_coord", "datasource"
    )
    assert collect_sorted_rows(rejects_df) == [
        ("fatal", "fatal.csv", 5, "POINT (14.42 50.08)", "2024-02-30", "bad_datetime"),
        ("first", "first.csv", 5, "POINT EMPTY", None, "bad_origin"),
        ("first", "first.csv", 6, "origin_coord", "datetime", "bad_origin"),
    ]


def test_similar_trips_are_grouped_across_loads(loaded):
    assert loaded.warehouse.table("group_partials").count() == 7
    assert collect_sorted_rows(loaded.warehouse.table("trip_groups")) == [
        (
            "ezs42",
            "u2fkb",
            "evening",
            1,
            parse_utc("2024-01-29 18:00"),
            parse_utc("2024-01-29 18:00"),
        ),
        (
            "u0j2q",
            "u0j2h",
            "night",
            2,
            parse_utc("2024-01-08 00:00"),
            parse_utc("2024-01-09 05:59:59"),
        ),
        (
            "u2fk9",
            "u2fkb",
            "evening",
            1,
            parse_utc("2024-01-07 23:59:59"),
            parse_utc("2024-01-07 23:59:59"),
        ),
        (
            "u2fkb",
            "u2fk9",
            "afternoon",
            1,
            parse_utc("2024-01-22 12:00"),
            parse_utc("2024-01-22 12:00"),
        ),
        (
            "u2fkb",
            "u2fk9",
            "morning",
            3,
            parse_utc("2023-12-31 09:00"),
            parse_utc("2024-01-07 11:59:59"),
        ),
    ]


def test_reports_on_loaded_trips(loaded):
    staged_df = loaded.warehouse.table("staged")
    weekly_df = loaded.warehouse.table("weekly_trips")
    assert collect_sorted_rows(reports.region_average(weekly_df, "Alder")) == [
        ("Alder", 1.67)
    ]
    assert collect_sorted_rows(reports.region_average(weekly_df, "alder")) == [
        ("alder", 0.0)
    ]
    assert collect_sorted_rows(
        boxes.box_average(staged_df, Box(14.42, 50.08, 14.43, 50.09))
    ) == [(1.33,)]
    assert collect_sorted_rows(boxes.box_average(staged_df, Box(0, 0, 1, 1))) == [
        (0.0,)
    ]
    assert collect_sorted_rows(reports.get_latest_datasource(staged_df)) == [
        ("app_b", parse_utc("2024-01-22 12:00"))
    ]
    assert collect_sorted_rows(
        reports.get_datasource_regions(staged_df, "cheap_mobile")
    ) == [("Alder",), ("Cedar",)]


def test_follow_replays_finished_load_and_terminates(loaded):
    events = list(loaded.warehouse.follow("first"))
    assert [(event.status, event.step) for event in events] == SUCCESSFUL_RUN
    assert [event.seq for event in events] == list(range(len(SUCCESSFUL_RUN)))
    failed_run = [
        (event.status, event.step) for event in loaded.warehouse.follow("early")
    ]
    assert failed_run == [*SUCCESSFUL_RUN[:3], ("failed", "validate")]


def test_unknown_load_id_raises(loaded):
    for lookup in (loaded.warehouse.load_status, loaded.warehouse.follow):
        with pytest.raises(UnknownLoadError):
            lookup("First")


def test_resubmitting_finished_request_is_idempotent(spark, loaded):
    version = loaded.warehouse.store.version()
    loaded.run(requests(spark, first="first.csv", gone="no/such.csv"))
    assert loaded.warehouse.store.version() == version


def test_follow_streams_events_of_running_load(job):
    ingestion_id = job.submit_file("first.csv")
    assert job.warehouse.load_status(ingestion_id).status == "pending"
    events = job.warehouse.follow(ingestion_id)
    assert next(events).step == "create"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run)
        assert [(event.status, event.step) for event in events] == SUCCESSFUL_RUN[1:]
        future.result()


def test_recovers_from_crash_in_any_step_without_loss_or_duplicates(
    spark, job, monkeypatch
):
    """Crash once per layer, after its data is fully written but before the commit."""
    original_move = FileSystem.move
    crashed_tables = set()

    def flaky_move(fs, temp_path, target_path):
        manifest = fs.read_text(temp_path)
        for table in ("open_events", "raw", "staged", "weekly_partials", "ledger"):
            if f'"{table}": [' in manifest and table not in crashed_tables:
                crashed_tables.add(table)
                raise InterruptedError(table)
        original_move(fs, temp_path, target_path)

    monkeypatch.setattr(FileSystem, "move", flaky_move)
    for crash_count in count():
        restarted_job = Ingestion(
            Warehouse(spark, job.warehouse.store.path), job.landing.path
        )
        try:
            restarted_job.run(requests(spark, a="first.csv"))
        except InterruptedError:
            continue
        break
    assert crash_count == 5
    assert count_trips_per_layer(job.warehouse) == (4, 4, 4, 4)
    assert collect_sorted_rows(build_load_report(job.warehouse)) == [
        ("a", "first.csv", "completed", None, 6, 4, 2)
    ]
    assert job.warehouse.table("rejects").count() == 2


def test_concurrent_write_conflict_commits_nothing(spark, job, monkeypatch):
    original_inspect = job.landing.inspect

    def inspect_after_concurrent_run(locations):
        Ingestion(job.warehouse, job.landing.path).run(stop_after="raw")
        return original_inspect(locations)

    monkeypatch.setattr(job.landing, "inspect", inspect_after_concurrent_run)
    with pytest.raises(ConcurrentChangeError):
        job.run(requests(spark, a="first.csv"))
    assert job.warehouse.table("raw").count() == 4


def test_request_submitted_mid_step_stays_pending(spark, job, monkeypatch):
    def store_events_after_concurrent_submit(transaction, events):
        concurrent_job = Ingestion(Warehouse(spark, transaction.path), job.landing.path)
        concurrent_job.submit(requests(spark, b="x.csv"))
        store_events(transaction, events)

    monkeypatch.setattr(
        "tripyard.plans.ingestion.store_events", store_events_after_concurrent_submit
    )
    job.run(requests(spark, a="first.csv"))
    actual = collect_sorted_rows(job.warehouse.table("ledger"), "id", "status")
    assert actual == [("a", "completed"), ("b", "pending")]


def test_supports_small_batches_absolute_paths_and_same_file_under_two_ids(
    spark, job, tmp_path
):
    write_file(tmp_path / "elsewhere" / "[x].csv", HEADER, make_csv_record())
    requests_df = requests(
        spark, a="first.csv", b="first.csv", c=f"{tmp_path}/elsewhere/[x].csv"
    )
    Ingestion(job.warehouse, job.landing.path, loads_per_batch=2).run(requests_df)
    assert count_trips_per_layer(job.warehouse) == (9, 9, 9, 9)


def test_non_strict_mode_rejects_invalid_records_instead_of_failing(
    warehouse, tmp_path
):
    write_file(
        tmp_path / "in" / "a.csv",
        HEADER,
        make_csv_record(),
        make_csv_record(region=" "),
        make_csv_record(time="soon"),
    )
    entry = Ingestion(warehouse, tmp_path / "in", strict=False).run_file("a.csv")
    assert (entry.status, entry.rows_loaded, entry.rows_rejected) == ("completed", 1, 2)


def test_unreadable_files_fail_only_their_own_loads_without_retries(
    spark, job, tmp_path
):
    compressed = gzip.compress("\n".join(SECOND_FILE).encode())
    truncated_files = {f"cut {n}.csv.gz": compressed[:n] for n in (9, 40, 70)}
    contents = {"_whole 10:00.csv.gz": compressed, **truncated_files}
    for name, content in contents.items():
        (tmp_path / "landing" / name).write_bytes(content)
    job.run(requests(spark, **dict(zip("abcd", contents))))
    assert collect_sorted_rows(
        job.warehouse.table("ledger"), "id", "rows_loaded", "error_message"
    ) == [
        ("a", 4, None),
        ("b", 0, "file cannot be read: cut 9.csv.gz"),
        ("c", 0, "file cannot be read: cut 40.csv.gz"),
        ("d", 0, "file cannot be read: cut 70.csv.gz"),
    ]
    assert job.warehouse.table("status_events").where("step = 'register'").count() == 4


@pytest.mark.parametrize(
    ("reached", "broken", "step"),
    [
        (None, "newest_stored", "load"),
        ("raw", "stage_new_trips", "staging"),
        ("trip_groups", "aggregate_new_trips", "marts"),
    ],
)
def test_step_error_marks_loads_failed_until_retried(
    spark, job, monkeypatch, reached, broken, step
):
    def simulate_outage(*_):
        raise RuntimeError("made-up outage")

    job.run(requests(spark, earlier="first.csv"))
    job.submit(requests(spark, hit="first.csv"))
    if reached:
        job.run(stop_after=reached)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, broken, simulate_outage)
        job.run()
    *_, last_event = job.warehouse.follow("hit")
    assert (last_event.status, last_event.step) == ("failed", step)
    assert last_event.error == "RuntimeError: made-up outage"
    assert collect_sorted_rows(build_load_report(job.warehouse))[1] == (
        "hit",
        "first.csv",
        "failed",
        step,
        0,
        0,
        0,
    )
    assert count_trips_per_layer(job.warehouse) == (4, 4, 4, 4)

    job.retry_failed()
    assert collect_sorted_rows(
        get_attempt_outcomes(job.warehouse.table("status_events"))
    ) == [
        ("earlier", 1, "completed", None, 6, 4, 2),
        ("hit", 1, "failed", step, 0, 0, 0),
        ("hit", 2, "completed", None, 6, 4, 2),
    ]
    assert [
        (event.status, event.step) for event in job.warehouse.follow("hit")
    ] == SUCCESSFUL_RUN
    assert count_trips_per_layer(job.warehouse) == (8, 8, 8, 8)
    assert job.warehouse.table("rejects").count() == 4


def test_cancelled_job_leaves_loads_in_running_status(spark, job):
    def cancel_job(layer, _):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "stopped")
        spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("stopped")
        try:
            spark.range(1).count()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    with pytest.raises(Exception, match="cancelled"):
        Ingestion(job.warehouse, job.landing.path, gate=cancel_job).run(
            requests(spark, a="first.csv")
        )
    assert job.warehouse.load_status("a").status == "running"


def test_progress_events_are_committed_before_trips(spark, warehouse, tmp_path):
    write_file(
        tmp_path / "in" / "a.csv",
        HEADER,
        *[make_csv_record()] * 7,
        make_csv_record(origin="nowhere"),
    )
    events_by_layer = {}

    def capture_progress(layer, _):
        events_by_layer[layer] = warehouse.table("status_events").where(
            "rows_loaded IS NOT NULL"
        )

    Ingestion(
        warehouse, tmp_path / "in", progress_every=3, gate=capture_progress
    ).run_file("a.csv")
    columns = ("seq", "rows_loaded", "rows_rejected")
    assert collect_sorted_rows(events_by_layer["raw"], *columns) == [
        (4, 3, None),
        (5, 6, None),
    ]
    assert collect_sorted_rows(events_by_layer["staged"], *columns)[2:] == [(6, 7, 1)]


def test_diagnosis_reports_record_column_and_value(spark, tmp_path):
    overflow_point = "POINT (1 100)"
    records_by_file = {
        "point": [make_csv_record(), "", make_csv_record(destination='"a, b"')],
        "empty": [
            *[make_csv_record()] * 3,
            make_csv_record(origin="x", time=""),
            make_csv_record(time=" ", datasource=""),
        ],
        "overflow": [
            make_csv_record(destination=overflow_point),
            make_csv_record(origin=overflow_point),
        ],
        "sound": [make_csv_record()],
    }
    for name, records in records_by_file.items():
        write_file(tmp_path / name, HEADER, *records)
    write_file(tmp_path / "header", "region,origin_coord,destination_coord")
    requests_df = requests(
        spark, **{name: name for name in (*records_by_file, "header", "absent")}
    )
    assert collect_sorted_rows(
        diagnose_requests(requests_df, LandingFolder(spark, tmp_path)).drop("file_path")
    ) == [
        ("absent", "validate", "file_not_found", None, None, None),
        ("empty", "load", "empty_value", 5, "datetime", " "),
        ("header", "validate", "missing_columns", None, "datasource,datetime", None),
        (
            "overflow",
            "load",
            "coordinate_overflow",
            1,
            "destination_coord",
            overflow_point,
        ),
        ("point", "validate", "bad_point", 2, "destination_coord", "a, b"),
    ]


def test_watched_folder_loads_each_file_exactly_once(job, tmp_path):
    write_file(tmp_path / "landing" / "broken.csv", "no,header")
    write_file(tmp_path / "landing" / "later" / "second 10:00.csv", *SECOND_FILE)
    write_file(tmp_path / "landing" / "_in" / "x.csv", HEADER, make_csv_record())
    watch_landing_folder(job, ignore_uploads=True).awaitTermination()
    assert count_trips_per_layer(job.warehouse) == (8, 8, 8, 8)
    write_file(tmp_path / "landing" / ".d.csv", HEADER, make_csv_record())
    write_file(tmp_path / "landing" / "no bytes.csv")
    watch_landing_folder(job).awaitTermination()
    assert count_trips_per_layer(job.warehouse) == (10, 10, 10, 10)
    write_file(tmp_path / "landing" / "third.csv", HEADER, make_csv_record())
    watch_landing_folder(job).awaitTermination()
    assert collect_sorted_rows(
        job.warehouse.table("ledger"), "file_path", "status"
    ) == [
        (".d.csv", "completed"),
        ("_in/x.csv", "completed"),
        ("broken.csv", "failed"),
        ("first.csv", "completed"),
        ("later/second 10:00.csv", "completed"),
        ("no bytes.csv", "failed"),
        ("third.csv", "completed"),
    ]
    assert count_trips_per_layer(job.warehouse) == (11, 11, 11, 11)


def test_request_stream_continues_after_error_and_runs_each_request_once(
    spark, job, tmp_path
):
    def simulate_outage(layer, _):
        raise RuntimeError("made-up outage")

    requests_path = str(tmp_path / "inbox")
    job_paths = (job.landing.path, job.warehouse.store.path)
    for ids, options in (("a", {"gate": simulate_outage}), ("ab", {}), ("ab", {})):
        requests(spark, **dict.fromkeys(ids, "first.csv")).write.mode("append").parquet(
            requests_path
        )
        stream_df = read_stream(spark, requests_path, schemas.LOAD_REQUESTS)
        watch_requests(stream_df, *job_paths, **options).awaitTermination()
    actual = collect_sorted_rows(job.warehouse.table("ledger"), "id", "status")
    assert actual == [("a", "failed"), ("b", "completed")]
    assert count_trips_per_layer(job.warehouse) == (4, 4, 4, 4)
