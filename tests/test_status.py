"""Tests for the ledger, run history and status messages. All events and payloads are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.builders import parse_utc, make_event, events, make_df, collect_sorted_rows
from tripyard import schemas
from tripyard.operators import ledger, messages, runs
from tripyard.plans import tracking

RERUN = [
    make_event("r", 0, "pending", "create", "10:00", file_path="a.csv"),
    make_event("r", 1, "running", "register", "10:01", run_ref="first"),
    make_event("r", 2, "loading_raw", "load", "10:02", rows_loaded=7, rows_rejected=1),
    make_event("r", 3, "failed", "staging", "10:04", error="disk full"),
    make_event("r", 4, "failed", "finalize", "10:03", error="see log"),
    make_event("r", 50_000, "running", "register", None, run_ref="second"),
    make_event("r", 90_000, "loading_raw", "load", "10:30", rows_loaded=3),
]


def test_unfinished_rerun_retains_previous_attempt_results(spark):
    updated_df = ledger.apply_events(
        make_df(spark, [], schemas.LEDGER), events(spark, *RERUN, *RERUN)
    )
    timestamps = (
        None,
        parse_utc("2025-04-01 10:03"),
        parse_utc("2025-04-01 10:00"),
        None,
    )
    assert collect_sorted_rows(updated_df) == [
        ("r", "a.csv", "running", "second", 8, 7, 1, "see log", *timestamps)
    ]


def test_record_events_handles_duplicate_and_out_of_order_events(spark, warehouse):
    ledger_df = make_df(
        spark,
        [("r", "old.csv", "pending"), ("other", "b.csv", "completed")],
        schemas.LEDGER,
    )
    tracking.import_ledger(warehouse, ledger_df)
    for batch in (RERUN[3:5], RERUN[:4], RERUN[:2]):
        tracking.record_events(warehouse, events(spark, *batch))
    expected_df = ledger.apply_events(ledger_df, events(spark, *RERUN[:5]))
    assert collect_sorted_rows(warehouse.table("ledger")) == collect_sorted_rows(
        expected_df
    )
    assert warehouse.load_status("r").status == "failed"
    assert warehouse.table("status_events").count() == 5


def test_run_outcome_uses_only_latest_attempt(spark):
    unregistered_events = [
        make_event("h", 3, "failed", "load"),
        make_event("h", 4, "failed", "finalize", "11:00", error="e"),
    ]
    completed_events = [
        {**event, "ingestion_id": "f"}
        for event in [*RERUN, make_event("f", 99_999, "done", "finalize")]
    ]
    events_df = events(
        spark,
        *RERUN,
        *RERUN,
        *unregistered_events,
        *completed_events,
        make_event("n", 0, "pending", "create"),
    )
    assert collect_sorted_rows(runs.get_run_outcomes(events_df)) == [
        ("f", 2, "completed", None, None, None),
        ("h", 0, "failed", "load", None, parse_utc("2025-04-01 11:00")),
        ("n", 0, "unfinished", None, None, None),
        ("r", 2, "unfinished", None, None, None),
    ]


def test_drops_events_after_first_terminal_event(spark):
    actual = collect_sorted_rows(
        runs.take_until_terminal(events(spark, *RERUN, *RERUN)), "seq"
    )
    assert actual == [(0,), (1,), (2,), (3,)]


def test_step_durations_skip_null_timestamps_and_span_buckets(spark):
    final_events = [make_event("r", 200_000, "running_marts", "marts", "10:31:00.5")]
    assert collect_sorted_rows(
        runs.compute_step_durations(events(spark, *RERUN, *final_events)),
        "step",
        "seconds",
    ) == [
        ("create", 60.0),
        ("load", 180.5),
        ("register", 60.0),
        ("staging", 0.0),
    ]


def test_run_is_stalled_only_when_timeout_is_exceeded(spark):
    events_df = events(
        spark, *RERUN, make_event("now", 0, "pending", "create", "11:30")
    )
    assert runs.find_stalled_runs(events_df).isEmpty()
    assert collect_sorted_rows(
        runs.find_stalled_runs(events_df, timedelta(minutes=59)), "last_step"
    ) == [("load",)]


def test_encode_decode_round_trip(spark):
    error_text = 'a "quoted" \\ path\non two lines, 霧 \U0001f6b2 \x01'
    events_df = events(
        spark,
        *RERUN,
        make_event("r", 5, "failed", "load", "07:05:09.12", error=error_text),
    )
    encoded_df = messages.encode_events(events_df, published_at=parse_utc("2025-05-01"))
    assert json.loads(encoded_df.where("seq = 5").first().payload) == {
        "status": "failed",
        "step": "load",
        "error": error_text,
        "ingestion_id": "r",
        "timestamp": "2025-04-01T07:05:09.120000+00:00",
    }
    columns = (
        "ingestion_id",
        "seq",
        "status",
        "step",
        "rows_loaded",
        "rows_rejected",
        "error",
    )
    event_time_expr = "coalesce(event_time, TIMESTAMP '2025-05-01 00:00:00Z')"
    decoded_rows = collect_sorted_rows(
        messages.decode_messages(encoded_df), *columns, "event_time"
    )
    assert decoded_rows == collect_sorted_rows(
        events_df.where("seq > 0"), *columns, event_time_expr
    )


def decode_payloads(spark, *payloads, channel="ingestion:r:events"):
    rows = [(channel, seq, None, payload) for seq, payload in enumerate(payloads)]
    return messages.decode_messages(make_df(spark, rows, schemas.STATUS_MESSAGES))


def test_payload_must_be_single_valid_json_object(spark):
    payload = '{"status": "failed"}'
    invalid_payloads = [
        *(
            None,
            "",
            "ping",
            "null",
            f"[{payload}]",
            json.dumps(payload),
            payload[:-1],
            f"{payload} x",
        ),
        *(
            payload * 2,
            f"{payload},{payload}",
            f"{payload}]",
            f"{payload},1]",
            payload.replace('"', "'"),
        ),
        *('{"status": "failed",}', '{status: "failed"}', '{"status": "fai\nled"}'),
    ]
    assert set(
        collect_sorted_rows(
            decode_payloads(spark, *invalid_payloads), "is_object", "status"
        )
    ) == {(False, None)}
    valid_df = decode_payloads(
        spark, f" \n{payload}\t", '{"st\\u0061tus": "f\\u0061iled"}'
    )
    assert set(collect_sorted_rows(valid_df, "is_object", "status")) == {
        (True, "failed")
    }


def test_duplicate_keys_and_large_numbers_are_valid_json(spark):
    digits = "7" * 1200
    extra_fields = [
        '"meta": {"a": 1, "a": 2}',
        '"step": "a", "step": {"a": 1, "a": 2}',
        f'"n": {digits}',
    ]
    valid_payloads = [
        f'{{"error":"{digits}",{field},"rows_loaded":5,"status":"failed"}}'
        for field in extra_fields
    ]
    actual = collect_sorted_rows(
        decode_payloads(spark, *valid_payloads),
        "is_object",
        "status",
        "rows_loaded",
        "error",
    )
    assert actual == [(True, "failed", 5, digits)] * 3
    rows = [("ingestion:r:events", 0, None, payload) for payload in valid_payloads]
    terminal_status_df = messages.with_terminal_status(
        make_df(spark, rows, schemas.STATUS_MESSAGES)
    )
    assert collect_sorted_rows(terminal_status_df, "ending") == [("failed",)] * 3

    suffixes = [" x", ",{}", ',"c":1', "}", "]", '],"c":[1']
    invalid_payloads = [
        text
        for p in valid_payloads
        for text in (p[:-1], p[:-1] + ",}", *(p + suffix for suffix in suffixes))
    ]
    invalid_payloads += [
        valid_payloads[0][:-1] + f', "x": {value}}}'
        for value in ("'a'", "NaN", "01", '"\\q"')
    ]
    assert set(
        collect_sorted_rows(
            decode_payloads(spark, *invalid_payloads), "is_object", "status"
        )
    ) == {(False, None)}


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    decoded_df = decode_payloads(
        spark,
        '{"status": 1, "step": " Load ", "rows_loaded": "5", "rows_rejected": -2,'
        ' "ingestion_id": 7}',
        '{"Status": "x", "step": {"step": "y"}, "rows_loaded": 5.0, "ingestion_id": ""}',
        f'{{"status": "", "step": null, "rows_loaded": {2**63}, "rows_rejected": {2**63 - 1}}}',
    )
    assert collect_sorted_rows(
        decoded_df,
        "seq",
        "ingestion_id",
        "status",
        "step",
        "rows_loaded",
        "rows_rejected",
    ) == [
        (0, "r", None, " Load ", None, -2),
        (1, "", None, None, None, None),
        (2, "r", "", None, None, 2**63 - 1),
    ]


@pytest.mark.parametrize(
    ("channel", "load"),
    [
        ("ingestion:a:b:events", "a:b"),
        ("ingestion:events", None),
        ("Ingestion:a:events", None),
    ],
)
def test_missing_ingestion_id_is_parsed_from_channel(spark, channel, load):
    assert collect_sorted_rows(
        decode_payloads(spark, "{}", channel=channel), "ingestion_id"
    ) == [(load,)]
