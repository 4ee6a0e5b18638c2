"""Tests for parsing and validating text records. All malformed records are synthetic."""

from decimal import Decimal

from tests.builders import parse_utc, make_df, collect_sorted_rows
from tripyard import schemas
from tripyard.operators import parsing

VALID_RECORD = {
    "region": "Alder",
    "origin_coord": "POINT (1 2)",
    "destination_coord": "POINT (3 4)",
    "datetime": "2024-01-01",
    "datasource": "app_a",
}
INVALID_POINTS = [
    *(
        None,
        "",
        "POINT EMPTY",
        "point (1 2)",
        "xPOINT (1 2)",
        "POINT (+1 2)",
        "POINT (1e1 2)",
    ),
    *("POINT (1,2)", "POINT (1 2 3)", "POINT (1.2.3 4)", "POINT (- 4)", "POINT (1 .)"),
    *("POINT (1- 2)", "POINT (--1 2)", "POINT (1 2", "POINT (NaN NaN)"),
]


def records(spark, *overrides, step=1):
    rows = [
        {"ingestion_id": "a", "record_no": (n + 1) * step, **VALID_RECORD, **override}
        for n, override in enumerate(overrides)
    ]
    return make_df(spark, rows, schemas.TRIP_RECORDS)


def get_reject_reasons(spark, *overrides):
    validated_df = parsing.validate_records(records(spark, *overrides))
    return [
        reason
        for _, reason in collect_sorted_rows(validated_df, "record_no", "reject_reason")
    ]


def test_parses_points_as_lon_lat_rounded_to_eight_decimals(spark):
    expected = {
        "POINT (1 2)junk": ("1", "2"),
        "POINT(-.5 5.)": ("-0.5", "5"),
        "\xa0POINT  ( 260 \t95 ) ": ("260", "95"),
        "POINT (1.000000005 -1.000000005)": ("1.00000001", "-1.00000001"),
        "POINT (999.999999994 0.0000000049999999999999999)": ("999.99999999", "0"),
    }
    validated_df = parsing.validate_records(
        records(spark, *({"origin_coord": point} for point in expected))
    )
    actual = collect_sorted_rows(
        parsing.get_accepted_trips(validated_df),
        "record_no",
        "origin_lon",
        "origin_lat",
    )
    assert [row[1:] for row in actual] == [
        tuple(map(Decimal, pair)) for pair in expected.values()
    ]


def test_rejects_invalid_points(spark):
    assert set(
        get_reject_reasons(
            spark, *({"origin_coord": point} for point in INVALID_POINTS)
        )
    ) == {"bad_origin"}


def test_trims_labels_and_preserves_case(spark):
    padded_fields = {
        "region": "\tSão Alder\xa0",
        "datasource": " App_A",
        "datetime": " 2024-01-01 ",
    }
    accepted_df = parsing.get_accepted_trips(
        parsing.validate_records(records(spark, padded_fields))
    )
    assert collect_sorted_rows(
        accepted_df, "region", "datasource", "trip_datetime"
    ) == [("São Alder", "App_A", parse_utc("2024-01-01"))]


def test_reject_reason_is_first_violated_rule(spark):
    latitude_overflow = {"origin_coord": "POINT (1 99.999999995)"}
    assert get_reject_reasons(
        spark,
        {"origin_coord": "", "destination_coord": "", "region": ""},
        {**latitude_overflow, "destination_coord": "x", "region": ""},
        {**latitude_overflow, "datasource": "\xa0", "datetime": "soon"},
        {**latitude_overflow, "datetime": "soon"},
        latitude_overflow,
        {"destination_coord": f"POINT ({'9' * 400} 0)"},
        {},
    ) == [*parsing.POINT_ERRORS, *parsing.FATAL_ERRORS, "coordinate_overflow", None]


def test_rule_counts_ignore_other_violations_in_skipped_records(spark):
    records_df = records(
        spark,
        {},
        {"origin_coord": "", "region": ""},
        {"ingestion_id": "b"},
        {
            "ingestion_id": "b",
            "region": None,
            "datetime": "x",
            "origin_coord": "POINT (1000 0)",
        },
    )
    assert collect_sorted_rows(
        parsing.count_rule_violations(parsing.validate_records(records_df))
    ) == [
        ("a", 2, 1, 0, 0, 0, True, 1),
        ("b", 2, 0, 1, 1, 1, False, 0),
    ]


def test_progress_counts_accepted_records_across_buckets(spark):
    invalid_overrides = [
        {"ingestion_id": "b", "destination_coord": point} for point in INVALID_POINTS
    ]
    records_df = records(
        spark,
        {},
        {"origin_coord": ""},
        {"region": ""},
        {},
        {},
        *invalid_overrides,
        step=40_000,
    )
    assert collect_sorted_rows(parsing.build_progress_events(records_df, [2])) == [
        ("a", 2, False, 2, None, 120_000),
        ("a", 2, False, 4, None, 200_000),
        ("a", 2, True, 4, 1, 200_000),
        (
            "b",
            2,
            True,
            0,
            len(invalid_overrides),
            (5 + len(invalid_overrides)) * 40_000,
        ),
    ]
