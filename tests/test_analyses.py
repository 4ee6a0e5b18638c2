"""Test audits, flows and reports on synthetic trips against hand-computed results."""

from datetime import date

import pytest

from tests.builders import (
    parse_utc,
    make_df,
    requests,
    collect_sorted_rows,
    trip,
    make_trips_df,
    make_updates_df,
)
from tripyard import schemas
from tripyard.operators import audits, boxes, datasources, flows, ledger, marts, reports
from tripyard.operators.corrections import find_updates_behind_watermark
from tripyard.operators.staging import stage_trips

# Points in geohash cells u2fkb, u2fk9 and ezs42. The first two cells are diagonally adjacent.
HOME = (14.42, 50.08)
WORK = (14.5, 50.05)
AWAY = (-5.6, 42.6)


def make_ledger_df(spark, **loads):
    return make_df(
        spark,
        [{"id": load_id, **entry} for load_id, entry in loads.items()],
        schemas.LEDGER,
    )


def make_weekly_trips_df(spark, *values):
    """Build a weekly mart DataFrame from (region, ISO week of 2024, cell, count) tuples."""
    rows = [
        (region, date.fromisocalendar(2024, week, 1), *rest)
        for region, week, *rest in values
    ]
    return make_df(spark, rows, schemas.WEEKLY_TRIPS)


def test_key_violations_count_every_row_involved(spark):
    updates_df = make_updates_df(spark, trip(1), trip(1), trip(2, made="2024-01-02"))
    ledger_df = make_ledger_df(spark, a={"status": "failed"}, b={"status": "Failed"})
    trips_df = make_trips_df(spark, trip(1), trip(2))
    requests_df = requests(spark, a="x")
    assert collect_sorted_rows(
        audits.find_key_violations(trips_df, updates_df, ledger_df, requests_df)
    ) == [
        ("load_id", None, None, "a", 2),
        ("status", None, None, "b", 1),
        ("trip_key", 1, parse_utc("2024-01-01 06:00"), None, 3),
    ]


def test_detects_orphan_trips_and_ledger_mismatches(spark):
    load_ids = ["right", "wrong", "failed", "Right", "Right"]
    trips_df = make_trips_df(
        spark, *(trip(n, ingestion_id=load_id) for n, load_id in enumerate(load_ids))
    )
    ledger_df = make_ledger_df(
        spark,
        right={"status": "completed", "rows_loaded": 1},
        wrong={"status": "completed"},
        empty={"status": "completed"},
        lost={"status": "completed", "rows_loaded": 4},
        failed={"status": "failed", "rows_loaded": 1},
    )
    assert collect_sorted_rows(audits.find_orphan_trips(trips_df, ledger_df), "id") == [
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(audits.find_ledger_mismatches(ledger_df, trips_df)) == [
        ("Right", "unknown_load", None, None, 2),
        ("failed", "rows_left_behind", "failed", 1, 1),
        ("lost", "count_mismatch", "completed", 4, 0),
        ("wrong", "count_mismatch", "completed", None, 1),
    ]


def test_duplicate_trips_are_identified_by_earliest_load_then_smallest_id(spark):
    later_trip = trip(1, loaded="2024-03-01", ingestion_id="load-2")
    trips_df = make_trips_df(
        spark, later_trip, trip(7), trip(5), trip(2, region="alder")
    )
    assert collect_sorted_rows(
        audits.find_duplicate_trips(trips_df), "first_id", "copy_count", "load_count"
    ) == [(5, 3, 2)]


def test_duplicate_loads_require_equal_counts_of_each_trip(spark):
    origins_by_load = {
        "a": [HOME, HOME, WORK],
        "b": [WORK, HOME, HOME],
        "c": [HOME, WORK, WORK],
        "d": [HOME, WORK, HOME],
    }
    trips_df = make_trips_df(
        spark,
        *(
            trip(0, p, ingestion_id=n)
            for n in origins_by_load
            for p in origins_by_load[n]
        ),
    )
    ledger_df = make_ledger_df(
        spark, a={"file_path": "x.csv"}, b={"file_path": "X.csv"}
    )
    assert collect_sorted_rows(audits.find_duplicate_loads(trips_df, ledger_df)) == [
        ("b", "a", 3, False),
        ("d", "a", 3, None),
    ]


def test_mislabel_audit_requires_majority_but_region_flows_break_ties(spark):
    routes = [(HOME, WORK, "Birch")] * 2 + [(HOME, AWAY, "birch")]
    routes += [(WORK, HOME, "alder"), (WORK, HOME, "Cedar")]
    trips_df = make_trips_df(
        spark, *(trip(n, a, b, region=r) for n, (a, b, r) in enumerate(routes))
    )
    staged_df = stage_trips(trips_df)
    assert collect_sorted_rows(audits.find_mislabelled_trips(staged_df)) == [
        (2, "u2fkb", "birch", "Birch")
    ]
    assert collect_sorted_rows(flows.count_region_flows(staged_df)) == [
        ("Birch", "Cedar", 2),
        ("Cedar", "Birch", 1),
        ("alder", "Birch", 1),
        ("birch", None, 1),
    ]


def test_lateness_is_measured_in_calendar_weeks(spark):
    timestamps = [("2024-01-01", "2024-01-07 23:59:59"), ("2024-01-08", "2024-01-07")]
    timestamps += [("2024-01-07 23:59:59", "2024-01-08")] * 2
    trips_df = make_trips_df(
        spark,
        *(
            trip(0, made=trip_time, loaded=load_time)
            for trip_time, load_time in timestamps
        ),
    )
    actual = collect_sorted_rows(
        datasources.compute_lateness_profile(trips_df).drop("datasource")
    )
    assert actual == [(-1, 1, 0.25), (0, 1, 0.5), (1, 2, 1.0)]


def test_datasource_coverage_and_activity_gaps(spark):
    trip_dates = {
        "a": ["2024-02-26 23:59", "2024-02-27", "2024-03-01"],
        "B": ["2024-03-01"],
    }
    trips_df = make_trips_df(
        spark,
        *(
            trip(0, made=d, datasource=name)
            for name in trip_dates
            for d in trip_dates[name]
        ),
    )
    assert collect_sorted_rows(
        datasources.compute_coverage(trips_df).drop("region", "last_trip_at")
    ) == [
        ("B", 1, 0.25, parse_utc("2024-03-01"), True),
        ("a", 3, 0.75, parse_utc("2024-02-26 23:59"), False),
    ]
    actual = collect_sorted_rows(datasources.find_activity_gaps(trips_df))
    assert actual == [("a", date(2024, 2, 28), date(2024, 2, 29), 2)]


@pytest.fixture
def groups(spark):
    rows = [
        ("a", destination, "morning", count)
        for destination, count in zip("abcd", (1, 4, 2, 1))
    ]
    rows += [("b", "a", bucket, 1) for bucket in ("afternoon", "evening", "night")]
    return make_df(spark, [*rows, ("a", "a", "evening", 5)], schemas.TRIP_GROUPS)


def test_top_destination_shares_are_relative_to_all_destinations(groups):
    result = flows.get_top_destinations(groups).where("time_bucket = 'morning'")
    assert collect_sorted_rows(result.drop("origin_grid", "time_bucket")) == [
        (1, "b", 4, 0.5),
        (2, "c", 2, 0.25),
        (3, "a", 1, 0.125),
    ]


def test_intra_cell_trip_counts_as_departure_and_arrival_but_not_commute(groups):
    assert collect_sorted_rows(
        flows.compute_cell_balance(groups).where("grid = 'a'").drop("grid")
    ) == [
        ("afternoon", 0, 1, 0, 1),
        ("evening", 5, 6, 5, 1),
        ("morning", 8, 1, 1, -7),
        ("night", 0, 1, 0, 1),
    ]
    assert collect_sorted_rows(flows.find_commutes(groups)) == [("a", "b", 4, 2, 0.5)]


def test_cells_are_adjacent_diagonally_and_across_antimeridian(spark):
    routes = [("u2fkb", "ezs42"), ("u2fk9", "ezs42"), ("ezs42", "u2fkb")]
    routes += [("xbpbp", "ezs42"), ("80000", "ezs42")]
    rows = [(*route, "night", 2**n) for n, route in enumerate(routes)]
    groups_df = make_df(spark, rows, schemas.TRIP_GROUPS)
    actual = collect_sorted_rows(
        flows.with_nearby_counts(groups_df), "trip_count", "nearby_count"
    )
    assert actual == [(1, 3), (2, 3), (4, 4), (8, 24), (16, 24)]


def test_higher_geohash_precision_splits_groups(spark):
    origins = [HOME, HOME, (14.43, 50.09), WORK]
    staged_df = stage_trips(
        make_trips_df(spark, *(trip(0, origin) for origin in origins))
    )
    actual = collect_sorted_rows(
        flows.summarize_groups_by_precision(staged_df, [4, 5, 6]).drop("time_bucket")
    )
    assert actual == [(4, 1, 0, 4), (5, 2, 1, 3), (6, 3, 2, 2)]


def test_adjacent_runs_do_not_overlap(spark):
    hours = {
        "a": (1, 5),
        "b": (1, 2),
        "c": (2, 3),
        "touches": (5, 6),
        "no length": (4, 4),
    }
    intervals = {
        name: [parse_utc(f"2024-01-01 0{hour}") for hour in span]
        for name, span in hours.items()
    }
    runs = {
        name: dict(zip(("started_at", "finished_at"), span))
        for name, span in intervals.items()
    }
    assert collect_sorted_rows(
        ledger.count_overlapping_runs(make_ledger_df(spark, **runs))
    ) == [("a", 2, 1), ("b", 1, 1), ("c", 1, 1)]


def test_daily_health_includes_loads_with_null_date(spark):
    date_fields = {"created_at": parse_utc("2024-01-01 23:59:59")}
    counts = {"rows_received": 8, "rows_loaded": 6, "rows_rejected": 2}
    loads = {
        "a": {"status": "completed", **date_fields, **counts},
        "b": {"status": "FAILED", **date_fields},
    }
    assert collect_sorted_rows(
        ledger.compute_daily_health(
            make_ledger_df(spark, **loads, c={"status": "failed"})
        )
    ) == [
        (None, 1, 0, 1, 0, 0, 0, 0, None),
        (date(2024, 1, 1), 2, 1, 0, 1, 8, 6, 2, 0.25),
    ]


def test_subtotals_count_each_week_once(spark):
    trips_df = make_trips_df(
        spark, trip(1), trip(2, region="Birch"), trip(3, made="2024-01-08 06:00")
    )
    cube = reports.build_demand_cube(stage_trips(trips_df))
    assert cube.count() == 12
    by_region = cube.where("datasource IS NULL AND time_bucket IS NULL")
    assert collect_sorted_rows(
        by_region, "region", "trip_count", "week_count", "weekly_average"
    ) == [
        (None, 3, 2, 1.5),
        ("Alder", 2, 2, 1.0),
        ("Birch", 1, 1, 1.0),
    ]


def test_trends_use_calendar_weeks(spark):
    weekly_df = make_weekly_trips_df(
        spark, ("A", 1, "a", 1), ("A", 1, "b", 3), ("A", 2, "a", 6), ("A", 5, "a", 2)
    )
    actual = collect_sorted_rows(reports.compute_region_trends(weekly_df))
    assert [row[2:] for row in actual] == [
        (4, 0, None, 1.0),
        (6, 4, 1.5, 2.5),
        (2, 0, None, 2.0),
    ]


def test_box_averages_include_all_intersecting_cells(spark):
    weekly_df = make_weekly_trips_df(
        spark, ("A", 1, "u2fkb", 3), ("A", 2, "u2fk9", 4), ("A", 1, "s0000", 9)
    )
    box_bounds = [(*HOME, *HOME), (*WORK, *HOME), (-1, -1, 0, 0), (-1, -1, -1e-8, 0)]
    requests_df = make_df(
        spark, [(n, *box) for n, box in enumerate(box_bounds)], schemas.BOX_REQUESTS
    )
    actual = collect_sorted_rows(boxes.box_averages_by_cell(weekly_df, requests_df))
    assert actual == [(0, 1, 3, 3.0), (1, 2, 7, 3.5), (2, 1, 9, 9.0), (3, 0, 0, 0.0)]


def test_reports_only_latest_updates_at_or_behind_watermark(spark):
    trips_df = make_trips_df(
        spark, trip(1), trip(2, loaded="2024-01-10"), trip(3, loaded="2024-01-10")
    )
    loads = [
        (1, "02-01"),
        (2, "02-01"),
        (2, "02-01"),
        (3, "01-20"),
        (3, "02-02"),
        (4, "01-01"),
    ]
    updates = [
        trip(i, loaded=f"2024-{day}", update_id=n) for n, (i, day) in enumerate(loads)
    ]
    actual = collect_sorted_rows(
        find_updates_behind_watermark(trips_df, make_updates_df(spark, *updates)),
        "id",
        "update_id",
        "problem",
    )
    assert actual == [(2, 2, "stale"), (4, 5, "missing")]


def test_rankings_break_ties_by_key(spark, groups):
    ranked = collect_sorted_rows(
        marts.rank_groups(groups), "position", "origin_grid || destination_grid"
    )
    assert ranked == list(enumerate("aa ab ac aa ad ba ba ba".split(), start=1))
    weekly_df = make_weekly_trips_df(
        spark, ("A", 1, "a", 9), ("b", 2, "b", 1), ("C", 2, "c", 1), ("d", 2, "d", 2)
    )
    assert collect_sorted_rows(
        marts.rank_weekly(weekly_df), "position", "origin_grid"
    ) == [*enumerate("dcba", start=1)]


def test_weekly_diff_omits_net_zero_changes(spark):
    before_rows = [("A", 1, "stays", 2), ("A", 1, "empties", 3)]
    deltas = [("A", 1, "stays", -1), ("A", 1, "stays", 1), ("A", 1, "empties", -3)]
    after_df = make_weekly_trips_df(spark, *before_rows, *deltas, ("A", 1, "new", 4))
    result = marts.diff_weekly_counts(
        make_weekly_trips_df(spark, *before_rows), after_df
    ).drop("region", "week_start")
    assert collect_sorted_rows(result) == [("empties", 3, 0), ("new", 0, 4)]
