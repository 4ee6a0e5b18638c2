"""Tests for physical plan properties that determine how queries scale."""

import re

import pytest

from tests.comparison import get_physical_plan
from tripyard.operators import reports as report_operators
from tripyard.plans import refresh
from tripyard.plans.warehouse import WEEKLY_TRIPS
from tripyard.queries import flows, layers, records, reports, status
from tripyard.queries.inputs import read_staged_trips


@pytest.fixture
def folder(data_dir):
    return data_dir("0.001")


def test_staging_and_parsing_avoid_shuffles_and_python_udfs(spark, folder):
    for df in (
        read_staged_trips(spark, folder),
        records.parse_trip_records(spark, folder),
    ):
        assert not re.search("Exchange|Python", get_physical_plan(df))


def test_each_field_is_parsed_once(spark, folder):
    assert (
        get_physical_plan(records.parse_trip_records(spark, folder)).count(
            "regexp_extract"
        )
        == 4
    )


def test_bbox_filter_is_pushed_down(spark, folder):
    pushed_filters = re.search(
        r"PushedFilters: .*", get_physical_plan(reports.trips_in_bbox(spark, folder))
    )[0]
    assert "GreaterThanOrEqual(origin_lon,14.0" in pushed_filters
    assert "LessThanOrEqual(origin_lat,50.2" in pushed_filters


def test_region_filter_is_pushed_down_to_partial_aggregates(spark, folder, warehouse):
    refresh.refresh_marts(warehouse, [WEEKLY_TRIPS], read_staged_trips(spark, folder))
    plan = get_physical_plan(
        report_operators.region_average(warehouse.table("weekly_trips"), "Alder")
    )
    assert "EqualTo(region,Alder)" in plan


def test_preview_avoids_global_sort(spark, folder):
    plan = get_physical_plan(layers.preview_trips(spark, folder))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_reports_prune_unused_columns(spark, folder):
    plan = get_physical_plan(reports.weekly_counts_bbox(spark, folder))
    read_schema = re.search(r"ReadSchema: struct<(origin.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "origin_lat",
        "origin_lon",
        "trip_datetime",
    ]


@pytest.mark.parametrize(
    "query",
    [
        reports.weekly_average_bbox,
        reports.weekly_average_bbox_cells,
        flows.commute_pairs,
        flows.neighbour_trip_groups,
        flows.region_flow_matrix,
        layers.trip_groups_ordered,
        status.overlapping_runs,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_geohash_filter(
    spark, folder, query
):
    plan = get_physical_plan(query(spark, folder))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Condition : .*concat_ws", plan
    )
