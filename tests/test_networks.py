"""Tests for graph operators on topologies that are rare in real data."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows, trip, make_trips_df
from tests.comparison import run_sql
from tripyard.operators import networks
from tripyard.queries import sql_parts
from tripyard.queries.networks import flow_communities

FLOWS_SCHEMA = "origin_grid string, destination_grid string, trip_count long"


@pytest.mark.parametrize("broadcast_limit", ["10m", -1], ids=["broadcast", "bundles"])
def test_page_rank_matches_power_iteration(
    spark, configure, monkeypatch, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(networks, "LINKS_PER_BUNDLE", 1)
    edges = [
        ("a", "a", 2),
        ("a", "b", 1),
        ("b", "c", 5),
        ("b", "sink", 1),
        ("c", "a", 1),
        ("d", "c", 3),
    ]
    nodes = ["a", "b", "c", "d", "sink"]
    weights = np.zeros((5, 5))
    for origin, destination, count in edges:
        weights[nodes.index(origin), nodes.index(destination)] = count
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    actual = dict(
        collect_sorted_rows(
            networks.page_rank(make_df(spark, edges, FLOWS_SCHEMA), iterations=7)
        )
    )
    assert actual == pytest.approx(dict(zip(nodes, scores)), rel=1e-12)


def test_hub_edges_are_distributed_across_partitions(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(networks, "LINKS_PER_BUNDLE", 50)
    routes_df = spark.range(6000).selectExpr(
        "'hub' AS origin_grid", "string(id) AS destination_grid", "1L AS trips"
    )
    joined_df = networks._build_edge_join(routes_df, 0.85)(
        make_df(spark, [("hub",)], "grid string")
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 6000 / 3


def test_two_way_areas_connect_long_chains_and_ignore_one_way_edges(spark):
    chain = [f"c{n:03}" for n in range(600)]
    edges = [(a, b, 1) for pair in pairwise(chain) for a, b in permutations(pair)]
    edges += [("c000", "x", 9), ("x", "y", 1), ("y", "x", 1), ("alone", "alone", 1)]
    assert collect_sorted_rows(
        networks.find_two_way_areas(make_df(spark, edges, FLOWS_SCHEMA))
    ) == [
        ("alone", "alone", 1),
        *((cell, "c000", 600) for cell in chain),
        ("x", "x", 2),
        ("y", "x", 2),
    ]


def test_hotspot_spans_antimeridian(spark):
    dense_origins = [(179.999, 0.001), (-179.999, -0.001), (-179.97, 0.001)] * 10
    sparse_origins = [(lon, 10) for lon in range(8)]
    trips_df = make_trips_df(
        spark,
        *(trip(n, origin) for n, origin in enumerate(dense_origins + sparse_origins)),
    )
    hotspots_df = networks.find_departure_hotspots(trips_df)
    assert collect_sorted_rows(hotspots_df, "trip_count", "hotspot_trips") == [
        (10, 10),
        (10, 20),
        (10, 20),
    ]


def test_districts_match_densely_connected_communities(spark):
    rng = random.Random(2)
    towns = [[f"{town}{n}" for n in range(8)] for town in "abc"]
    edges = [
        (a, b, rng.randint(3, 9)) for town in towns for a, b in permutations(town, 2)
    ]
    edges += [("a1", "b1", 4), ("b2", "c2", 5), ("c3", "a3", 2)]
    # Edge weights increase along the chain, so each cell's strongest neighbour is the next one.
    chain = [f"r{n:02}" for n in range(60)]
    edges += [(a, b, n + 1) for n, (a, b) in enumerate(pairwise(chain))]
    districts_df = networks.find_travel_districts(make_df(spark, edges, FLOWS_SCHEMA))
    assert collect_sorted_rows(districts_df, "grid", "district_id") == [
        (cell, cells[0]) for cells in [*towns, chain] for cell in cells
    ]


def test_districts_of_loaded_trips_have_mostly_internal_flows(spark, data_dir):
    cells = collect_sorted_rows(
        flow_communities(spark, data_dir("0.01")).drop("district_cells")
    )
    district_by_grid = {grid: district for grid, district, *_ in cells}
    internal_trips = Counter()
    crossing_trips = Counter()
    for group in run_sql(data_dir("0.01"), sql_parts.trip_groups()).to_pylist():
        endpoint_districts = {
            district_by_grid[group["origin_grid"]],
            district_by_grid[group["destination_grid"]],
        }
        for district in endpoint_districts:
            (internal_trips if len(endpoint_districts) == 1 else crossing_trips)[
                district
            ] += group["trip_count"]
    assert len(district_by_grid) == len(cells) and len(internal_trips) > 20
    assert all(
        internal_trips[district] > 3 * crossing_trips[district]
        for district in district_by_grid.values()
    )
    assert all(
        counts == [internal_trips[district], crossing_trips[district]]
        for _, district, *counts in cells
    )
