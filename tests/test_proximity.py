"""Tests for trip similarity by great-circle distance, checked against brute-force comparison."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, parse_utc, collect_sorted_rows, trip
from tests.comparison import assert_same_rows, run_sql
from tripyard import schemas
from tripyard.functions.buckets import ProximityTolerance
from tripyard.operators import proximity, subcells
from tripyard.queries import flows


def make_edge_case_trips():
    """Yield trips around the antimeridian, the prime meridian, a town and the North Pole.

    Each location has a sparse cluster, a dense cluster and one with identical coordinates.
    """
    rng = random.Random(5)
    trip_ids = iter(rng.sample(range(-(1 << 35), 1 << 35), 5000))

    def jitter_point(centre, degrees):
        lon = centre[0] + rng.uniform(-degrees, degrees) * (
            20_000 if centre[1] > 89 else 1
        )
        return (lon + 180) % 360 - 180, min(
            centre[1] + rng.uniform(-degrees, degrees), 90
        )

    for centre in [(180, -17), (0, 0.002), (14.4, 60.001), (30, 89.996)]:
        for spread, count, seconds in [
            (0.008, 150, 3000),
            (0.0002, 80, 3000),
            (0, 40, 1200),
        ]:
            for _ in range(count):
                trip_time = parse_utc("1970-01-01") + timedelta(
                    seconds=rng.randrange(-seconds, seconds, 100)
                )
                yield trip(
                    next(trip_ids),
                    jitter_point(centre, spread),
                    jitter_point(centre, spread),
                    trip_time,
                )
    for outlier_origin in [(0, 0), (0, 0), (190, 10), (190, 10)]:
        yield trip(next(trip_ids), outlier_origin)


@pytest.mark.parametrize(
    ("crowd", "dense", "block"),
    [(10_000, 10_000, 10_000), (3, 10_000, 10_000), (30, 1, 10_000), (12, 15, 4)],
    ids=["pairs", "crowds", "cells", "blocks"],
)
def test_each_strategy_matches_reference_sql(
    spark, tmp_path, monkeypatch, configure, crowd, dense, block
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(proximity, "MIN_CROWD_STOPS", crowd)
    monkeypatch.setattr(proximity, "MIN_DENSE_STOPS", dense)
    monkeypatch.setattr(proximity, "MAX_BLOCK_STOPS", block)
    monkeypatch.setattr(proximity, "MAX_BLOCK_SEEKERS", 20 * block)
    pq.write_table(
        make_arrow_table(make_edge_case_trips(), schemas.RAW_TRIPS),
        tmp_path / "raw_trips.parquet",
    )
    expected = run_sql(tmp_path, flows.SIMILAR_TRIP_COUNTS_SQL)
    assert expected.num_rows > 800
    assert_same_rows(flows.similar_trip_counts(spark, tmp_path), expected)


@pytest.mark.parametrize("instants", [1, 4, 1000])
def test_subcell_counts_match_brute_force_for_shared_origin(monkeypatch, instants):
    monkeypatch.setattr(subcells, "CELL_SIZE", 6)
    rng = np.random.default_rng(instants)
    num_stops = 1200
    lon, lat = rng.normal([[14.5], [50.05]], 0.004, (2, num_stops))
    times = rng.integers(instants, size=num_stops) * (1_200_000_000 // instants)
    weights = rng.integers(1, 4, num_stops)
    origins = {"origin_lon": [14.42] * num_stops, "origin_lat": [50.08] * num_stops}
    destinations = {"destination_lon": lon, "destination_lat": lat}
    stops = pa.table(
        {"stop": np.arange(num_stops), "time": times, **origins, **destinations}
    )
    block = pa.concat_tables(
        stops.append_column("weight", [weights * side]) for side in (0, 1)
    )

    lon, lat = np.radians(lon), np.radians(lat)
    hav_lat, hav_lon = (np.sin((axis[:, None] - axis) / 2) ** 2 for axis in (lat, lon))
    distance_km = (
        2
        * 6371
        * np.arcsin(np.sqrt(hav_lat + np.outer(np.cos(lat), np.cos(lat)) * hav_lon))
    )
    time_gaps = np.abs(times[:, None] - times)
    is_similar = (
        (distance_km <= 0.5)
        & (time_gaps <= 600_000_000)
        & ~np.eye(num_stops, dtype=bool)
    )
    expected = zip(
        range(num_stops),
        is_similar @ weights,
        np.where(is_similar, time_gaps, np.inf).argmin(axis=1),
    )
    actual = subcells.match_block(block, ProximityTolerance()).drop("gap").to_pydict()
    assert list(zip(*actual.values())) == [row for row in expected if row[1]]


def test_cluster_with_ten_billion_pairs_avoids_pairwise_comparison(spark):
    num_trips = 100_000
    cluster_df = spark.range(num_trips).selectExpr(
        "id",
        "14.4 + id % 100 / 1e7 AS origin_lon",
        "50.1 AS origin_lat",
        "14.5 AS destination_lon",
        "50.2 AS destination_lat",
        "timestamp_millis(id) AS trip_datetime",
    )
    actual_df = proximity.count_similar_trips(cluster_df)
    assert collect_sorted_rows(actual_df) == [
        (n, num_trips - 1, abs(n - 1)) for n in range(num_trips)
    ]
