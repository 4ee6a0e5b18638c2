"""Tests for sketch error bounds and model accuracy on holdout data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows, trip, make_trips_df
from tests.comparison import run_sql
from tripyard import schemas
from tripyard.models import hubs
from tripyard.models.anomalies import score_trips
from tripyard.models.destinations import (
    fit_destination_model,
    with_predicted_destination,
)
from tripyard.models.forecast import forecast_regions
from tripyard.models.regions import predict_regions
from tripyard.operators import sketches
from tripyard.operators.staging import stage_trips
from tripyard.queries import estimates
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import raw_trips


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir("0.01")


@pytest.fixture(scope="module")
def staged(folder):
    return run_sql(folder, f"SELECT * FROM {sql.staged()}").to_pandas()


def commonest(values):
    return values.mode().min()


def test_approx_distinct_routes_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT region, week_start, count(*), count(DISTINCT origin_grid || destination_grid)
        FROM {sql.staged()} GROUP BY region, ROLLUP (week_start)"""
    expected = {
        row[:3]: row[3] for row in zip(*run_sql(folder, exact_sql).to_pydict().values())
    }
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_distinct_routes(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distance_quantiles_are_within_rank_error(spark, folder):
    exact_sql = f"""SELECT datasource, list_sort(list({sql.distance_km("origin", "destination")}))
        FROM {sql.VALID_COORDINATE_TRIPS} GROUP BY ALL"""
    distances = dict(zip(*run_sql(folder, exact_sql).to_pydict().values()))
    actual = collect_sorted_rows(estimates.approx_distance_quantiles(spark, folder))
    assert {row[:2] for row in actual} == {
        (source, len(km)) for source, km in distances.items()
    }
    for source, count, *quantiles in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.clip(
                [np.floor((q - 0.002) * count), np.ceil((q + 0.002) * count) + 1],
                1,
                count,
            )
            low, high = (distances[source][int(rank) - 1] for rank in ranks)
            assert low * (1 - 1e-6) <= estimate <= high * (1 + 1e-6)


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, order
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    num_rows = 500_000
    df = spark.range(num_rows, numPartitions=5).sortWithinPartitions(F.expr(order))
    df = df.selectExpr(
        "string(if(id % 4 = 0, -floor(sqrt(id / 4)), id)) AS origin_grid",
        "'s0000' AS destination_grid",
        "'night' AS time_bucket",
    )
    exact_counts = dict(
        collect_sorted_rows(
            df.groupBy("origin_grid").count().where(f"count >= {0.0005 * num_rows}")
        )
    )
    actual = dict(
        collect_sorted_rows(
            sketches.find_heavy_hitters(df), "origin_grid", "estimated_trips"
        )
    )
    required_groups = {
        group for group, count in exact_counts.items() if count >= 0.001 * num_rows
    }
    assert required_groups and required_groups <= set(actual) <= set(exact_counts)
    assert all(
        abs(actual[group] - exact_counts[group]) <= 0.0002 * num_rows
        for group in actual
    )


def test_approx_busiest_groups_are_within_error_bounds(spark, folder, staged):
    exact_counts = staged.value_counts(
        ["origin_grid", "destination_grid", "time_bucket"]
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_busiest_groups(spark, folder))
    }
    assert set(exact_counts[exact_counts >= 0.001 * len(staged)].index) <= set(actual)
    assert actual == pytest.approx(
        {group: exact_counts[group] for group in actual}, abs=0.0002 * len(staged)
    )
    assert min(exact_counts[group] for group in actual) >= 0.0005 * len(staged)


def test_forecast_outperforms_last_week_baseline(spark, folder, staged):
    result = estimates.forecast_weekly_trips(spark, folder).toPandas()
    train_df = staged[staged.trip_datetime < estimates.HOLDOUT_START]
    last_week_counts = train_df[
        train_df.week_start == date(2025, 2, 24)
    ].region.value_counts()
    naive = result.region.map(last_week_counts).fillna(0)
    assert len(result) == 4 * train_df.region.nunique() and (result.forecast >= 0).all()
    error, naive_error = (
        sum(abs(pred - result.actual_count)) for pred in (result.forecast, naive)
    )
    assert error < naive_error


def test_forecast_fits_trend_despite_outlier_and_ignores_future_data(spark):
    start = date(2025, 3, 3)
    counts = {
        week: 300 if week == -3 else 1000 + 10 * week for week in range(-20, 0)
    } | {1: 99_999}
    rows = [
        ("Alder", start + timedelta(weeks=week), "u2fkb", n)
        for week, n in counts.items()
    ]
    rows += [("Ancient", date(2000, 1, 3), "u2fkb", 5), ("New", start, "u2fkb", 5)]
    forecast_df = forecast_regions(
        make_df(spark, rows, schemas.WEEKLY_TRIPS), start, weeks=2
    )
    assert collect_sorted_rows(
        forecast_df, "region", "round(forecast, 6)", "actual_count"
    ) == [
        ("Alder", 1000, 0),
        ("Alder", 1010, 99_999),
        ("Ancient", 0, 0),
        ("Ancient", 0, 0),
    ]


@pytest.mark.parametrize("silent_weeks", [26, 27, 500])
def test_forecast_trains_on_stale_history(spark, silent_weeks):
    start = date(2025, 3, 3)
    weeks = [start - timedelta(weeks=silent_weeks + offset) for offset in range(40)]
    weekly_df = make_df(
        spark, [("Alder", week, "u2fkb", 1000) for week in weeks], schemas.WEEKLY_TRIPS
    )
    assert collect_sorted_rows(
        forecast_regions(weekly_df, start, weeks=1), "round(forecast, 6)"
    ) == [(1000,)]


def test_destination_model_outperforms_region_mode_baseline(spark, folder, staged):
    is_train = staged.trip_datetime < estimates.HOLDOUT_START
    mode_by_region = staged[is_train].groupby("region").destination_grid.agg(commonest)
    holdout_df = staged[~is_train].merge(
        estimates.predict_destination(spark, folder).toPandas()
    )
    assert (
        len(holdout_df) == (~is_train).sum() and holdout_df.predicted_grid.notna().all()
    )
    baseline_errors = (
        holdout_df.region.map(mode_by_region) != holdout_df.destination_grid
    ).sum()
    assert (
        holdout_df.predicted_grid != holdout_df.destination_grid
    ).sum() <= 0.95 * baseline_errors


def test_destination_prediction_has_no_target_leakage(spark):
    model = fit_destination_model(
        stage_trips(make_trips_df(spark, *map(trip, range(10))))
    )
    holdout_df = stage_trips(
        make_trips_df(
            spark, trip(1, destination=(1, 1)), trip(2, (-5.6, 42.6), region="?")
        )
    )
    predictions_df = with_predicted_destination(holdout_df, model)
    assert collect_sorted_rows(predictions_df, "id", "predicted_grid") == [
        (1, "u2fk9"),
        (2, "ezs42"),
    ]


def test_region_model_outperforms_one_degree_grid_baseline(spark, folder):
    baseline = run_sql(
        folder,
        f"""
        SELECT count(*) FILTER (usual IS DISTINCT FROM trip.region) AS misses, count(*) AS labelled
        FROM {sql.validated()} LEFT JOIN (
            SELECT floor(origin_lon) AS x, floor(origin_lat) AS y, mode(region) AS usual
            FROM raw_trips GROUP BY ALL)
        ON x = floor(trip.origin_lon) AND y = floor(trip.origin_lat)
        WHERE NOT bad_origin AND trip.region <> ''""",
    ).to_pylist()[0]
    result = (
        estimates.infer_region(spark, folder).toPandas().dropna(subset="given_region")
    )
    assert len(result) == baseline["labelled"]
    assert (result.predicted_region != result.given_region).sum() <= baseline[
        "misses"
    ] / 2


def test_predicts_region_for_every_parseable_origin(spark):
    train_df = stage_trips(
        make_trips_df(spark, trip(1), trip(2), trip(3, (7.68, 45.07), region="Birch"))
    )
    origins = [
        "POINT (7.7 45.2)",
        "POINT (-120 -40)",
        f"POINT ({'9' * 400} 0)",
        "POINT (1.2.3 4)",
    ]
    records_df = make_df(
        spark, [("a", n, " ", o) for n, o in enumerate(origins)], schemas.TRIP_RECORDS
    )
    assert collect_sorted_rows(
        predict_regions(train_df, records_df).drop("ingestion_id")
    ) == [
        (0, None, "Birch"),
        (1, None, "Alder"),
        (2, None, "Alder"),
    ]


def check_hubs_and_get_relative_inertia(trips_df, hub_rows):
    """Validate each region's hubs and return their inertia relative to one centroid per region."""
    hub_inertia = baseline_inertia = 0
    origins = trips_df.select("region", "origin_lon", "origin_lat").toPandas()
    for region, region_origins in origins.groupby("region"):
        coords = region_origins[["origin_lon", "origin_lat"]].to_numpy()
        median = np.sort(coords, axis=0)[(len(coords) - 1) // 2]
        points = coords[(abs(coords - median) <= 1).all(axis=1)].astype(float)
        region_hubs = [hub[1:] for hub in hub_rows if hub[0] == region]
        assert len(region_hubs) == min(5, len(np.unique(points, axis=0)))
        if not region_hubs:
            continue
        centroids = [hub[1:3] for hub in region_hubs]
        assert centroids == sorted(set(centroids))
        squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
        for index, (hub_no, lon, lat, count, total) in enumerate(region_hubs):
            members = points[squared_distances.argmin(axis=1) == index]
            assert (hub_no, count, total) == (index + 1, len(members), len(points))
            assert np.hypot(*(members.mean(axis=0) - (lon, lat))) <= 0.005
        hub_inertia += squared_distances.min(axis=1).sum()
        baseline_inertia += ((points - points.mean(axis=0)) ** 2).sum()
    return hub_inertia / baseline_inertia


def test_hubs_have_low_inertia_and_are_independent_of_partitioning(spark, folder):
    hub_rows = collect_sorted_rows(estimates.origin_hubs(spark, folder))
    assert (
        check_hubs_and_get_relative_inertia(raw_trips(spark, folder), hub_rows) <= 0.4
    )
    assert (
        collect_sorted_rows(hubs.find_hubs(raw_trips(spark, folder).repartition(5)))
        == hub_rows
    )


def test_hubs_handle_regions_below_grid_resolution(spark):
    regions = {
        "one point": [(14.3, 50.1)] * 7,
        "a hair apart": [(14 + n * 1e-8, 50) for n in (0, 0, 0, 1, 2, 3, 5, 8)],
        "edge and stray": [(10, 10), (10, 10), (10, 10), (11, 9), (11.00000001, 10)],
        "only strays": [(0, 50), (50, 0)],
    }
    origins = [(name, origin) for name in regions for origin in regions[name]]
    trips_df = make_trips_df(
        spark,
        *(trip(n, origin, region=name) for n, (name, origin) in enumerate(origins)),
    )
    assert (
        check_hubs_and_get_relative_inertia(
            trips_df, collect_sorted_rows(hubs.find_hubs(trips_df))
        )
        <= 0.4
    )


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(4)

    def random_point():
        return rng.gauss(14.4, 0.05), rng.gauss(50.1, 0.03)

    def random_morning():
        return f"2024-01-{rng.randint(1, 28):02} {rng.randint(7, 9):02}:00"

    normal_trips = [
        trip(n, random_point(), random_point(), random_morning()) for n in range(2000)
    ]
    anomalies = [
        trip(-1, (0, 0), (0.01, 0.05), random_morning()),
        trip(-2, random_point(), (50.1, 14.4), random_morning()),
        trip(-3, random_point(), random_point(), "2000-01-01 03:00"),
    ]
    only_trip_in_region = trip(-4, (7.68, 45.07), region="Birch")
    scored_df = (
        score_trips(
            stage_trips(
                make_trips_df(spark, *normal_trips, *anomalies, only_trip_in_region)
            )
        )
        .toPandas()
        .set_index("id")
    )
    assert len(scored_df) == 2004 and np.isfinite(scored_df.score).all()
    assert set(scored_df.score.nlargest(3).index) == {-1, -2, -3}
    assert scored_df.main_reason[-3] == "time"
    assert scored_df.origin_score[-2] < 3 < scored_df.length_score[-2]


def test_invalid_coordinates_get_high_anomaly_scores(spark, folder):
    scored_df = estimates.unusual_trip_scores(spark, folder).toPandas()
    is_valid = scored_df.id.isin(
        run_sql(folder, f"FROM {sql.VALID_COORDINATE_TRIPS}")["id"].to_pylist()
    )
    assert scored_df.score[~is_valid].median() > scored_df.score[is_valid].quantile(
        0.98
    )
