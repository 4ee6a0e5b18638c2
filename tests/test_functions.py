"""Tests for column expressions against known values and pure Python reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_utc, make_df, collect_sorted_rows, trip, make_trips_df
from tripyard.functions import geohash, times
from tripyard.functions.averages import weekly_average
from tripyard.functions.ordering import pack_pair, unpack_second
from tripyard.functions.points import great_circle_km
from tripyard.functions.text import WHITE_SPACE, trim_whitespace
from tripyard.operators.staging import with_cell_positions, with_grid_cells


def evaluate_column(spark, values, data_type, column):
    """Evaluate ``column`` for each of ``values``, supplied as an input column named ``v``."""
    df = make_df(spark, enumerate(values), f"n int, v {data_type}")
    return [result for _, result in collect_sorted_rows(df.select("n", column))]


def reference_geohash(lon: float, lat: float, length: int) -> str:
    """Encode a point with the standard geohash bisection algorithm."""
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for step in range(5 * length):
        interval = intervals[step % 2]
        is_upper = (lon, lat)[step % 2] >= sum(interval) / 2
        interval[not is_upper] = sum(interval) / 2
        bits += "01"[is_upper]
    return "".join(
        geohash.ALPHABET[int(bits[n : n + 5], 2)] for n in range(0, len(bits), 5)
    )


def compute_grid_cells(spark, points, length=5):
    trips_df = make_trips_df(spark, *(trip(n, point) for n, point in enumerate(points)))
    return [
        cell
        for _, cell in collect_sorted_rows(
            with_grid_cells(trips_df, length=length), "id", "origin_grid"
        )
    ]


def test_geohash_matches_known_values(spark):
    expected = {
        (-5.6, 42.6): "ezs42",
        (10.40744, 57.64911): "u4pru",
        (0, 0): "s0000",
        (-1e-8, -1e-8): "7zzzz",
        (180, 90): "zzzzz",
        (-180, -90): "00000",
    }
    assert compute_grid_cells(spark, expected) == list(expected.values())


@pytest.mark.parametrize("length", [1, 4, 5, 6, 7])
def test_geohash_matches_reference_including_cell_boundaries(spark, length):
    rng = random.Random(length)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(300)]
    points += [
        (n * 1.40625 + d, n * 0.703125 + d) for n in range(-40, 40) for d in (0, -1e-8)
    ]
    expected = [
        reference_geohash(round(lon, 8), round(lat, 8), length) for lon, lat in points
    ]
    assert compute_grid_cells(spark, points, length) == expected


def test_out_of_range_longitudes_wrap_and_latitudes_reflect(spark):
    out_of_range = [(190, 95), (-190, -95), (360, 0), (999, 99.5)]
    normalized = [(-170, 85), (170, -85), (0, 0), (-81, 80.5)]
    assert compute_grid_cells(spark, out_of_range) == compute_grid_cells(
        spark, normalized
    )


def test_geohash_decodes_to_cell_position(spark):
    trips_df = make_trips_df(
        spark, *(trip(n, (n * 3.7 - 180, n * 1.8 - 90)) for n in range(98))
    )
    cells_df = with_cell_positions(with_grid_cells(trips_df))
    decoded_df = cells_df.select("id", *geohash.decode_geohash("origin_grid"))
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        cells_df, "id", "origin_x", "origin_y"
    )


def test_neighbourhood_wraps_at_antimeridian_but_not_at_poles(spark):
    width = geohash.column_count()
    top = geohash.row_count() - 1
    south, middle, north = evaluate_column(
        spark,
        [0, 7 * width - 1, top * width + 5],
        "long",
        geohash.neighbourhood_cell_ids("v"),
    )
    assert {divmod(n, width) for n in south} == {
        (y, x) for y in (0, 1) for x in (width - 1, 0, 1)
    }
    assert {divmod(n, width) for n in north} == {
        (y, x) for y in (top - 1, top) for x in (4, 5, 6)
    }
    assert {divmod(n, width) for n in middle} == {
        (y, x) for y in (5, 6, 7) for x in (width - 2, width - 1, 0)
    }


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/St_Johns"])
def test_time_functions_use_utc_in_any_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    starts = [
        parse_utc("1969-12-28"),
        parse_utc("2024-01-07"),
        parse_utc("2024-02-29"),
        parse_utc("2025-03-09"),
    ]
    timestamps = [
        start + timedelta(hours=hours, microseconds=-micros_before)
        for start in starts
        for hours in range(0, 50, 3)
        for micros_before in (0, 1)
    ]
    time_fields = F.struct(
        times.utc_date("v").alias("day"),
        times.utc_hour("v").alias("hour"),
        times.time_bucket("v").alias("bucket"),
        times.week_start("v").alias("week"),
        times.month_start("v").alias("month"),
        times.format_iso_instant("v").alias("text"),
    )
    assert evaluate_column(spark, timestamps, "timestamp", time_fields) == [
        {
            "day": t.date(),
            "hour": t.hour,
            "bucket": times.TIME_BUCKETS[t.hour // 6],
            "week": t.date() - timedelta(days=t.weekday()),
            "month": date(t.year, t.month, 1),
            "text": t.isoformat(),
        }
        for t in timestamps
    ]


def test_parse_trip_time_accepts_only_valid_timestamps(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    valid = {
        "2024-02-29": parse_utc("2024-02-29"),
        "2024-01-07 23:30:00": parse_utc("2024-01-07 23:30"),
        "2024-01-07T23:30:00.12345": parse_utc("2024-01-07 23:30:00.123450"),
        "2024-01-07T23:30:00Z": parse_utc("2024-01-07 23:30"),
        "2024-01-07 23:30:00.5-02:00": parse_utc("2024-01-08 01:30:00.5"),
    }
    invalid = [
        *(
            None,
            "",
            "2024",
            "10:00:00",
            "1730673597",
            "01/04/2025 06:04",
            "2024-1-7",
            "0000-01-01",
        ),
        *(
            "2023-02-29",
            "2024-01-07 24:00:00",
            "2024-01-07 23:59:60",
            "2024-01-07 23:30",
        ),
        *(
            "2024-01-07Z",
            "2024-01-07 23:30:00.1234567",
            "2024-01-07 23:30:00+0200",
            "2024-01-07\n",
        ),
    ]
    parsed = evaluate_column(
        spark, [*valid, *invalid], "string", times.parse_trip_time(F.col("v"))
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_iso_instant_requires_utc_offset(spark):
    expected = {
        "2025-04-03T07:05:09.120000+00:00": parse_utc("2025-04-03 07:05:09.12"),
        "2025-04-03T07:05:09,5+0530": parse_utc("2025-04-03 01:35:09.5"),
        "2025-04-03T07:05Z": parse_utc("2025-04-03 07:05"),
        "2025-04-03T07:05:09": None,
        "2025-04-31T07:05:09Z": None,
        "soon": None,
    }
    parsed = evaluate_column(
        spark, expected, "string", times.parse_iso_instant(F.col("v"))
    )
    assert parsed == list(expected.values())


def test_trim_removes_all_unicode_whitespace_and_nothing_else(spark):
    texts = [
        None,
        "",
        " ",
        "a b",
        "é",
        "à",
        f"{WHITE_SPACE}x{WHITE_SPACE}",
        "x\xa0",
        "\x1fx",
    ]
    expected = [(text or "").strip(WHITE_SPACE) for text in texts]
    assert evaluate_column(spark, texts, "string", trim_whitespace("v")) == expected
    assert (
        all(character.isspace() for character in WHITE_SPACE)
        and len(set(WHITE_SPACE)) == 25
    )


def test_weekly_average_rounds_half_up(spark):
    expected = [
        (0, 0, 0.0),
        (5, 3, 1.67),
        (9, 8, 1.13),
        (41, 40, 1.03),
        (201, 200, 1.01),
    ]
    counts_df = make_df(spark, expected, "trip_count long, week_count long")
    assert (
        collect_sorted_rows(counts_df.withColumn("average", weekly_average()))
        == expected
    )


def test_pack_pair_preserves_sort_order(spark):
    pairs = [
        (a, b)
        for a in (-(10**17), -1, 0, 1, 10**17)
        for b in (-(2**63), -1, 0, 2**63 - 1)
    ]
    packed_df = make_df(spark, pairs, "a long, b long").withColumn(
        "p", pack_pair("a", "b")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(packed_df.select("p", "a", unpack_second("p")))
    ] == pairs


def test_great_circle_distances(spark):
    endpoints = [
        (0, 0, 180, 0),
        (3, 0, 3, 90),
        (14.42, 50.08, 14.42, 50.08),
        (179.5, 0, -179.5, 0),
    ]
    df = make_df(spark, endpoints, "a double, b double, c double, d double")
    actual = [
        km
        for _, km in collect_sorted_rows(
            df.select("a", great_circle_km("a", "b", "c", "d"))
        )
    ]
    assert actual == pytest.approx([20015.0868, 10007.5434, 0, 111.1949], abs=1e-4)
