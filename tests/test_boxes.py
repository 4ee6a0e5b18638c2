"""Test filtering by one bounding box and spatial joins against a table of boxes."""

import math
import random

from tests.builders import make_df, collect_sorted_rows, trip, make_trips_df
from tripyard import Box, schemas
from tripyard.operators import boxes

EDGE_CASE_BOXES = [
    Box(14.0, 49.9, 14.7, 50.2),
    Box(14.7, 50.2, 14.0, 49.9),
    Box(14.7, 50.2, 14.7, 50.2),
    Box(14.700000001, 0, 14.700000019, 90),
    Box(14.700000001, 0, 14.700000009, 90),
    Box(170, -90, -170, 90),
    Box(-math.inf, -1e300, math.inf, 1e300),
    Box(2000, 0, 3000, 90),
    Box(math.nan, -90, 180, 90),
]
EDGE_CASE_POINTS = [
    (14.0, 49.9),
    (14.7, 50.2),
    (14.70000001, 50.2),
    (179, 0),
    (999.99999999, -99.5),
]


def box_contains(box, point):
    bounds = ((box.min_lon, box.max_lon), (box.min_lat, box.max_lat))
    return all(
        a <= value <= b or b <= value <= a for value, (a, b) in zip(point, bounds)
    )


def test_single_box_filter_uses_exact_bounds(spark):
    trips_df = make_trips_df(
        spark, *(trip(n, point) for n, point in enumerate(EDGE_CASE_POINTS))
    )
    for box in EDGE_CASE_BOXES:
        expected = [
            (n,) for n, point in enumerate(EDGE_CASE_POINTS) if box_contains(box, point)
        ]
        assert (
            collect_sorted_rows(boxes.trips_in_box(trips_df, box), "id") == expected
        ), box


def test_index_matches_each_pair_once_for_any_box_size(spark):
    rng = random.Random(3)

    def make_random_point():
        scale = rng.choice([0.5, 5, 90])
        return tuple(round(rng.uniform(-scale, scale) * 32) / 32 for _ in range(2))

    points = [*EDGE_CASE_POINTS, *(make_random_point() for _ in range(400))]
    query_boxes = [
        *EDGE_CASE_BOXES,
        *(Box(*make_random_point(), *make_random_point()) for _ in range(80)),
    ]
    index = boxes.BoxIndex(
        make_df(
            spark,
            [(n, *box) for n, box in enumerate(query_boxes)],
            schemas.BOX_REQUESTS,
        )
    )
    trips_df = make_trips_df(spark, *(trip(n, point) for n, point in enumerate(points)))
    assert collect_sorted_rows(
        index.match(trips_df, "origin_lon", "origin_lat"), "request_id", "id"
    ) == [
        (b, p)
        for b, box in enumerate(query_boxes)
        for p, point in enumerate(points)
        if box_contains(box, point)
    ]
