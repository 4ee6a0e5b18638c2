"""Reports on trips that start inside bounding boxes.

Bounds are inclusive and corners may be given in either order. Boxes do not wrap at the
antimeridian, and a box with a NaN coordinate is empty.
"""

import math
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripyard import schemas
from tripyard.functions.averages import weekly_average
from tripyard.functions.geohash import (
    decode_geohash,
    cell_x,
    cell_y,
    column_count,
    row_count,
)
from tripyard.operators.reports import average_weeks
from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize

# Boxes are indexed by square tiles of these sizes, in degrees. Each box uses the smallest size that
# needs at most _MAX_TILES_ACROSS tiles per side. Stored coordinates stay within _COORDINATE_LIMIT.
_TILE_DEGREES = (1 / 16, 2.0, 64.0)
_MAX_TILES_ACROSS = 32
_COORDINATE_LIMIT = 1000


class Box(NamedTuple):
    """Bounding box defined by two opposite corners, in degrees."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float


def trips_in_box(trips: DataFrame, box: Box) -> DataFrame:
    """Return trips that start in ``box``. The filter is pushed down to the Parquet scan."""
    return trips.where(
        _between("origin_lon", box.min_lon, box.max_lon, schemas.LONGITUDE)
        & _between("origin_lat", box.min_lat, box.max_lat, schemas.LATITUDE)
    )


def box_average(staged: DataFrame, box: Box) -> DataFrame:
    """Return a single row with the average weekly count of trips that start in ``box``."""
    counts = (
        trips_in_box(staged, box)
        .groupBy("week_start")
        .agg(F.count("*").alias("trip_count"))
    )
    return average_weeks(counts).select("weekly_average")


class BoxIndex:
    """Spatial index over a table of boxes (``request_id`` and four bounds) for point-in-box joins.

    Each box is indexed by the tiles it overlaps, and each point probes its own tile at every size.
    This gives an equi-join that compares a point only with nearby boxes, once per box.
    """

    def __init__(self, boxes: DataFrame):
        extent = "greatest(max_lon - min_lon, max_lat - min_lat)"
        size_cases = [
            f"WHEN {extent} <= {s * _MAX_TILES_ACROSS} THEN {s}D" for s in _TILE_DEGREES
        ]
        tiles = (
            _normalize_boxes(boxes, _COORDINATE_LIMIT, _COORDINATE_LIMIT)
            .selectExpr("*", f"CASE {' '.join(size_cases)} END AS size")
            .selectExpr(
                "*",
                "explode(sequence(floor(min_lon / size), floor(max_lon / size))) AS x",
            )
            .selectExpr(
                "*",
                "explode(sequence(floor(min_lat / size), floor(max_lat / size))) AS y",
            )
            .selectExpr(
                "request_id", *Box._fields, f"{_tile_key('x', 'y', 'size')} AS _tile"
            )
        )
        self._tiles = Lookup(tiles, ["_tile"])

    def match(self, points: DataFrame, lon: str, lat: str) -> DataFrame:
        """Return one row per point and containing box, with the box's ``request_id`` added."""
        keys = (
            _tile_key(f"floor(_lon / {s}D)", f"floor(_lat / {s}D)", f"{s}D")
            for s in _TILE_DEGREES
        )
        probes = points.selectExpr(
            "*", f"double({lon}) AS _lon", f"double({lat}) AS _lat"
        )
        probes = probes.selectExpr("*", f"explode(array({', '.join(keys)})) AS _tile")
        return (
            self._tiles.join(probes)
            .where(
                "_lon >= min_lon AND _lon <= max_lon AND _lat >= min_lat AND _lat <= max_lat"
            )
            .selectExpr("request_id", *points.columns)
        )

    def weekly_counts(self, staged: DataFrame) -> DataFrame:
        """Count trips per box and week, omitting weeks with no trips."""
        origins = staged.select("id", "origin_lon", "origin_lat", "week_start")
        matches = self.match(origins, "origin_lon", "origin_lat")
        return matches.groupBy("request_id", "week_start").agg(
            F.count("*").alias("trip_count")
        )


def average_box_weeks(weekly_counts: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate weekly counts to ``trip_count`` and ``weekly_average`` per box, defaulting to 0."""
    averages = average_weeks(weekly_counts, "request_id").drop("week_count")
    return boxes.select("request_id").join(averages, "request_id", "left").fillna(0)


def box_averages(staged: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute ``trip_count`` and ``weekly_average`` for all boxes in a single pass."""
    return average_box_weeks(BoxIndex(boxes).weekly_counts(staged), boxes)


def box_averages_by_cell(weekly: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute box averages from the weekly mart alone, counting each intersecting cell in full."""
    width = 360 / column_count()
    height = 180 / row_count()
    snapped = _normalize_boxes(boxes, 180, 90).withColumns(
        {
            **{bound: cell_x(bound) * width for bound in ("min_lon", "max_lon")},
            **{bound: cell_y(bound) * height for bound in ("min_lat", "max_lat")},
        }
    )
    x, y = decode_geohash("origin_grid")
    cells = weekly.withColumns({"cell_lon": x * width, "cell_lat": y * height})
    totals = (
        BoxIndex(materialize(snapped))
        .match(cells, "cell_lon", "cell_lat")
        .groupBy("request_id")
        .agg(
            F.count_distinct("origin_grid").alias("cell_count"),
            F.sum("trip_count").alias("trip_count"),
            F.count_distinct("week_start").alias("week_count"),
        )
    )
    box_totals = boxes.select("request_id").join(totals, "request_id", "left").fillna(0)
    return box_totals.withColumn("weekly_average", weekly_average()).drop("week_count")


def _between(column: str, bound_a: float, bound_b: float, dtype: DecimalType) -> Column:
    """Build a range filter with literals of the column's type; doubles prevent Parquet pushdown."""
    step = Decimal(1).scaleb(-dtype.scale)
    max_value = Decimal(1).scaleb(dtype.precision - dtype.scale) - step
    if math.isnan(bound_a) or math.isnan(bound_b):
        return F.lit(False)
    low, high = sorted(Decimal(str(bound)) for bound in (bound_a, bound_b))
    if low > max_value or high < -max_value:
        return F.lit(False)
    low = max(low, -max_value).quantize(step, ROUND_CEILING)
    high = min(high, max_value).quantize(step, ROUND_FLOOR)
    return F.col(column).between(F.lit(low).cast(dtype), F.lit(high).cast(dtype))


def _normalize_boxes(boxes: DataFrame, lon_limit: int, lat_limit: int) -> DataFrame:
    """Order each box's bounds, clip them to the limits and drop boxes that end up empty."""
    return (
        boxes.dropna(subset=Box._fields)
        .selectExpr(
            "request_id",
            f"greatest(least(min_lon, max_lon), -{lon_limit}D) AS min_lon",
            f"greatest(least(min_lat, max_lat), -{lat_limit}D) AS min_lat",
            f"least(greatest(min_lon, max_lon), {lon_limit}D) AS max_lon",
            f"least(greatest(min_lat, max_lat), {lat_limit}D) AS max_lat",
        )
        .where("min_lon <= max_lon AND min_lat <= max_lat")
    )


def _tile_key(x: str, y: str, size: str) -> str:
    """Return a SQL expression that packs a tile's size, column and row into an integer join key."""
    return f"shiftleft(shiftleft(bigint({size} / {_TILE_DEGREES[0]}D), 16) + {x}, 16) + {y}"
