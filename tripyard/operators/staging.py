"""Enrich raw trips with points, grid cells, time of day and week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.geohash import GRID_LENGTH, encode_geohash, cell_x, cell_y
from tripyard.functions.points import wgs84_point
from tripyard.functions.times import time_bucket, week_start

ENDS = ("origin", "destination")
POINT_COLUMNS = ("origin_geom", "destination_geom")


def with_cell_positions(
    trips: DataFrame, endpoints: Sequence[str] = ENDS, length: int = GRID_LENGTH
) -> DataFrame:
    """Add the grid coordinates of each endpoint as ``<end>_x`` and ``<end>_y``."""
    # Casting each decimal once, up front, halves both the generated code and the time taken.
    casts = {
        f"_{end}_{axis}": f"{end}_{axis}"
        for end in endpoints
        for axis in ("lon", "lat")
    }
    converted = trips.selectExpr(
        "*", *(f"double({c}) AS {name}" for name, c in casts.items())
    )
    x_columns = {f"{end}_x": cell_x(f"_{end}_lon", length) for end in endpoints}
    y_columns = {f"{end}_y": cell_y(f"_{end}_lat", length) for end in endpoints}
    return converted.withColumns(x_columns | y_columns).drop(*casts)


def with_grid_cells(
    trips: DataFrame,
    endpoints: Sequence[str] = ENDS,
    length: int = GRID_LENGTH,
    suffix: str = "grid",
) -> DataFrame:
    """Add the geohash of each endpoint, by default as ``origin_grid`` and ``destination_grid``."""
    geohashes = {
        f"{end}_{suffix}": encode_geohash(f"{end}_x", f"{end}_y", length)
        for end in endpoints
    }
    with_positions = with_cell_positions(trips, endpoints, length)
    return with_positions.withColumns(geohashes).drop(
        *(f"{end}_{axis}" for end in endpoints for axis in "xy")
    )


def with_points(trips: DataFrame) -> DataFrame:
    """Add both endpoints as WGS84 points, ``origin_geom`` and ``destination_geom``."""
    return trips.withColumns(
        {f"{e}_geom": wgs84_point(f"{e}_lon", f"{e}_lat") for e in ENDS}
    )


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add ``time_bucket`` and ``week_start``, both in UTC."""
    return trips.withColumns(
        {
            "time_bucket": time_bucket("trip_datetime"),
            "week_start": week_start("trip_datetime"),
        }
    )


def stage_trips(raw: DataFrame) -> DataFrame:
    """Transform raw trips to the staged schema, with one output row per input row."""
    return with_calendar(with_grid_cells(with_points(raw))).selectExpr(
        *schemas.STAGED_TRIPS.names
    )


def preview_staged_trips(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Stage the ``limit`` trips with the smallest ids.

    Only the id column is fully scanned; Parquet can then skip row groups with larger ids.
    """
    max_id = raw.select("id").orderBy("id").limit(limit).agg(F.max("id")).scalar()
    return stage_trips(raw.where(F.col("id") <= max_id))
