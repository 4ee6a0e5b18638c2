"""WKT ``POINT (lon lat)`` parsing, point structs and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = 4326
EARTH_RADIUS_KM = 6371.0

# Text must start with a point, longitude first; anything after the closing parenthesis is ignored.
_POINT_PATTERN_TEMPLATE = r"(?U)^\s*POINT\s*\(\s*({0})\s+({0})\s*\)"
# The lenient pattern accepts coordinates such as "1.2.3"; the numeric one requires valid numbers.
_LENIENT_POINT_PATTERN = _POINT_PATTERN_TEMPLATE.format(r"[-0-9.]+")
_NUMERIC_POINT_PATTERN = _POINT_PATTERN_TEMPLATE.format(
    r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
)


def looks_like_point(text: Column) -> Column:
    """Apply the lenient point check used on the first records of a file. False for null."""
    return F.coalesce(text.rlike(_LENIENT_POINT_PATTERN), F.lit(False))


def is_point(text: Column) -> Column:
    """Return whether ``text`` starts with a point with two numeric coordinates. False for null."""
    return F.coalesce(text.rlike(_NUMERIC_POINT_PATTERN), F.lit(False))


def longitude_text(text: Column | str) -> Column:
    """Extract the raw, possibly non-numeric longitude, or an empty string if no point matches."""
    return F.regexp_extract(text, _LENIENT_POINT_PATTERN, 1)


def latitude_text(text: Column | str) -> Column:
    """Extract the raw, possibly non-numeric latitude, or an empty string if no point matches."""
    return F.regexp_extract(text, _LENIENT_POINT_PATTERN, 2)


def wgs84_point(lon: str, lat: str) -> Column:
    """Build the stored WGS 84 point struct from the named coordinate columns."""
    return F.expr(
        f"named_struct('lon', double({lon}), 'lat', double({lat}), 'srid', {WGS84})"
    )


def is_plausible_position(lon: str, lat: str) -> Column:
    """Return whether a position is in range and not (0, 0), which devices report without a fix."""
    return F.expr(
        f"abs({lon}) <= 180 AND abs({lat}) <= 90 AND NOT ({lon} = 0 AND {lat} = 0)"
    )


def great_circle_km(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Compute the haversine distance in km between two positions, given their column names."""
    sin_half_dlat = f"sin(radians(double({other_lat}) - double({lat})) / 2)"
    sin_half_dlon = f"sin(radians(double({other_lon}) - double({lon})) / 2)"
    cos_lat_product = f"cos(radians(double({lat}))) * cos(radians(double({other_lat})))"
    haversine = f"{sin_half_dlat} * {sin_half_dlat} + {cos_lat_product} * {sin_half_dlon} * {sin_half_dlon}"
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")
