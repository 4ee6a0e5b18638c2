"""DuckDB SQL fragments shared by multiple queries."""

from tripyard import schemas
from tripyard.functions.geohash import ALPHABET

RAW_COLUMNS = ", ".join(schemas.RAW_TRIPS.names)
TRIP_COLUMNS = ", ".join(schemas.TRIP.names)
TEXT_COLUMNS = ", ".join(schemas.TEXT_RECORD.names)


def utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def monday(timestamp: str) -> str:
    """Return SQL for the start date of the UTC week containing ``timestamp``."""
    return f"date_trunc('week', {utc(timestamp)})::DATE"


def average(trip_count: str, week_count: str) -> str:
    """Return SQL for trips per week, rounded to two decimal places, or 0 if there are no weeks."""
    return f"coalesce((200 * {trip_count} + {week_count}) // nullif(2 * {week_count}, 0), 0)::DOUBLE / 100"


def grid_x(lon: str, length: int = 5) -> str:
    """Return SQL for the geohash grid column of a stored longitude, in exact integer arithmetic."""
    num_columns = 2 ** ((5 * length + 1) // 2)
    scaled_lon = (
        f"((({lon}::DECIMAL(30, 8) + 180) % 360 + 360) % 360 * 100000000)::BIGINT"
    )
    return f"if({lon} = 180, {num_columns - 1}, {scaled_lon} * {num_columns} // 36000000000)"


def grid_y(lat: str, length: int = 5) -> str:
    """Return SQL for the geohash grid row of a stored latitude, in exact integer arithmetic."""
    num_rows = 2 ** (5 * length // 2)
    normalized_lat = f"if(abs({lat}) > 90, sign({lat})::INT * 180 - {lat}, {lat})"
    scaled_lat = f"((({normalized_lat})::DECIMAL(30, 8) + 90) * 100000000)::BIGINT"
    return f"least({scaled_lat} * {num_rows} // 18000000000, {num_rows - 1})"


def geohash(x: str, y: str, length: int = 5) -> str:
    """Return SQL that encodes a cell as a geohash by interleaving its column and row bits."""
    bit_widths = ((5 * length + 1) // 2, 5 * length // 2)
    bits = [
        f"({(x, y)[n % 2]} >> {bit_widths[n % 2] - 1 - n // 2} & 1)"
        for n in range(5 * length)
    ]
    char_indices = (
        " + ".join(
            f"{bit} * {16 >> n}" for n, bit in enumerate(bits[start : start + 5])
        )
        for start in range(0, len(bits), 5)
    )
    return " || ".join(
        f"substr('{ALPHABET}', 1 + {index}, 1)" for index in char_indices
    )


def staged(trips: str = "raw_trips") -> str:
    """Return a subquery that adds geohash cells, time bucket and week start to ``trips``."""
    return f"""(
    SELECT * EXCLUDE (x1, y1, x2, y2),
        {geohash("x1", "y1")} AS origin_grid,
        {geohash("x2", "y2")} AS destination_grid,
        ['night', 'morning', 'afternoon', 'evening'][hour({utc("trip_datetime")}) // 6 + 1]
            AS time_bucket,
        {monday("trip_datetime")} AS week_start
    FROM (
        SELECT *, {grid_x("origin_lon")} AS x1, {grid_y("origin_lat")} AS y1,
            {grid_x("destination_lon")} AS x2, {grid_y("destination_lat")} AS y2
        FROM {trips}))"""


def trip_groups(trips: str = "raw_trips") -> str:
    """Return a query that aggregates ``trips`` into the similar-trips mart."""
    return f"""
    SELECT origin_grid, destination_grid, time_bucket, count(*) AS trip_count,
        min(trip_datetime) AS first_trip_at, max(trip_datetime) AS last_trip_at
    FROM {staged(trips)} GROUP BY ALL"""


def weekly_trips(trips: str = "raw_trips") -> str:
    """Return a query that aggregates ``trips`` into the weekly mart."""
    return f"""
    SELECT region, week_start, origin_grid, count(*) AS trip_count
    FROM {staged(trips)} GROUP BY ALL"""


def distance_km(from_prefix: str, to_prefix: str) -> str:
    """Return SQL for the haversine distance between two points, given their column prefixes."""
    lon, lat, lon2, lat2 = (
        f"{p}_{axis}::DOUBLE"
        for p in (from_prefix, to_prefix)
        for axis in ("lon", "lat")
    )
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({lat2}))
        * pow(sin(radians({lon2} - {lon}) / 2), 2))))"""


def stripped(text: str) -> str:
    """Return SQL that trims Unicode whitespace from ``text``; null becomes an empty string."""
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    return (
        f"regexp_replace(coalesce({text}, ''), '^{whitespace}|{whitespace}$', '', 'g')"
    )


def validated(records: str = "trip_records") -> str:
    """Return a subquery that adds the typed ``trip``, validation flags and ``reject_reason``."""
    number_pattern = r"(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
    point_pattern = rf"^POINT\s*\(\s*{number_pattern}\s+{number_pattern}\s*\)"
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    return rf"""(
    WITH texts AS (
        SELECT *, {stripped("datetime")} AS t,
            regexp_extract({stripped("origin_coord")}, '{point_pattern}', ['lon', 'lat']) AS o,
            regexp_extract({stripped("destination_coord")}, '{point_pattern}', ['lon', 'lat']) AS d
        FROM {records}
    ), typed AS (
        SELECT *, struct_pack(
            region := {stripped("region")},
            origin_lat := try_cast(o.lat AS DECIMAL(10, 8)),
            origin_lon := try_cast(o.lon AS DECIMAL(11, 8)),
            destination_lat := try_cast(d.lat AS DECIMAL(10, 8)),
            destination_lon := try_cast(d.lon AS DECIMAL(11, 8)),
            trip_datetime := CASE WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d({time_pattern})?')
                THEN try_cast(t || CASE WHEN length(t) = 10 THEN ' 00:00:00Z'
                    WHEN regexp_matches(t, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
                    AS TIMESTAMPTZ) END,
            datasource := {stripped("datasource")}) AS trip
        FROM texts)
    SELECT *,
        o.lon = '' AS bad_origin,
        d.lon = '' AS bad_destination,
        '' IN (trip.region, trip.datasource, t) AS empty_value,
        t <> '' AND trip.trip_datetime IS NULL AS bad_datetime,
        trip.origin_lat + trip.origin_lon + trip.destination_lat + trip.destination_lon IS NULL
            AS overflow,
        CASE WHEN bad_origin THEN 'bad_origin' WHEN bad_destination THEN 'bad_destination'
            WHEN empty_value THEN 'empty_value' WHEN bad_datetime THEN 'bad_datetime'
            WHEN overflow THEN 'coordinate_overflow' END AS reject_reason
    FROM typed)"""


def json_field_as_text(name: str, json_types: str = "'VARCHAR'") -> str:
    """Return SQL for a top-level ``payload`` field as text, if its type is in ``json_types``."""
    return f"""CASE WHEN json_valid(payload) THEN CASE
        WHEN json_type(payload, '$.{name}') IN ({json_types}) THEN payload ->> '$.{name}' END END"""


VALID_COORDINATE_TRIPS = """(
    SELECT * FROM raw_trips
    WHERE greatest(abs(origin_lon), abs(destination_lon)) <= 180
        AND greatest(abs(origin_lat), abs(destination_lat)) <= 90
        AND (origin_lon <> 0 OR origin_lat <> 0)
        AND (destination_lon <> 0 OR destination_lat <> 0))"""

# Left join each bounding box to the trips starting in it; an unmatched box gets one row of nulls.
TRIPS_IN_BOXES = f"""(
    SELECT request_id, id, {monday("trip_datetime")} AS week_start
    FROM box_requests LEFT JOIN raw_trips
        ON origin_lon::DOUBLE BETWEEN least(min_lon, max_lon) AND greatest(min_lon, max_lon)
        AND origin_lat::DOUBLE BETWEEN least(min_lat, max_lat) AND greatest(min_lat, max_lat)
        AND NOT (isnan(min_lon) OR isnan(max_lon) OR isnan(min_lat) OR isnan(max_lat)))"""
