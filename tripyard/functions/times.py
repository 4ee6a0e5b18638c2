"""Calendar arithmetic in UTC.

Spark's ``hour``, ``to_date`` and ``date_trunc`` use the session time zone. These functions use
epoch seconds instead, so stored cells and weeks never depend on a job's session configuration.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)

# Six-hour time-of-day buckets, starting at midnight.
TIME_BUCKETS = ("night", "morning", "afternoon", "evening")

_DAY_SECONDS = 86_400
_EPOCH_WEEKDAY = EPOCH.weekday()

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TRIP_TIME_PATTERN = rf"^{_DATE}(?:[ T]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
_ISO_INSTANT_PATTERN = (
    rf"^{_DATE}T{_HOUR_MINUTE}(?::[0-5][0-9](?:[.,][0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)


def utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def to_micros(instant: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (
        instant.replace(tzinfo=instant.tzinfo or timezone.utc) - EPOCH
    ) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def timestamp_literal(value: datetime | int) -> Column:
    """Build a timestamp literal from a datetime or epoch microseconds."""
    return F.timestamp_micros(
        F.lit(to_micros(value) if isinstance(value, datetime) else value)
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_DAY_SECONDS})))"
    )


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return F.expr(f"int(pmod(unix_seconds({timestamp}), {_DAY_SECONDS}) div 3600)")


def time_bucket(timestamp: str) -> Column:
    """Return the UTC time-of-day bucket of a timestamp."""
    bucket_index = (
        f"int(pmod(unix_seconds({timestamp}), {_DAY_SECONDS}) div {_DAY_SECONDS // 4})"
    )
    return F.expr(f"array{TIME_BUCKETS}[{bucket_index}]")


def week_start(timestamp: str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    weeks = (
        f"floor((unix_seconds({timestamp}) / {_DAY_SECONDS} + {_EPOCH_WEEKDAY}) / 7)"
    )
    return F.expr(f"date_from_unix_date(int({weeks} * 7 - {_EPOCH_WEEKDAY}))")


def month_start(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def parse_trip_time(text: Column) -> Column:
    """Parse a date with an optional time and offset (UTC by default), or return null if invalid.

    A plain cast would also accept partial values such as ``2024`` and ``10:00:00``.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.length(text) == 10, " 00:00:00Z").when(has_zone, "").otherwise("Z")
    )
    return F.when(
        text.rlike(_TRIP_TIME_PATTERN), F.concat(text, suffix).try_cast("timestamp")
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset, or return null for any other input."""
    with_seconds = F.regexp_replace(
        F.translate(text, ",", "."), r"^(.{16})(?!:)", "$1:00"
    )
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def format_iso_instant(timestamp: str) -> Column:
    """Write a timestamp like ``2025-04-03T07:05:09.120000+00:00``, without a zero fraction."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    # date_format would use the session time zone. A cast does not, but drops trailing zeros.
    text = f"replace(string({utc_ntz}), ' ', 'T')"
    width = f"if(unix_micros({timestamp}) % 1000000 = 0, 19, 26)"
    return F.expr(f"rpad({text}, {width}, '0') || '+00:00'")
