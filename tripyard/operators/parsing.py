"""Parsing and validation of text records into typed trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.points import is_point, latitude_text, longitude_text
from tripyard.functions.text import null_if_empty, trim_whitespace
from tripyard.functions.times import parse_trip_time
from tripyard.scaling.windows import with_running_sum
from tripyard.sources.scratch import materialize

# A record with an unparseable point is skipped. A fatal error means that the file does not match
# the expected format, and fails a strict load. A record is reported under its first error.
POINT_ERRORS = ("bad_origin", "bad_destination")
FATAL_ERRORS = ("empty_value", "bad_datetime", "coordinate_overflow")

PROGRESS_BATCH_SIZE = 25_000

_COORDINATES = ("origin_lat", "origin_lon", "destination_lat", "destination_lon")
_RECORDS_PER_SLICE = 1 << 16


def validate_records(records: DataFrame) -> DataFrame:
    """Add the typed ``trip``, per-rule ``faults`` flags and the first one as ``reject_reason``."""
    # Every failed cast raises an exception inside Spark, so set missing coordinates to null first.
    text_fields = F.struct(
        trim_whitespace("region").alias("region"),
        null_if_empty(latitude_text("origin_coord")).alias("origin_lat"),
        null_if_empty(longitude_text("origin_coord")).alias("origin_lon"),
        null_if_empty(latitude_text("destination_coord")).alias("destination_lat"),
        null_if_empty(longitude_text("destination_coord")).alias("destination_lon"),
        trim_whitespace("datetime").alias("datetime"),
        trim_whitespace("datasource").alias("datasource"),
    )
    trip = F.struct(
        "_text.region",
        *(
            F.col(f"_text.{c}").try_cast(schemas.TRIP[c].dataType).alias(c)
            for c in _COORDINATES
        ),
        parse_trip_time(F.col("_text.datetime")).alias("trip_datetime"),
        "_text.datasource",
    )
    is_non_numeric = (
        "(trip.{0} IS NULL AND try_cast(_text.{0} AS double) IS NULL)".format
    )
    rules = {
        "bad_origin": f"{is_non_numeric('origin_lon')} OR {is_non_numeric('origin_lat')}",
        "bad_destination": f"{is_non_numeric('destination_lon')} OR {is_non_numeric('destination_lat')}",
        "empty_value": "'' IN (_text.region, _text.datetime, _text.datasource)",
        "bad_datetime": "_text.datetime != '' AND trip.trip_datetime IS NULL",
        "coordinate_overflow": " OR ".join(f"trip.{c} IS NULL" for c in _COORDINATES),
    }
    error_flags = F.struct(
        *(F.expr(f"{condition} AS {error}") for error, condition in rules.items())
    )
    reason = F.expr(
        f"CASE {' '.join(f'WHEN faults.{error} THEN {error!r}' for error in rules)} END"
    )
    # Exploding a one-element array blocks predicate pushdown on the reject reason. Otherwise each
    # pushed-down filter would duplicate all the parsing expressions.
    return (
        records.withColumn("_text", text_fields)
        .withColumn("trip", trip)
        .withColumn("faults", error_flags)
        .drop("_text")
        .withColumn("reject_reason", F.explode(F.array(reason)))
    )


def get_accepted_trips(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, with typed columns replacing the text fields."""
    accepted = validated.where("reject_reason IS NULL").drop(*schemas.TEXT_RECORD.names)
    return accepted.select("*", "trip.*").drop("trip", "faults", "reject_reason")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw fields and ``reject_reason``."""
    return validated.where("reject_reason IS NOT NULL").drop("trip", "faults")


def with_invalid_field(rejects: DataFrame) -> DataFrame:
    """Add ``bad_column``, the first field that caused ``reject_reason``, and its ``bad_value``."""
    reason = F.col("reject_reason")
    is_origin_castable = (
        longitude_text("origin_coord").try_cast(schemas.LONGITUDE).isNotNull()
        & latitude_text("origin_coord").try_cast(schemas.LATITUDE).isNotNull()
    )
    empty_fields = (
        F.when(trim_whitespace(name) == "", name)
        for name in ("region", "datetime", "datasource")
    )
    bad_column = (
        F.when(reason == "empty_value", F.coalesce(*empty_fields))
        .when(reason == "bad_datetime", "datetime")
        .when((reason == "bad_destination") | is_origin_castable, "destination_coord")
        .otherwise("origin_coord")
    )
    values = (
        F.when(F.col("bad_column") == c, F.col(c)) for c in schemas.TEXT_RECORD.names
    )
    return rejects.withColumn("bad_column", bad_column).withColumn(
        "bad_value", F.coalesce(*values)
    )


def count_rule_violations(validated: DataFrame) -> DataFrame:
    """Count rule violations per load and flag whether a strict load would succeed."""
    is_skipped = " OR ".join(f"faults.{error}" for error in POINT_ERRORS)
    counts = validated.groupBy("ingestion_id").agg(
        F.count("*").alias("rows_received"),
        F.expr(f"count_if({is_skipped}) AS rows_rejected"),
        F.expr(f"count_if(NOT ({is_skipped}) AND faults.empty_value) AS empty_values"),
        F.expr(
            f"count_if(NOT ({is_skipped}) AND faults.bad_datetime) AS bad_datetimes"
        ),
        F.expr(
            f"count_if(NOT ({is_skipped}) AND faults.coordinate_overflow) AS overflows"
        ),
    )
    return counts.selectExpr(
        "*",
        "empty_values + bad_datetimes + overflows = 0 AS loadable",
        "if(loadable, rows_received - rows_rejected, 0) AS rows_loaded",
    )


def build_progress_events(
    records: DataFrame, batch_sizes: Sequence[int] = (PROGRESS_BATCH_SIZE,)
) -> DataFrame:
    """Build an event per full batch and a final event with totals, for each load and batch size.

    Only records whose origin and destination both parse count towards a batch.
    """
    has_valid_points = is_point(F.col("origin_coord")) & is_point(
        F.col("destination_coord")
    )
    accepted_flags = materialize(
        records.select(
            "ingestion_id", "record_no", has_valid_points.cast("int").alias("accepted")
        )
    )
    batch_size = F.explode(F.lit(sorted(set(batch_sizes))))

    running_counts = with_running_sum(
        accepted_flags,
        group=["ingestion_id"],
        order="record_no",
        slice_by=F.expr(f"record_no div {_RECORDS_PER_SLICE}"),
        amount=F.col("accepted"),
        name="rows_loaded",
    )
    batch_events = (
        running_counts.withColumn("batch_size", batch_size)
        .where("accepted = 1 AND rows_loaded % batch_size = 0")
        .withColumn("is_final", F.lit(False))
    )
    totals = accepted_flags.groupBy("ingestion_id").agg(
        F.sum("accepted").alias("rows_loaded"),
        F.expr("count_if(accepted = 0) AS rows_rejected"),
        F.max("record_no").alias("record_no"),
        F.lit(True).alias("is_final"),
    )
    events = totals.withColumn("batch_size", batch_size).unionByName(batch_events, True)
    return events.select(
        "ingestion_id",
        "batch_size",
        "is_final",
        "rows_loaded",
        "rows_rejected",
        "record_no",
    )
