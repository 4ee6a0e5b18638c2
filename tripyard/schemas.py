"""Explicit schemas for the tables the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
LATITUDE = DecimalType(10, 8)
LONGITUDE = DecimalType(11, 8)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, in the order given."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The five required columns of a trip file.
TEXT_RECORD = schema(
    region=STRING,
    origin_coord=STRING,
    destination_coord=STRING,
    datetime=STRING,
    datasource=STRING,
)
TRIP_RECORDS = schema(schema(ingestion_id=STRING, record_no=LONG), TEXT_RECORD)
QUARANTINED_RECORDS = schema(TRIP_RECORDS, reject_reason=STRING)
REJECTS = schema(
    schema(ingestion_id=STRING, file_path=STRING, record_no=LONG),
    TEXT_RECORD,
    reject_reason=STRING,
)

TRIP = schema(
    region=STRING,
    origin_lat=LATITUDE,
    origin_lon=LONGITUDE,
    destination_lat=LATITUDE,
    destination_lon=LONGITUDE,
    trip_datetime=TIMESTAMP,
    datasource=STRING,
)
PARSED_RECORDS = schema(schema(ingestion_id=STRING, record_no=LONG), TRIP)
RAW_TRIPS = schema(schema(id=LONG, ingestion_id=STRING), TRIP, ingested_at=TIMESTAMP)
TRIP_UPDATES = schema(schema(update_id=LONG), RAW_TRIPS)

POINT = schema(lon=DOUBLE, lat=DOUBLE, srid=IntegerType())
STAGED_TRIPS = schema(
    RAW_TRIPS,
    origin_geom=POINT,
    destination_geom=POINT,
    origin_grid=STRING,
    destination_grid=STRING,
    time_bucket=STRING,
    week_start=DATE,
)

TRIP_GROUPS = schema(
    origin_grid=STRING,
    destination_grid=STRING,
    time_bucket=STRING,
    trip_count=LONG,
    first_trip_at=TIMESTAMP,
    last_trip_at=TIMESTAMP,
)
WEEKLY_TRIPS = schema(
    region=STRING, week_start=DATE, origin_grid=STRING, trip_count=LONG
)
WEEKLY_ROUTES = schema(
    region=STRING, week_start=DATE, trip_count=LONG, routes=BinaryType()
)

LEDGER = schema(
    id=STRING,
    file_path=STRING,
    status=STRING,
    run_ref=STRING,
    rows_received=LONG,
    rows_loaded=LONG,
    rows_rejected=LONG,
    error_message=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
RUN_EVENTS = schema(
    ingestion_id=STRING,
    seq=LONG,
    status=STRING,
    step=STRING,
    event_time=TIMESTAMP,
    rows_loaded=LONG,
    rows_rejected=LONG,
    error=STRING,
    file_path=STRING,
    run_ref=STRING,
)
STATUS_MESSAGES = schema(
    channel=STRING, seq=LONG, received_at=TIMESTAMP, payload=STRING
)

LANDING_LINES = schema(file_path=STRING, line_no=LONG, line_text=STRING)
LOAD_REQUESTS = schema(ingestion_id=STRING, file_path=STRING, requested_at=TIMESTAMP)
BOX_REQUESTS = schema(
    request_id=LONG, min_lon=DOUBLE, min_lat=DOUBLE, max_lon=DOUBLE, max_lat=DOUBLE
)
REGION_REQUESTS = schema(request_id=LONG, region=STRING)
