"""Builders for small test inputs. All places, names and texts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripyard import schemas

HEADER = "region,origin_coord,destination_coord,datetime,datasource"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows: Iterable[tuple | Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing fields with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def trip(
    trip_id: int,
    origin: tuple = (14.42, 50.08),
    destination: tuple = (14.5, 50.05),
    made: str | datetime = "2024-01-01 06:00",
    loaded: str | datetime = "2024-02-01",
    **overrides: object,
) -> dict:
    """Build a raw trip record. Coordinates are (longitude, latitude)."""
    endpoints = {"origin": origin, "destination": destination}
    return {
        "id": trip_id,
        "ingestion_id": "load-1",
        "region": "Alder",
        "datasource": "app_a",
        "trip_datetime": parse_utc(made) if isinstance(made, str) else made,
        "ingested_at": parse_utc(loaded) if isinstance(loaded, str) else loaded,
        **{
            f"{endpoint}_{axis}": Decimal(f"{degrees:.8f}")
            for endpoint, position in endpoints.items()
            for axis, degrees in zip(("lon", "lat"), position)
        },
        **overrides,
    }


def make_trips_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_TRIPS)


def make_updates_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.TRIP_UPDATES)


def make_event(
    ingestion_id: str,
    seq: int,
    status: str,
    step: str,
    time: str | None = None,
    **extra_fields,
) -> dict:
    """Build a status event; ``time`` is a UTC time of day on 1 April 2025."""
    event_time = time and parse_utc(f"2025-04-01 {time}")
    return dict(
        ingestion_id=ingestion_id,
        seq=seq,
        status=status,
        step=step,
        event_time=event_time,
        **extra_fields,
    )


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.RUN_EVENTS)


def requests(spark: SparkSession, **file_by_id: str) -> DataFrame:
    rows = [
        (ingestion_id, path, parse_utc("2025-04-01"))
        for ingestion_id, path in file_by_id.items()
    ]
    return make_df(spark, rows, schemas.LOAD_REQUESTS)


def make_csv_record(
    region: str = "Alder",
    origin: str = "POINT (14.42 50.08)",
    destination: str = "POINT (14.5 50.05)",
    time: str = "2024-01-01 06:00:00",
    datasource: str = "app_a",
) -> str:
    """Build a CSV line in the column order of :data:`HEADER`."""
    return ",".join((region, origin, destination, time, datasource))


def write_file(path: Path, *lines: str, end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
