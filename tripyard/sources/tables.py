"""Readers for input tables, stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripyard import schemas
from tripyard.sources.filesystem import escape_glob

INPUT_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "trip_updates": schemas.TRIP_UPDATES,
    "trip_records": schemas.TRIP_RECORDS,
    "landing_lines": schemas.LANDING_LINES,
    "load_requests": schemas.LOAD_REQUESTS,
    "ingestions": schemas.LEDGER,
    "run_events": schemas.RUN_EVENTS,
    "status_messages": schemas.STATUS_MESSAGES,
    "box_requests": schemas.BOX_REQUESTS,
    "region_requests": schemas.REGION_REQUESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(escape_glob(str(folder)))
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively.

    By default Spark ignores files more than a week older than the newest it has seen. Late-arriving
    files can be that old, so ``maxFileAge`` is effectively disabled.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
