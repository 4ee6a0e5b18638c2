"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.staging import stage_trips
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.archive import restore_files
from tripyard.sources.scratch import scratch_path
from tripyard.sources.tables import read_table


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously ingested trips from ``raw_trips``."""
    return read_table(spark, data_dir, "raw_trips")


def read_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trips and stage them on the fly. Spark prunes columns that a query does not use."""
    return stage_trips(raw_trips(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files archived in ``landing_lines`` to a scratch folder; return its path."""
    landing_dir = scratch_path(spark, "landing")
    restore_files(read_table(spark, data_dir, "landing_lines"), landing_dir)
    return landing_dir
