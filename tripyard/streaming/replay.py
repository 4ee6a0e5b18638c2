"""Backfill a streaming job by replaying historical data from stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.plans.ingestion import Ingestion
from tripyard.sources.archive import restore_files
from tripyard.sources.filesystem import FileSystem
from tripyard.sources.parquet import write_parquet
from tripyard.sources.scratch import scratch_path
from tripyard.sources.tables import read_stream
from tripyard.streaming.files import watch_landing_folder


def replay_tables(
    start_query: Callable[..., StreamingQuery],
    inputs: dict[str, DataFrame],
    num_batches: int = 3,
) -> None:
    """Copy each table to its input folder and call ``start_query`` on the folders' streams.

    Rows are published unchanged in batches, and the query runs until caught up after each one. The
    folders must be on the same file system as Spark's scratch space.
    """
    spark = next(iter(inputs.values())).sparkSession
    staging_dirs = {input_dir: scratch_path(spark, "outbox") for input_dir in inputs}
    for input_dir, df in inputs.items():
        hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
        write_parquet(
            df.withColumn("delivery", hash_bucket), staging_dirs[input_dir], "delivery"
        )
    streams = [
        read_stream(spark, _ensure_folder(spark, input_dir), df.schema)
        for input_dir, df in inputs.items()
    ]
    for batch_index in range(num_batches):
        for input_dir, staging_dir in staging_dirs.items():
            _publish_delivery(
                FileSystem(spark, input_dir), staging_dir, input_dir, batch_index
            )
        start_query(*streams).awaitTermination()


def replay_files(job: Ingestion, lines: DataFrame, num_batches: int = 2) -> None:
    """Restore archived files to the job's landing folder in batches, ingesting each in turn."""
    spark = job.warehouse.spark
    staging_dir = scratch_path(spark, "outbox")
    input_dir = _ensure_folder(spark, job.landing.path)
    path_expr = (
        f"'delivery=' || pmod(xxhash64(file_path), {num_batches}) || '/' || file_path"
    )
    restore_files(lines.withColumn("file_path", F.expr(path_expr)), staging_dir)
    for batch_index in range(num_batches):
        _publish_delivery(
            FileSystem(spark, input_dir), staging_dir, input_dir, batch_index
        )
        watch_landing_folder(job).awaitTermination()


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    FileSystem(spark, folder).make_folder(folder)
    return folder


def _publish_delivery(
    fs: FileSystem, staging_dir: str, input_dir: str, batch_index: int
) -> None:
    """Atomically move a staged batch into ``input_dir``. Empty batches have no folder to move."""
    source = f"{staging_dir}/delivery={batch_index}"
    if fs.exists(source):
        fs.move(source, f"{input_dir}/{staging_dir.rpartition('-')[2]}-{batch_index}")
