"""Streaming ingestion, triggered by new files in a landing folder or by load requests."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard import schemas
from tripyard.plans.compaction import compact_if_fragmented
from tripyard.plans.ingestion import Ingestion
from tripyard.plans.warehouse import Warehouse
from tripyard.sources.filesystem import escape_glob
from tripyard.sources.tables import create_file_stream_reader
from tripyard.streaming.base import start_batches

# The fixed schema of Spark's binary file source.
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def watch_requests(
    requests: DataFrame,
    landing_dir: str,
    warehouse_dir: str,
    every: str | None = None,
    **job_options: object,
) -> StreamingQuery:
    """Process a stream of load requests. ``job_options`` are passed to :class:`Ingestion`.

    The job deduplicates by ingestion id, so duplicate requests and replayed batches never load
    data twice. A failed load does not stop the stream, whatever the cause.
    """
    job = Ingestion(
        Warehouse(requests.sparkSession, warehouse_dir), landing_dir, **job_options
    )
    requests = requests.to(schemas.LOAD_REQUESTS)
    store = job.warehouse.store
    return start_batches(
        requests,
        store,
        "requests",
        lambda batch_df, _: _process_requests(job, batch_df),
        every,
    )


def watch_landing_folder(
    job: Ingestion, every: str | None = None, ignore_uploads: bool = False
) -> StreamingQuery:
    """Create and process a load request for each new file in the job's landing folder.

    The stream carries only file metadata; the job parses each file using its own header. Ingestion
    ids are derived from file locations, so a replayed batch resumes its loads instead of
    repeating them. Files must arrive atomically, by rename. If uploads are staged in the same
    folder under names that start with ``.`` or ``_``, set ``ignore_uploads``, which skips those
    names as well as empty files.
    """
    spark = job.warehouse.spark
    submitted_paths = set()

    def to_load_requests(files: DataFrame) -> DataFrame:
        path_uuid = F.regexp_replace(
            F.md5("path"), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        )
        return files.select(
            path_uuid.alias("ingestion_id"),
            job.landing.file_path_of("path").alias("file_path"),
            F.col("modificationTime").alias("requested_at"),
        )

    def load_unlisted_files() -> None:
        if not ignore_uploads and (
            new_paths := job.landing.unlisted_by_spark() - submitted_paths
        ):
            files = spark.createDataFrame(pa.table({"path": sorted(new_paths)}))
            _process_requests(
                job, to_load_requests(files.withColumn("modificationTime", F.now()))
            )
            submitted_paths.update(new_paths)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if not (files := batch_df.where("path IS NOT NULL")).isEmpty():
            _process_requests(job, to_load_requests(files))
        load_unlisted_files()

    reader = create_file_stream_reader(spark, job.loads_per_batch)
    stream = reader.load(
        escape_glob(job.landing.path), format="binaryFile", schema=_FILE_SCHEMA
    )
    stream = stream.select("path", "modificationTime")
    # A heartbeat row forces a micro-batch on every trigger, even when Spark finds no new files.
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    stream = stream.unionByName(heartbeat.select(), allowMissingColumns=True)
    return start_batches(
        stream, job.warehouse.store, "landing_folder", process_batch, every
    )


def _process_requests(job: Ingestion, requests: DataFrame) -> None:
    job.run(requests)
    compact_if_fragmented(job.warehouse)
