"""Working space on the shared storage named by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive any executor. The library only
ever removes the uniquely named folders that it creates below that setting.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.filesystem import FileSystem, escape_glob
from tripyard.sources.parquet import write_parquet

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It may be left unset only in local mode."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the enclosing scope or else at application exit."""
    return f"{_scope_folder.get() or application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the ``with`` block on exit.

    Use this for work whose results are stored elsewhere, such as a streaming micro-batch.
    """
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, folder).remove(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's folder under the shared root. It is deleted on exit."""
    root = shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        fs = FileSystem(spark, root)
        folder = fs.qualified(f"{root}/tripyard-{uuid.uuid4().hex}")
        fs.make_folder(folder)
        fs.remove_at_exit(folder)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]
