"""Restore landing files from an archive table of lines (``file_path, line_no, line_text``)."""

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripyard.sources.filesystem import FileSystem
from tripyard.sources.scratch import scratch_path

_LINES_PER_CHUNK = 8192
_MAX_CONCURRENT_RENAMES = 64


def restore_files(lines: DataFrame, folder: str) -> None:
    """Restore each file under ``folder``, writing its lines in order with LF terminators.

    The folder must be new or empty. A path that escapes the folder raises an error.
    """
    fs = FileSystem(lines.sparkSession, str(folder))
    folder = fs.qualified(str(folder))
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    if folder.startswith("file:"):
        restore_on_mount(lines, folder.removeprefix("file:"))
    else:
        restore_by_renaming(lines, folder)


def restore_on_mount(lines: DataFrame, folder: str) -> None:
    """Restore files to a folder that is mounted on every executor.

    Chunks are written at their byte offsets, so tasks can write a large file in parallel and
    retries are idempotent. Each task checks for a temporary marker directory and fails before
    writing if it is missing, which means that the executor does not share the mount.
    """
    marker_dir = os.path.join(folder, f"restoring-{uuid.uuid4().hex}")
    keys = ["file_path", "piece"]
    lines = lines.withColumn("piece", F.expr(f"line_no div {_LINES_PER_CHUNK}"))
    file_window = Window.partitionBy("file_path").orderBy("piece")
    start_offset = F.sum("size").over(file_window) - F.col("size")
    chunks = lines.groupBy(*keys).agg(
        F.expr("sum(octet_length(line_text) + 1) AS size")
    )
    chunks = chunks.select(*keys, _guard_path_traversal(start_offset).alias("start"))
    sorted_lines = (
        lines.repartition(*keys)
        .join(chunks, keys)
        .sortWithinPartitions("file_path", "line_no")
    )

    def write_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not os.path.isdir(marker_dir):
            raise OSError(f"{folder} is not shared with this executor")
        bytes_written = Counter()
        for batch in batches:
            for (file_path, offset), texts in batch.groupby(["file_path", "start"])[
                "line_text"
            ]:
                path = os.path.join(folder, file_path)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                    file.seek(offset + bytes_written[file_path, offset])
                    bytes_written[file_path, offset] += file.write(
                        ("\n".join(texts) + "\n").encode()
                    )
        yield pd.DataFrame({"bytes": [bytes_written.total()]})

    sizes = sorted_lines.select("file_path", "start", "line_text").mapInPandas(
        write_chunks, "bytes long"
    )
    os.mkdir(marker_dir)
    try:
        sizes.write.format("noop").mode("append").save()
    finally:
        os.rmdir(marker_dir)


def restore_by_renaming(lines: DataFrame, folder: str) -> None:
    """Stage files and rename them into place, for HDFS and object stores (one writer per file).

    Spark's scratch space must be on the same file system as ``folder``.
    """
    spark = lines.sparkSession
    staging_dir = scratch_path(spark, "restore")
    keyed_lines = lines.withColumn(
        "file", _guard_path_traversal(F.sha2("file_path", 256))
    )
    sorted_lines = keyed_lines.repartition("file").sortWithinPartitions(
        "file", "line_no"
    )
    writer = sorted_lines.select("file", "line_text").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("file").text(staging_dir)

    fs = FileSystem(spark, folder)

    def move_staged_file(row: Row) -> None:
        (part_name,) = fs.names_in(f"{staging_dir}/file={row.file}")
        target = f"{folder}/{row.file_path}"
        fs.make_folder(target.rpartition("/")[0])
        fs.move(f"{staging_dir}/file={row.file}/{part_name}", target)

    staged_files = keyed_lines.select("file_path", "file").distinct().toLocalIterator()
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for batch in batched(staged_files, 64 * _MAX_CONCURRENT_RENAMES):
            list(pool.map(move_staged_file, batch))


def _guard_path_traversal(value: Column) -> Column:
    is_unsafe_path = F.col("file_path").rlike(r"^/|(^|/)\.\.(/|$)")
    error = F.raise_error(
        F.concat(F.lit("path leaves the landing folder: "), "file_path")
    )
    return F.when(is_unsafe_path, error).otherwise(value)
