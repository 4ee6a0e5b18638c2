"""Make this library importable in a Spark application's Python workers."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tripyard.sources.filesystem import FileSystem
from tripyard.sources.scratch import application_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_application_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to the executors via shared storage, once per application.

    This is a no-op if the library was itself loaded from an archive, as with ``--py-files``.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_application_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        path = f"{application_folder(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        FileSystem(spark, path).create_bytes(path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_application_ids.add(sc.applicationId)
