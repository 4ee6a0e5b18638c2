"""SparkSession builder with recommended defaults. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Only affects how timestamps are displayed; results never depend on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this encoding supports row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Monthly partitions mix a few large files with many tiny ones. At the default open cost of
    # 4 MB, the tiny files would dominate the scan size estimate.
    "spark.sql.files.openCostInBytes": "256k",
    # Capturing the Python call site of every column operation takes longer than most small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The load job repeats a few hundred small plans per batch; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` taking precedence over the defaults."""
    builder = SparkSession.builder.appName("tripyard")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
