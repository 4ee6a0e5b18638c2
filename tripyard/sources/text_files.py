"""Read text files as lines, including files whose names Spark does not support.

Spark skips files whose names start with ``.`` or ``_``, and Hadoop cannot open a file with a
colon in its name. These files are read through an alias in scratch space, whose path hex-encodes
the original location.
"""

import posixpath
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from textwrap import wrap

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tripyard.sources.filesystem import FileSystem, escape_glob
from tripyard.sources.scratch import scratch_path

# File extensions that Spark recognises as compressed.
_COMPRESSION_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_MIN_BLOCK_BYTES = 1 << 20
# Tasks that read large files process far more lines than those that read small ones. With one task
# per core they would be stragglers, so split each core's share, down to a minimum useful size.
_TASKS_PER_CORE = 4
_SIZE_THRESHOLD_BYTES = 4 << 20
# Landing folders mix a few large files with many small ones. Spark's default open cost of 4 MB
# overweights the small files, which packs the large ones into a few skewed tasks.
_OPEN_COST_BYTES = 64 << 10
_MAX_CONCURRENT_JOBS = 32
_FILE_ALIAS_LABEL = "second-name"


def is_hidden(name: str) -> bool:
    """Return whether Spark's file listing may skip a file or folder with this name."""
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


class TextFiles:
    """A set of file locations and sizes, whose lines are read as ``location, block, text`` rows."""

    def __init__(self, spark: SparkSession, sizes: Mapping[str, int]):
        self.spark = spark
        self.sizes = sizes

    def where(self, predicate: Callable[[str, int], bool]) -> "TextFiles":
        """Return the files whose location and size satisfy ``predicate``."""
        return TextFiles(
            self.spark, dict(item for item in self.sizes.items() if predicate(*item))
        )

    def lines(self) -> DataFrame:
        """Read the lines of all files, with block offsets that are stable across scans."""
        scan_cost = sum(self.sizes.values()) + _OPEN_COST_BYTES * len(self.sizes)
        bytes_per_core = max(
            scan_cost // self.spark.sparkContext.defaultParallelism, _MIN_BLOCK_BYTES
        )
        bytes_per_task = min(
            bytes_per_core,
            max(bytes_per_core // _TASKS_PER_CORE, _SIZE_THRESHOLD_BYTES),
        )
        paths = self._paths()
        text_df = self._reader(min(bytes_per_task, self._largest_block())).text(paths)

        uri = F.col("_metadata.file_path")
        hex_path = F.regexp_extract(
            uri, f"/{_FILE_ALIAS_LABEL}-[0-9a-f]{{32}}/([0-9a-f/]+)/lines", 1
        )
        source_location = F.unhex(F.replace(hex_path, F.lit("/"))).cast("string")
        has_aliases = F.lit(any(_FILE_ALIAS_LABEL in path for path in paths))
        location = (
            F.when(
                has_aliases & uri.contains(_FILE_ALIAS_LABEL) & (hex_path != ""),
                source_location,
            )
            .when(
                uri.contains("%"),
                F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))),
            )
            .otherwise(uri)
        )
        # Union with an empty DataFrame to bind the scan to the caller's session.
        empty_df = self.spark.sql(
            "SELECT '' AS location, 0L AS block, '' AS text LIMIT 0"
        )
        return empty_df.union(
            text_df.select(location, "_metadata.file_block_start", "value")
        )

    def first_lines(self, limit: int) -> dict[str, list[str]]:
        """Return the first ``limit`` lines of each file, without scanning the rest."""
        reader = self._reader(block_bytes=max(self.sizes.values(), default=0) + 1)
        return self._for_each(
            lambda path: [row.value for row in reader.text(path).take(limit)]
        )

    def isolating_unreadable[T](
        self, func: Callable[["TextFiles"], T]
    ) -> tuple[T, set[str]]:
        """Run ``func`` on the readable files and return its result and the unreadable locations.

        After a read failure, all compressed files are checked concurrently and ``func`` is retried
        without the unreadable ones. Uncompressed files are only checked if that retry also fails.
        """
        compressed = self.where(
            lambda location, _: location.lower().endswith(_COMPRESSION_EXTENSIONS)
        )
        uncompressed = self.where(lambda location, _: location not in compressed.sizes)
        unchecked, unreadable = [
            files for files in (uncompressed, compressed) if files.sizes
        ], set()
        while True:
            try:
                return (
                    func(self.where(lambda location, _: location not in unreadable)),
                    unreadable,
                )
            except Exception as error:
                if not unchecked or not _is_read_failure(error):
                    raise
            unreadable |= unchecked.pop()._unreadable()

    def _unreadable(self) -> set[str]:
        reader = self._reader(self._largest_block())

        def is_unreadable(path: str) -> bool:
            try:
                reader.text(path).write.format("noop").mode("append").save()
            except Exception as error:
                if _is_read_failure(error):
                    return True
                raise
            return False

        return {
            location
            for location, failed in self._for_each(is_unreadable).items()
            if failed
        }

    def _for_each[T](self, func: Callable[[str], T]) -> dict[str, T]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
            results = pool.map(
                inheritable_thread_target(self.spark)(func), self._paths()
            )
            return dict(zip(self.sizes, results))

    def _paths(self) -> list[str]:
        return [escape_glob(self._readable_name(location)) for location in self.sizes]

    def _readable_name(self, location: str) -> str:
        schemeless = location.partition(":")[2]
        path = (
            schemeless[2:].partition("/")[2]
            if schemeless.startswith("//")
            else schemeless
        )
        if not is_hidden(posixpath.basename(path)) and ":" not in path:
            return location
        extension = (
            posixpath.splitext(path)[1]
            if path.lower().endswith(_COMPRESSION_EXTENSIONS)
            else ""
        )
        hex_path = "/".join(wrap(location.encode().hex(), 200))
        alias_path = (
            f"{scratch_path(self.spark, _FILE_ALIAS_LABEL)}/{hex_path}/lines{extension}"
        )
        FileSystem(self.spark, location).link_or_copy(location, alias_path)
        return alias_path

    def _largest_block(self) -> int:
        return self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    def _reader(self, block_bytes: int) -> DataFrameReader:
        """Create a reader in a cloned session, as splits follow the listing session's config."""
        scan_session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        scan_session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
        scan_session.conf.set("spark.sql.files.minPartitionNum", 1)
        scan_session.conf.unset("spark.sql.files.maxPartitionNum")
        scan_session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", 256
        )
        scan_session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
        )
        return scan_session.read.options(lineSep="\n", ignoreCorruptFiles=False)


def _is_read_failure(error: Exception) -> bool:
    return any(
        condition in str(error)
        for condition in ("[FAILED_READ_FILE", "[PATH_NOT_FOUND]")
    )
